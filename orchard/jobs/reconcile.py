"""Marketplace reconciliation jobs over a folder of retail and log tables.

Each job takes ``(spark, root)`` and returns one step of the reconciliation
in :mod:`orchard.plans.reconcile`. ``reconcile_orders_job`` is the complete
batch job with its input checks and its write; the others expose its steps.
The ``*_SQL`` constants state the same results in SQL over the tables
``order_headers``, ``order_lines``, ``tenders``, ``products``, ``payments``
and ``order_log``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.joins import join_kind_counts
from orchard.operators.incremental import mark_of, next_marks, rows_after_mark
from orchard.plans import reconcile as plan
from orchard.sources.files import paths_overlap, read_or_empty, write_parquet
from orchard.sources.tables import read_table, table_path
from orchard.sources.workspace import work_dir

# Log rows loaded after this time form the second load of the sample runs.
DEFAULT_MARK = "2026-05-15 00:00:00"


def retail_tables(spark: SparkSession, root: str) -> plan.RetailTables:
    """The four retailer tables of ``root``."""
    return plan.RetailTables(
        headers=read_table(spark, root, "order_headers"),
        lines=read_table(spark, root, "order_lines"),
        tenders=read_table(spark, root, "tenders"),
        products=read_table(spark, root, "products"),
    )


def _clean(spark: SparkSession, root: str) -> plan.CleanRetail:
    return plan.clean_retail(retail_tables(spark, root))


def _attached(spark: SparkSession, root: str) -> DataFrame:
    return plan.channel_lines(_clean(spark, root))


def _attached_sales(spark: SparkSession, root: str) -> DataFrame:
    return plan.attached_sales(_clean(spark, root))


def staged_in(spark: SparkSession, folder: str) -> plan.Stage:
    """A stage that writes each intermediate table as Parquet under
    ``folder`` (on the cluster's shared storage) and reads it back, so later
    steps scan it instead of recomputing its shuffles and joins, and a lost
    executor repeats only the step it was running."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return stage


def channel_a_log(spark: SparkSession, root: str) -> DataFrame:
    """Channel A log, one row per log order."""
    return plan.channel_a_log(read_table(spark, root, "payments"))


def channel_b_log(spark: SparkSession, root: str) -> DataFrame:
    """Channel B log, one row per log order."""
    return plan.channel_b_log(read_table(spark, root, "order_log"))


def union_channel_logs(spark: SparkSession, root: str) -> DataFrame:
    """Both channel logs in one table, united by column name."""
    return plan.union_channel_logs(read_table(spark, root, "payments"), read_table(spark, root, "order_log"))


def channel_sales(spark: SparkSession, root: str, channel: str = "alpha") -> DataFrame:
    """Lines of one channel's orders with header, codes and upc."""
    return plan.sales_of(_attached_sales(spark, root), channel)


def channel_returns(spark: SparkSession, root: str, channel: str = "alpha") -> DataFrame:
    """Return lines whose original order is in the channel."""
    return plan.returns_of(_attached(spark, root), channel)


def tendered_lines(spark: SparkSession, root: str, channel: str = "alpha") -> DataFrame:
    """Match candidates of one channel."""
    return plan.candidates_of(_attached_sales(spark, root), channel).select(*plan.TENDERED_COLS)


def approval_matches(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Channel A log orders matched to lines by code, store and date band, with
    all columns of the line."""
    return plan.match_rows(_attached_sales(spark, root), read_table(spark, root, "payments"), None, "alpha", days)


def match_by_approval(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """The keys and outcome of :func:`approval_matches`."""
    return approval_matches(spark, root, days).select("log_order_id", "approval_code", "order_number", "line_number", "transaction_ts", "reconcile_flag")


def match_by_order_number(spark: SparkSession, root: str) -> DataFrame:
    """Channel B log orders matched to lines by order number."""
    wide = plan.match_rows(_attached_sales(spark, root), None, read_table(spark, root, "order_log"), "beta")
    return wide.select("log_order_id", "order_number", "line_number", "approval_code", "reconcile_flag")


def retailer_only_orders(spark: SparkSession, root: str) -> DataFrame:
    """Channel lines and returns with no log entry, for both channels. The
    joined lines are staged, as every channel reads them several times."""
    r = staged_in(spark, work_dir(spark, "reconcile-stage"))(_attached(spark, root), "lines")
    pay, log = read_table(spark, root, "payments"), read_table(spark, root, "order_log")
    parts = []
    for ch in plan.CHANNELS:
        m = plan.match_rows(r, pay, log, ch)
        parts.append(plan.retailer_only_wide(r, ch, m).withColumn("channel", F.lit(ch)))
    cols = ["channel", "order_number", "line_number", "approval_code", "store", "sku", "units", "line_total",
            "transaction_type", "reconcile_flag"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The whole reconciliation over all input, not written."""
    stage = staged_in(spark, work_dir(spark, "reconcile-stage"))
    return plan.reconcile_orders(
        retail_tables(spark, root), read_table(spark, root, "payments"), read_table(spark, root, "order_log"), stage=stage
    )


def reconcile_orders_job(spark: SparkSession, inputs: dict[str, str], history_path: str | None, output_path: str) -> DataFrame:
    """Run the reconciliation job and return the table it wrote.

    ``inputs`` maps the six table names to their paths. Earlier output at
    ``history_path`` is read as history (a missing path means none; any
    other failure is raised). The output path may not overlap an input or
    the history, since overwriting it would destroy what the job reads."""
    needed = ["order_headers", "order_lines", "tenders", "products", "payments", "order_log"]
    missing = [n for n in needed if n not in inputs]
    if missing:
        raise ValueError(f"missing inputs: {missing}")
    for name, path in list(inputs.items()) + ([("history", history_path)] if history_path else []):
        if paths_overlap(spark, path, output_path):
            raise ValueError(f"output {output_path} overlaps input {name} at {path}")
    rd = {n: spark.read.parquet(p) for n, p in inputs.items()}
    history = read_or_empty(spark, history_path, plan.OUTPUT_SCHEMA) if history_path else None
    if history is not None and history.isEmpty():
        # No earlier output: nothing reported yet, so every order is open.
        history = None
    retail = plan.RetailTables(rd["order_headers"], rd["order_lines"], rd["tenders"], rd["products"])
    stage = staged_in(spark, work_dir(spark, "reconcile-stage"))
    out = plan.reconcile_orders(retail, rd["payments"], rd["order_log"], history, stage=stage)
    out.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation job end to end: reads the six tables of ``root``,
    writes the typed table to a fresh folder and returns it."""
    names = ["order_headers", "order_lines", "tenders", "products", "payments", "order_log"]
    out = work_dir(spark, "reconcile")
    return reconcile_orders_job(spark, {n: table_path(root, n) for n in names}, f"{out}/history", f"{out}/output")


# Marks folder rows: the mark columns plus the run that saved them.
RUN_MARK_SCHEMA = "table_name string, column_name string, value timestamp_ntz, run int"


def committed_run(spark: SparkSession, marks_path: str) -> int:
    """Number of the last run whose marks were saved (0 before the first)."""
    row = read_or_empty(spark, marks_path, RUN_MARK_SCHEMA).agg(F.max("run")).first()
    return 0 if row is None or row[0] is None else int(row[0])


def current_marks(spark: SparkSession, marks_path: str) -> DataFrame:
    """The saved mark of each log table: the greatest value ever saved."""
    saved = read_or_empty(spark, marks_path, RUN_MARK_SCHEMA)
    return saved.groupBy("table_name", "column_name").agg(F.max("value").alias("value"))


def save_marks(marks: DataFrame, marks_path: str) -> None:
    """Append a load's marks as one file, so they appear all at once."""
    marks.coalesce(1).write.mode("append").parquet(marks_path)


PARTITION_SCHEMA = "channel string, sale_day date"


def read_reconciled(spark: SparkSession, table_root: str) -> DataFrame:
    """The reconciliation table kept by the incremental job, with sale_day."""
    rows = read_or_empty(spark, f"{table_root}/rows", f"{plan.OUTPUT_SCHEMA}, sale_day date")
    return rows.select(*plan.OUTPUT_COLS, "sale_day")


def _in_partitions(partitions: list[tuple[str, dt.date | None]]) -> Column:
    """Whether a row lies in one of the partitions, as literals, so that a
    scan lists and reads no other folder."""
    found = F.lit(False)
    for channel in sorted({c for c, _ in partitions}):
        days = [d for c, d in partitions if c == channel]
        held = F.col("sale_day").isin([d for d in days if d]) if any(days) else F.lit(False)
        if None in days:
            held = F.col("sale_day").isNull() | held
        found = found | ((F.col("channel") == channel) & held)
    return found


def _prepare_load(spark: SparkSession, retail: plan.RetailTables, payments: DataFrame, order_log: DataFrame, current: DataFrame | None,
                  marks: DataFrame, load: str, days: int) -> None:
    """Write under ``load`` the new contents of all partitions that this load
    changes, the next marks, and last the list of the partitions."""
    pay_mark, log_mark = mark_of(marks, "payments"), mark_of(marks, "order_log")
    history = None if current is None else current.select(*plan.OUTPUT_COLS)
    stage = staged_in(spark, work_dir(spark, "reconcile-stage"))
    new_payments = plan.batch_with_retries(payments, history, "alpha", pay_mark)
    new_log = plan.batch_with_retries(order_log, history, "beta", log_mark)
    if current is not None:
        new_payments, new_log = stage(new_payments, "new_payments"), stage(new_log, "new_log")
    latest = plan.reconcile_orders(retail, new_payments, new_log, history=history, days=days, stage=stage)
    if current is None:
        # The first load's rows are the whole table and need no merge.
        plan.with_sale_day(latest).write.mode("overwrite").parquet(f"{load}/rows")
        changed = plan.changed_partitions(None, spark.read.parquet(f"{load}/rows"))
    else:
        latest = stage(latest, "latest")
        changed = stage(plan.changed_partitions(history, latest), "partitions")
        inside = _in_partitions([tuple(r) for r in changed.collect()])
        before = current.filter(inside).select(*plan.OUTPUT_COLS)
        plan.with_sale_day(plan.merge_outputs(before, latest)).filter(inside).write.mode("overwrite").parquet(f"{load}/rows")
    batches = {"payments": (rows_after_mark(new_payments, "loaded_ts", pay_mark), "loaded_ts"), "order_log": (rows_after_mark(new_log, "loaded_ts", log_mark), "loaded_ts")}
    next_marks(batches, marks).write.mode("overwrite").parquet(f"{load}/marks")
    changed.coalesce(1).write.mode("overwrite").parquet(f"{load}/partitions")


def _apply_load(spark: SparkSession, load: str, table: str, replaces: bool = True) -> None:
    """Replace the changed partitions of ``table`` by their prepared contents.
    Repeating it gives the same table. Only a load that ``replaces`` earlier
    rows can leave a partition without any."""
    rows = spark.read.parquet(f"{load}/rows")
    write_parquet(rows.hint("rebalance", *plan.PARTITION_COLS), table, plan.PARTITION_COLS, replace_partitions=True)
    if not replaces:
        return
    filled = {tuple(r) for r in rows.select(*plan.PARTITION_COLS).distinct().collect()}
    nothing = rows.drop(*plan.PARTITION_COLS).limit(0)
    for channel, day in {tuple(r) for r in spark.read.parquet(f"{load}/partitions").collect()} - filled:
        write_parquet(nothing, f"{table}/channel={channel}/sale_day={day or '__HIVE_DEFAULT_PARTITION__'}")


def reconcile_incremental_job(
    spark: SparkSession,
    retail: plan.RetailTables,
    payments: DataFrame,
    order_log: DataFrame,
    table_root: str,
    marks_path: str,
    days: int = 1,
) -> DataFrame:
    """One incremental load of the reconciliation table, which is partitioned
    by channel and sale day under ``table_root``.

    Reads the stored marks (none: process every log row), selects log rows
    loaded after the marks plus the rows of log orders still pending in the
    table, reconciles them and merges the result. Only partitions in which a
    row is added, removed or changed are written; the files of all others
    stay. Returns the table with sale_day and rewritten, which is true in the
    partitions that this load replaced.

    The new contents are prepared in a folder of the load before the table is
    touched, and the marks are saved last. A load that stopped while preparing
    starts again; one that stopped later is finished from what it prepared,
    and log rows that arrived since belong to the next load. The driver lists
    the changed partitions, at most one per channel and day."""
    number = committed_run(spark, marks_path) + 1
    load, table = f"{table_root}/loads/{number}", f"{table_root}/rows"
    if read_or_empty(spark, f"{load}/partitions", PARTITION_SCHEMA).isEmpty():
        current = read_reconciled(spark, table_root) if number > 1 else None
        _prepare_load(spark, retail, payments, order_log, current, current_marks(spark, marks_path), load, days)
    _apply_load(spark, load, table, number > 1)
    save_marks(spark.read.parquet(f"{load}/marks").withColumn("run", F.lit(number)), marks_path)
    changed = spark.read.parquet(f"{load}/partitions").select(F.col("channel").alias("_channel"), F.col("sale_day").alias("_day"), F.lit(True).alias("_changed"))
    same = (F.col("channel") == F.col("_channel")) & F.col("sale_day").eqNullSafe(F.col("_day"))
    flagged = read_reconciled(spark, table_root).join(F.broadcast(changed), same, "left")
    return flagged.select(*plan.OUTPUT_COLS, "sale_day", F.coalesce("_changed", F.lit(False)).alias("rewritten"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, orders and log orders per channel and row kind of the table the
    reconciliation job writes (monitoring reads the written table rather
    than re-deriving it)."""
    return plan.reconcile_counts(reconcile_orders(spark, root))


def approval_code_join_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every join kind between tender codes (one per distinct
    tender row, nulls kept) and distinct payment-log codes."""
    left = read_table(spark, root, "tenders").distinct().select("approval_code")
    right = read_table(spark, root, "payments").select("approval_code").distinct()
    return join_kind_counts(left, right, "approval_code")


def rows_after_default_mark(spark: SparkSession, root: str, mark: str | None = DEFAULT_MARK) -> DataFrame:
    """Payments rows loaded strictly after the mark (all rows without one)."""
    m = None if mark is None else dt.datetime.fromisoformat(mark)
    return rows_after_mark(read_table(spark, root, "payments"), "loaded_ts", m)


def history_or_empty(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Payments read as an optional input: the rows at ``path`` (default the
    payments table of ``root``) or an empty typed table when it is missing."""
    schema = read_table(spark, root, "payments").schema
    return read_or_empty(spark, path or table_path(root, "payments"), schema)


def retail_cte(log_cutoff: str | None = None) -> str:
    """Common table expressions of the cleaned inputs for the SQL below:
    ``h`` headers (latest version), ``l`` lines, ``c`` codes, ``p`` products,
    ``pa`` channel A log and ``ob`` channel B log. ``log_cutoff`` keeps only
    log rows loaded at or before that time."""
    cut = "" if log_cutoff is None else f" WHERE loaded_ts <= TIMESTAMP '{log_cutoff}'"
    return f"""
h AS (
  SELECT * FROM (SELECT DISTINCT order_number, subtype, store, terminal, transaction_number, loyalty_id, customer_id,
                        transaction_ts, created_ts, updated_ts, submit_date FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_ts DESC) = 1
),
l AS (SELECT DISTINCT order_number, line_number, sku, original_order_number, transaction_type, units, tax, discount,
             line_total FROM order_lines),
c AS (SELECT DISTINCT order_number, approval_code FROM tenders WHERE approval_code IS NOT NULL),
p AS (SELECT sku, max(upc) AS upc FROM products GROUP BY sku),
pa AS (
  SELECT log_order_id, approval_code, store, transaction_ts, transaction_date, loaded_ts, log_user_id
  FROM (SELECT DISTINCT log_order_id, approval_code, store, transaction_ts, transaction_date, loaded_ts, log_user_id
        FROM payments{cut})
  QUALIFY row_number() OVER (PARTITION BY log_order_id ORDER BY loaded_ts DESC) = 1
),
ob AS (
  SELECT log_order_id, order_number, loaded_ts FROM (SELECT DISTINCT log_order_id, order_number, loaded_ts
                                                     FROM order_log{cut})
  QUALIFY row_number() OVER (PARTITION BY log_order_id ORDER BY loaded_ts DESC) = 1
)
"""


_RETAIL_CTE = retail_cte()

_SALES_SELECT = """
  l.order_number, l.line_number, c.approval_code, h.store, h.terminal, h.transaction_number, h.loyalty_id,
  h.customer_id, h.transaction_ts, h.created_ts, h.updated_ts, h.submit_date, l.sku, p.upc, l.units, l.tax,
  l.discount, l.line_total, l.original_order_number, l.transaction_type, 'N' AS reconcile_flag
"""


def _sales_sql(ch: str) -> str:
    return f"""SELECT {_SALES_SELECT} FROM l JOIN h ON l.order_number = h.order_number
      LEFT JOIN c ON c.order_number = l.order_number LEFT JOIN p ON p.sku = l.sku
      WHERE coalesce(contains(lower(h.subtype), '{ch}'), false)"""


def _returns_sql(ch: str) -> str:
    return f"""SELECT {_SALES_SELECT} FROM l LEFT JOIN h ON l.order_number = h.order_number
      LEFT JOIN c ON c.order_number = l.order_number LEFT JOIN p ON p.sku = l.sku
      WHERE l.transaction_type = 'R' AND l.original_order_number IN
            (SELECT order_number FROM h WHERE coalesce(contains(lower(subtype), '{ch}'), false))"""


def _cand_sql(ch: str) -> str:
    return f"SELECT * FROM ({_sales_sql(ch)}) WHERE approval_code IS NOT NULL"


_WIDE_MATCH = """
  CASE WHEN t.order_number IS NULL THEN 'N' ELSE 'Y' END AS reconcile_flag, g.log_order_id, g.log_user_id,
  {code} AS approval_code, {order} AS order_number, t.original_order_number, t.line_number, t.transaction_number,
  t.transaction_type, t.terminal, t.store, t.sku, t.upc, t.customer_id, t.loyalty_id, t.units, t.tax, t.discount,
  t.line_total, coalesce(g.transaction_ts, t.transaction_ts) AS transaction_ts, t.created_ts, t.updated_ts
"""

MATCH_A_SQL = (
    "SELECT "
    + _WIDE_MATCH.format(code="g.approval_code", order="t.order_number")
    + f""" FROM pa g LEFT JOIN ({_cand_sql('alpha')}) t ON t.approval_code = g.approval_code AND t.store = g.store
      AND (t.submit_date IS NULL OR t.submit_date BETWEEN g.transaction_date - 1 AND g.transaction_date + 1)"""
)

_MATCH_B = (
    "SELECT "
    + _WIDE_MATCH.format(code="t.approval_code", order="coalesce(t.order_number, g.order_number)")
    + f""" FROM (SELECT log_order_id, order_number, NULL::VARCHAR AS log_user_id, NULL::TIMESTAMP AS transaction_ts
               FROM ob) g LEFT JOIN ({_cand_sql('beta')}) t ON t.order_number = g.order_number"""
)


def _retail_only_sql(ch: str, match: str) -> str:
    return f"""SELECT * FROM (SELECT DISTINCT * FROM ({_sales_sql(ch)} UNION ALL {_returns_sql(ch)}))
      WHERE order_number NOT IN (SELECT order_number FROM ({match}) WHERE order_number IS NOT NULL)"""


CHANNEL_A_LOG_SQL = "WITH " + _RETAIL_CTE + " SELECT * FROM pa"

CHANNEL_B_LOG_SQL = (
    "WITH " + _RETAIL_CTE + """ SELECT log_order_id, order_number, loaded_ts, NULL::VARCHAR AS log_user_id,
    NULL::VARCHAR AS approval_code, NULL::TIMESTAMP AS transaction_ts FROM ob"""
)

UNION_CHANNEL_LOGS_SQL = (
    "WITH " + _RETAIL_CTE + """ SELECT 'alpha' AS channel, log_order_id, approval_code, store, transaction_ts,
    transaction_date, loaded_ts, log_user_id, NULL::VARCHAR AS order_number FROM pa
    UNION ALL SELECT 'beta', log_order_id, NULL, NULL, NULL, NULL, loaded_ts, NULL, order_number FROM ob"""
)

CHANNEL_SALES_SQL = "WITH " + _RETAIL_CTE + _sales_sql("alpha")

CHANNEL_RETURNS_SQL = "WITH " + _RETAIL_CTE + _returns_sql("alpha")

TENDERED_LINES_SQL = (
    "WITH " + _RETAIL_CTE + """ SELECT order_number, line_number, approval_code, store, submit_date, transaction_ts,
    sku, upc, units, line_total, transaction_type FROM (""" + _cand_sql("alpha") + ")"
)

MATCH_BY_APPROVAL_SQL = (
    "WITH " + _RETAIL_CTE + " SELECT log_order_id, approval_code, order_number, line_number, transaction_ts,"
    " reconcile_flag FROM (" + MATCH_A_SQL + ")"
)

MATCH_BY_ORDER_NUMBER_SQL = (
    "WITH " + _RETAIL_CTE + " SELECT log_order_id, order_number, line_number, approval_code, reconcile_flag FROM ("
    + _MATCH_B + ")"
)

RETAILER_ONLY_ORDERS_SQL = (
    "WITH " + _RETAIL_CTE + " SELECT 'alpha' AS channel, order_number, line_number, approval_code, store, sku, units,"
    " line_total, transaction_type, reconcile_flag FROM (" + _retail_only_sql("alpha", MATCH_A_SQL) + ")"
    " UNION ALL SELECT 'beta', order_number, line_number, approval_code, store, sku, units, line_total,"
    " transaction_type, reconcile_flag FROM (" + _retail_only_sql("beta", _MATCH_B) + ")"
)

OUTPUT_SELECT_SQL = """
  channel, reconcile_flag, log_order_id, log_user_id, approval_code, order_number, original_order_number,
  line_number, transaction_number, transaction_type, terminal, store, sku, upc, customer_id, loyalty_id, units, tax,
  discount, line_total, strftime(transaction_ts, '%Y-%m-%d %H:%M:%S') AS transaction_ts,
  strftime(created_ts, '%Y-%m-%d %H:%M:%S') AS created_ts, strftime(updated_ts, '%Y-%m-%d %H:%M:%S') AS updated_ts
"""

_RETAIL_AS_OUTPUT = """
  'N' AS reconcile_flag, NULL::BIGINT AS log_order_id, NULL::VARCHAR AS log_user_id, approval_code, order_number,
  original_order_number, line_number, transaction_number, transaction_type, terminal, store, sku, upc, customer_id,
  loyalty_id, units, tax, discount, line_total, transaction_ts, created_ts, updated_ts
"""

RECONCILED_ROWS_SQL = (
    "SELECT 'alpha' AS channel, * FROM (" + MATCH_A_SQL + ")"
    " UNION ALL SELECT 'alpha', " + _RETAIL_AS_OUTPUT + " FROM (" + _retail_only_sql("alpha", MATCH_A_SQL) + ")"
    " UNION ALL SELECT 'beta', * FROM (" + _MATCH_B + ")"
    " UNION ALL SELECT 'beta', " + _RETAIL_AS_OUTPUT + " FROM (" + _retail_only_sql("beta", _MATCH_B) + ")"
)

RECONCILE_ORDERS_SQL = "WITH " + _RETAIL_CTE + " SELECT " + OUTPUT_SELECT_SQL + " FROM (" + RECONCILED_ROWS_SQL + ")"

RECONCILE_COUNTS_SQL = (
    "WITH " + _RETAIL_CTE + """, o AS (SELECT * FROM (""" + RECONCILED_ROWS_SQL + """))
    SELECT channel, CASE WHEN reconcile_flag = 'Y' THEN 'matched' WHEN log_order_id IS NOT NULL THEN 'log_only'
           ELSE 'retailer_only' END AS kind, count(*) AS rows, count(DISTINCT order_number) AS orders,
           count(DISTINCT log_order_id) AS log_orders
    FROM o GROUP BY 1, 2"""
)

APPROVAL_CODE_JOIN_KINDS_SQL = """
WITH lk AS (SELECT approval_code AS k FROM (SELECT DISTINCT * FROM tenders)),
     rk AS (SELECT DISTINCT approval_code AS k FROM payments)
SELECT 'inner' AS kind, (SELECT count(*) FROM lk JOIN rk ON lk.k = rk.k) AS rows
UNION ALL SELECT 'left', (SELECT count(*) FROM lk LEFT JOIN rk ON lk.k = rk.k)
UNION ALL SELECT 'right', (SELECT count(*) FROM lk RIGHT JOIN rk ON lk.k = rk.k)
UNION ALL SELECT 'full', (SELECT count(*) FROM lk FULL JOIN rk ON lk.k = rk.k)
UNION ALL SELECT 'semi', (SELECT count(*) FROM lk SEMI JOIN rk ON lk.k = rk.k)
UNION ALL SELECT 'anti', (SELECT count(*) FROM lk ANTI JOIN rk ON lk.k = rk.k)
UNION ALL SELECT 'null_safe', (SELECT count(*) FROM lk JOIN rk ON lk.k IS NOT DISTINCT FROM rk.k)
"""

ROWS_AFTER_MARK_SQL = "SELECT * FROM payments WHERE loaded_ts > TIMESTAMP '2026-05-15 00:00:00'"

HISTORY_OR_EMPTY_SQL = "SELECT * FROM payments"

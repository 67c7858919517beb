"""Marketplace order reconciliation.

Two delivery marketplaces report orders in their own logs: channel A
(``alpha``) sends a payment log matched to the retailer's card tenders by
approval code, store and a date band; channel B (``beta``) sends an order
log naming the retailer's order number. The job matches each log to the
retailer's order lines and produces one table with three kinds of rows:

- matched: flag ``Y``, a log order id and the line detail;
- log-only: flag ``N``, a log order id and no line detail;
- retailer-only: flag ``N``, a channel line with no log order id.

Every input is projected to the columns it contributes and deduplicated
before any join. Headers are reduced to their latest version, tender codes
to one row per (order, code) and products to one row per sku, so no join
multiplies lines by repeated dimension rows. All reductions are hash
aggregates with map-side combining, which keeps a hot order or SKU from
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.aggregates import latest_per_key
from orchard.operators.incremental import rows_after_mark
from orchard.operators.joins import join_date_band, left_join_spread_nulls
from orchard.operators.sets import union_fill_missing

CHANNELS = ("alpha", "beta")

HEADER_COLS = [
    "order_number", "subtype", "store", "terminal", "transaction_number", "loyalty_id", "customer_id",
    "transaction_ts", "created_ts", "updated_ts", "submit_date",
]
LINE_COLS = [
    "order_number", "line_number", "sku", "original_order_number", "transaction_type", "units", "tax",
    "discount", "line_total",
]
SALES_COLS = [
    "order_number", "line_number", "approval_code", "store", "terminal", "transaction_number", "loyalty_id",
    "customer_id", "transaction_ts", "created_ts", "updated_ts", "submit_date", "sku", "upc", "units", "tax",
    "discount", "line_total", "original_order_number", "transaction_type", "reconcile_flag",
]
TENDERED_COLS = [
    "order_number", "line_number", "approval_code", "store", "submit_date", "transaction_ts", "sku", "upc",
    "units", "line_total", "transaction_type",
]
CHANNEL_A_LOG_COLS = [
    "log_order_id", "approval_code", "store", "transaction_ts", "transaction_date", "loaded_ts", "log_user_id",
]
CHANNEL_B_LOG_COLS = ["log_order_id", "order_number", "loaded_ts", "log_user_id", "approval_code", "transaction_ts"]
OUTPUT_KEY = ["channel", "log_order_id", "approval_code", "line_number", "order_number"]
OUTPUT_COLS = [
    "channel", "reconcile_flag", "log_order_id", "log_user_id", "approval_code", "order_number",
    "original_order_number", "line_number", "transaction_number", "transaction_type", "terminal", "store", "sku",
    "upc", "customer_id", "loyalty_id", "units", "tax", "discount", "line_total", "transaction_ts", "created_ts",
    "updated_ts",
]
OUTPUT_SCHEMA = (
    "channel string, reconcile_flag string, log_order_id bigint, log_user_id string, approval_code string, "
    "order_number string, original_order_number string, line_number string, transaction_number string, "
    "transaction_type string, terminal string, store string, sku string, upc bigint, customer_id bigint, "
    "loyalty_id bigint, units double, tax double, discount double, line_total double, transaction_ts string, "
    "created_ts string, updated_ts string"
)
# Layout of the reconciliation table.
PARTITION_COLS = ["channel", "sale_day"]
TS_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss")


@dataclass(frozen=True)
class RetailTables:
    """The retailer's order tables, as delivered (repeats included)."""

    headers: DataFrame
    lines: DataFrame
    tenders: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class CleanRetail:
    """Retailer tables projected and deduplicated for matching."""

    headers: DataFrame
    lines: DataFrame
    codes: DataFrame
    products: DataFrame


def clean_retail(t: RetailTables) -> CleanRetail:
    """Latest header version per order, distinct lines, distinct non-null
    approval codes per order and one upc per sku."""
    headers = latest_per_key(t.headers.select(*HEADER_COLS), ["order_number"], "updated_ts")
    lines = t.lines.select(*LINE_COLS).distinct()
    codes = t.tenders.filter(F.col("approval_code").isNotNull()).select("order_number", "approval_code").distinct()
    products = t.products.groupBy("sku").agg(F.max("upc").alias("upc"))
    return CleanRetail(headers, lines, codes, products)


def channel_test(subtype: Column, channel: str) -> Column:
    """The header belongs to ``channel`` when its lower-cased subtype
    contains the channel text; a null subtype belongs to no channel."""
    return F.coalesce(F.lower(subtype).contains(F.lit(channel.lower())), F.lit(False))


def own_flag(channel: str) -> str:
    return f"in_{channel}"


def original_flag(channel: str) -> str:
    return f"original_in_{channel}"


def attached_sales(r: CleanRetail, more: Sequence[str] = ()) -> DataFrame:
    """Every distinct line with its own header (nulls when the header is
    missing), one row per distinct approval code of its order (a null code
    when it has none), its upc, the flag ``N`` and, per channel, whether its
    own order belongs to the channel. Both channels' sales and match
    candidates are filters of this one table. Columns of the lines named in
    ``more`` are kept as well."""
    h = r.headers
    own = h.select(
        *[c for c in h.columns if c != "subtype"], *[channel_test(F.col("subtype"), ch).alias(own_flag(ch)) for ch in CHANNELS]
    )
    out = r.lines.join(own, "order_number", "left").join(r.codes, "order_number", "left").join(r.products, "sku", "left")
    flags = [F.coalesce(F.col(own_flag(ch)), F.lit(False)).alias(own_flag(ch)) for ch in CHANNELS]
    return out.withColumn("reconcile_flag", F.lit("N")).select(*SALES_COLS, *flags, *more)


def attached_lines(r: CleanRetail) -> DataFrame:
    """:func:`attached_sales` plus, per channel, whether the line's original
    order belongs to the channel, so returns are a filter of the same
    table. Only return lines carry an original order, so only they are
    shuffled for the lookup, before anything else is joined to them."""
    orig = r.headers.select(
        F.col("order_number").alias("__original"),
        *[channel_test(F.col("subtype"), ch).alias(original_flag(ch)) for ch in CHANNELS],
    )
    flags = [original_flag(ch) for ch in CHANNELS]
    refers = (F.col("transaction_type") == "R") & F.col("original_order_number").isNotNull()
    returns = r.lines.filter(refers).join(orig, F.col("original_order_number") == F.col("__original"), "left").drop("__original")
    others = r.lines.filter(~refers).withColumns({f: F.lit(False) for f in flags})
    marked = returns.withColumns({f: F.coalesce(f, F.lit(False)) for f in flags}).unionByName(others)
    return attached_sales(replace(r, lines=marked), flags).select(*SALES_COLS, *[own_flag(ch) for ch in CHANNELS], *flags)


def channel_lines(r: CleanRetail) -> DataFrame:
    """The rows of :func:`attached_lines` that are a sale or a return of some
    channel. The others are left out as soon as the headers are known, before
    codes and products are joined."""
    mine = F.lit(False)
    for ch in CHANNELS:
        mine = mine | F.col(own_flag(ch)) | F.col(original_flag(ch))
    return attached_lines(r).filter(mine)


def sales_of(attached: DataFrame, channel: str) -> DataFrame:
    """Lines of the channel's orders (their header exists and names the
    channel), from :func:`attached_lines`."""
    return attached.filter(F.col(own_flag(channel))).select(*SALES_COLS)


def returns_of(attached: DataFrame, channel: str) -> DataFrame:
    """Return lines whose original order is a channel order, from
    :func:`attached_lines`."""
    return attached.filter((F.col("transaction_type") == "R") & F.col(original_flag(channel))).select(*SALES_COLS)


def candidates_of(attached: DataFrame, channel: str) -> DataFrame:
    """Match candidates: channel lines whose order has a coded tender."""
    return sales_of(attached, channel).filter(F.col("approval_code").isNotNull()).drop("reconcile_flag")


def channel_sales(r: CleanRetail, channel: str) -> DataFrame:
    """Lines of the channel's orders, one row per line and distinct approval
    code of its order (null code when it has none), with header and upc."""
    return sales_of(attached_sales(r), channel)


def channel_returns(r: CleanRetail, channel: str) -> DataFrame:
    """Return lines whose original order is a channel order, with their own
    header (null when missing) and their own order's codes."""
    return returns_of(attached_lines(r), channel)


def tendered_lines(r: CleanRetail, channel: str) -> DataFrame:
    """Match candidates: channel lines whose order has a coded tender, all
    columns of :func:`channel_sales` but the flag."""
    return candidates_of(attached_sales(r), channel)


def channel_a_log(payments: DataFrame) -> DataFrame:
    """One row per channel A log order, with its latest delivery."""
    return latest_per_key(payments.select(*CHANNEL_A_LOG_COLS), ["log_order_id"], "loaded_ts")


def channel_b_log(order_log: DataFrame) -> DataFrame:
    """One row per channel B log order with the order number it names; the
    columns channel B lacks are typed nulls so both logs share one shape."""
    base = latest_per_key(order_log.select("log_order_id", "order_number", "loaded_ts"), ["log_order_id"], "loaded_ts")
    return base.select(
        "log_order_id",
        "order_number",
        "loaded_ts",
        F.lit(None).cast("string").alias("log_user_id"),
        F.lit(None).cast("string").alias("approval_code"),
        F.lit(None).cast("timestamp_ntz").alias("transaction_ts"),
    )


def _cand(candidates: DataFrame, prefix: str) -> DataFrame:
    return candidates.select(*[F.col(c).alias(prefix + c) for c in candidates.columns])


def match_by_approval_wide(log: DataFrame, candidates: DataFrame, days: int = 1) -> DataFrame:
    """Channel A log orders left-joined to candidates on approval code and
    store, the candidate's submit date within ``days`` of the log's
    transaction date or null. Matched rows get ``Y``; a log order without a
    match keeps one row with null line fields and ``N``. The log's
    transaction time wins."""
    c = _cand(candidates, "c_")
    j = join_date_band(log, c, [("approval_code", "c_approval_code"), ("store", "c_store")],
                       "transaction_date", "c_submit_date", days, "left")
    return _match_rows(j, approval_code=F.col("approval_code"), order_number=F.col("c_order_number"))


def match_by_order_number_wide(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Channel B log orders left-joined to candidates on order number. An
    unmatched log order keeps its own order number and gets ``N``."""
    c = _cand(candidates, "c_")
    j = left_join_spread_nulls(log, c, [("order_number", "c_order_number")])
    return _match_rows(
        j,
        approval_code=F.col("c_approval_code"),
        order_number=F.coalesce(F.col("c_order_number"), F.col("order_number")),
    )


def _match_rows(j: DataFrame, approval_code: Column, order_number: Column) -> DataFrame:
    matched = F.col("c_order_number").isNotNull()
    return j.select(
        F.when(matched, F.lit("Y")).otherwise(F.lit("N")).alias("reconcile_flag"),
        "log_order_id",
        "log_user_id",
        approval_code.alias("approval_code"),
        order_number.alias("order_number"),
        F.col("c_original_order_number").alias("original_order_number"),
        F.col("c_line_number").alias("line_number"),
        F.col("c_transaction_number").alias("transaction_number"),
        F.col("c_transaction_type").alias("transaction_type"),
        F.col("c_terminal").alias("terminal"),
        F.col("c_store").alias("store"),
        F.col("c_sku").alias("sku"),
        F.col("c_upc").alias("upc"),
        F.col("c_customer_id").alias("customer_id"),
        F.col("c_loyalty_id").alias("loyalty_id"),
        F.col("c_units").alias("units"),
        F.col("c_tax").alias("tax"),
        F.col("c_discount").alias("discount"),
        F.col("c_line_total").alias("line_total"),
        F.coalesce(F.col("transaction_ts"), F.col("c_transaction_ts")).alias("transaction_ts"),
        F.col("c_created_ts").alias("created_ts"),
        F.col("c_updated_ts").alias("updated_ts"),
        F.col("c_submit_date").alias("submit_date"),
    )


def match_rows(attached: DataFrame, payments: DataFrame, order_log: DataFrame, channel: str,
               days: int = 1) -> DataFrame:
    """The match output of one channel, wide form."""
    candidates = candidates_of(attached, channel)
    if channel == "alpha":
        return match_by_approval_wide(channel_a_log(payments), candidates, days)
    if channel == "beta":
        return match_by_order_number_wide(channel_b_log(order_log), candidates)
    raise ValueError(f"unknown channel {channel!r}")


def retailer_only_wide(attached: DataFrame, channel: str, matches: DataFrame,
                       history_orders: DataFrame | None = None) -> DataFrame:
    """Distinct channel lines and returns whose order number is neither in
    the channel's match output nor in earlier output. Exclusion is per
    order: one logged line removes the order's other lines too. ``attached``
    holds each line and code once, so one pass finds each row once, also a
    return that is a line of the channel itself."""
    returned = (F.col("transaction_type") == "R") & F.col(original_flag(channel))
    lines = attached.filter(F.col(own_flag(channel)) | returned).select(*SALES_COLS)
    seen = matches.select("order_number").filter(F.col("order_number").isNotNull())
    if history_orders is not None:
        seen = seen.unionByName(history_orders.select("order_number"))
    return lines.join(seen.distinct(), "order_number", "left_anti")


# A stage materializes an intermediate table (for example by writing it to
# shared storage and reading it back) and returns the table to use instead.
Stage = Callable[[DataFrame, str], DataFrame]


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


def all_matches(attached: DataFrame, payments: DataFrame, order_log: DataFrame, days: int = 1) -> DataFrame:
    """The match output of every channel in one table, with a ``channel``
    column."""
    parts = [match_rows(attached, payments, order_log, ch, days).withColumn("channel", F.lit(ch)) for ch in CHANNELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_channel(attached: DataFrame, matches: DataFrame, channel: str,
                      history_orders: DataFrame | None = None) -> DataFrame:
    """Matched, log-only and retailer-only rows of one channel, typed to the
    output schema. ``matches`` is :func:`all_matches`; it feeds both the
    result and the retailer-only exclusion."""
    matches = matches.filter(F.col("channel") == channel).drop("channel")
    retail = retailer_only_wide(attached, channel, matches, history_orders)
    both = union_fill_missing(matches, retail).withColumn("channel", F.lit(channel))
    return to_output(both)


def _clock_text(name: str) -> Column:
    """A local time as text to the second, whatever the session's time zone."""
    return F.substring(F.col(name).cast("timestamp_ntz").cast("string"), 1, TS_TEXT_LENGTH)


def to_output(df: DataFrame) -> DataFrame:
    """The 23 typed output columns; timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    typed = df.select(
        F.col("channel").cast("string"),
        F.col("reconcile_flag").cast("string"),
        F.col("log_order_id").cast("bigint"),
        F.col("log_user_id").cast("string"),
        F.col("approval_code").cast("string"),
        F.col("order_number").cast("string"),
        F.col("original_order_number").cast("string"),
        F.col("line_number").cast("string"),
        F.col("transaction_number").cast("string"),
        F.col("transaction_type").cast("string"),
        F.col("terminal").cast("string"),
        F.col("store").cast("string"),
        F.col("sku").cast("string"),
        F.col("upc").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("loyalty_id").cast("bigint"),
        F.col("units").cast("double"),
        F.col("tax").cast("double"),
        F.col("discount").cast("double"),
        F.col("line_total").cast("double"),
        _clock_text("transaction_ts").alias("transaction_ts"),
        _clock_text("created_ts").alias("created_ts"),
        _clock_text("updated_ts").alias("updated_ts"),
    )
    return typed


def one_row_per_key(df: DataFrame) -> DataFrame:
    """One row per output key; should two rows share a key, the smallest
    whole row is kept, so the survivor does not depend on partitioning."""
    rest = [c for c in OUTPUT_COLS if c not in OUTPUT_KEY]
    picked = df.groupBy(*OUTPUT_KEY).agg(F.min(F.struct(*rest)).alias("__r"))
    return picked.select(*OUTPUT_KEY, *[F.col(f"__r.{c}").alias(c) for c in rest]).select(*OUTPUT_COLS)


def open_orders(r: CleanRetail, history: DataFrame, payments: DataFrame, order_log: DataFrame) -> DataFrame:
    """Order numbers a run after ``history`` can still report: orders of a
    channel not yet reported in that channel, orders with a return line
    whose original order is in a channel where the returning order is not
    yet reported, and orders the run's log rows can match (by approval code
    for channel A, by order number for channel B).

    Every other line was reported in an earlier run, or belongs to no
    channel, so leaving it out changes no output row. The set is built from
    headers, return lines, codes and the log batch, which are all much
    smaller than the order lines it then filters."""
    h = r.headers.filter(F.col("order_number").isNotNull()).select(
        "order_number", *[channel_test(F.col("subtype"), ch).alias(own_flag(ch)) for ch in CHANNELS]
    )
    returns = r.lines.filter((F.col("transaction_type") == "R") & F.col("original_order_number").isNotNull()).select(
        "order_number", F.col("original_order_number").alias("original")
    )
    returned = returns.join(h.withColumnRenamed("order_number", "original"), "original").drop("original")
    reported = history.filter(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        *[F.bool_or(F.col("channel") == ch).alias(f"reported_{ch}") for ch in CHANNELS]
    )
    unreported = F.lit(False)
    for ch in CHANNELS:
        unreported = unreported | (F.col(own_flag(ch)) & ~F.coalesce(f"reported_{ch}", F.lit(False)))
    parts = [h.unionByName(returned).join(reported, "order_number", "left").filter(unreported).select("order_number")]
    codes = channel_a_log(payments).select("approval_code").distinct()
    parts.append(r.codes.join(codes, "approval_code", "left_semi").select("order_number"))
    parts.append(channel_b_log(order_log).filter(F.col("order_number").isNotNull()).select("order_number"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def restrict_to(r: CleanRetail, orders: DataFrame) -> CleanRetail:
    """The retail tables cut to the lines and codes of ``orders`` (headers
    stay whole: a return's original order may be any order)."""
    return CleanRetail(
        r.headers, r.lines.join(orders, "order_number", "left_semi"), r.codes.join(orders, "order_number", "left_semi"),
        r.products,
    )


def reconcile_orders(retail: RetailTables, payments: DataFrame, order_log: DataFrame,
                     history: DataFrame | None = None, days: int = 1, stage: Stage = _lazy) -> DataFrame:
    """The whole reconciliation over both channels.

    ``history`` is earlier output of this job (or None): its order numbers
    are never reported again as retailer-only, and only the orders that can
    still produce rows are processed (see :func:`open_orders`), so a run
    after a small log increment does not re-join every historical line.
    ``stage`` materializes the tables read more than once (the open orders
    and their lines, the attached lines, both channels' matches); by default
    the plan stays lazy."""
    r = clean_retail(retail)
    if history is not None:
        r = restrict_to(r, stage(open_orders(r, history, payments, order_log), "open_orders"))
        r = replace(r, lines=stage(r.lines, "open_lines"))
    attached = stage(channel_lines(r), "attached_lines")
    matches = stage(all_matches(attached, payments, order_log, days), "matches")
    parts = []
    for ch in CHANNELS:
        hist = None
        if history is not None:
            hist = history.filter((F.col("channel") == ch) & F.col("order_number").isNotNull()).select("order_number")
        parts.append(reconcile_channel(attached, matches, ch, hist))
    return one_row_per_key(parts[0].unionByName(parts[1]))


def row_kind() -> Column:
    """matched, log_only or retailer_only, from the flag and log id."""
    return (
        F.when(F.col("reconcile_flag") == "Y", F.lit("matched"))
        .when(F.col("log_order_id").isNotNull(), F.lit("log_only"))
        .otherwise(F.lit("retailer_only"))
    )


def reconcile_counts(out: DataFrame) -> DataFrame:
    """Rows, distinct order numbers and distinct log orders per channel and
    row kind of the reconciliation output."""
    return out.groupBy("channel", row_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("log_order_id").alias("log_orders"),
    )


def history_keys(history: DataFrame) -> DataFrame:
    """From earlier output: every order number already reported (kind
    ``order_number``) and the log orders still pending (kind ``pending``:
    flag ``N`` with a log order id), per channel, values as text."""
    orders = history.filter(F.col("order_number").isNotNull()).select(
        "channel", F.lit("order_number").alias("kind"), F.col("order_number").cast("string").alias("value")
    )
    pending = history.filter((F.col("reconcile_flag") == "N") & F.col("log_order_id").isNotNull()).select(
        "channel", F.lit("pending").alias("kind"), F.col("log_order_id").cast("string").alias("value")
    )
    return orders.unionByName(pending).distinct()


def union_channel_logs(payments: DataFrame, order_log: DataFrame) -> DataFrame:
    """Both channel logs united by column name, missing columns null."""
    a = channel_a_log(payments).select(F.lit("alpha").alias("channel"), *CHANNEL_A_LOG_COLS)
    b = channel_b_log(order_log).select(F.lit("beta").alias("channel"), *CHANNEL_B_LOG_COLS)
    return union_fill_missing(a, b)


def pending_log_ids(output: DataFrame, channel: str) -> DataFrame:
    """Log orders of ``channel`` still unmatched in earlier output."""
    return (
        output.filter((F.col("channel") == channel) & (F.col("reconcile_flag") == "N") & F.col("log_order_id").isNotNull())
        .select("log_order_id")
        .distinct()
    )


def batch_with_retries(log: DataFrame, output: DataFrame | None, channel: str, mark) -> DataFrame:
    """Log rows loaded after ``mark`` (all rows when there is none) plus
    every row of log orders still pending in earlier output."""
    new = rows_after_mark(log, "loaded_ts", mark)
    if output is None or mark is None:
        return new
    retry = log.join(pending_log_ids(output, channel), "log_order_id", "left_semi")
    return new.unionByName(retry).distinct()


def _replaced(previous: DataFrame, latest: DataFrame, how: str) -> DataFrame:
    """Earlier rows that a run's rows replace (``left_semi``) or leave
    (``left_anti``): those of log orders reported again, and retailer-only
    rows of order numbers that are now tied to a log order."""
    logged = latest.filter(F.col("log_order_id").isNotNull())
    ids = logged.select("channel", "log_order_id").distinct()
    orders = logged.filter(F.col("order_number").isNotNull()).select("channel", "order_number").distinct()
    of_log = previous.filter(F.col("log_order_id").isNotNull()).join(ids, ["channel", "log_order_id"], how)
    of_retail = previous.filter(F.col("log_order_id").isNull()).join(orders, ["channel", "order_number"], how)
    return of_log.unionByName(of_retail)


def merge_outputs(previous: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Merge a run's rows into earlier output.

    The latest rows replace, per channel, every earlier row of a log order
    they report again, and every earlier retailer-only row of an order
    number they now tie to a log order. Everything else is kept."""
    if previous is None:
        return latest
    return one_row_per_key(_replaced(previous, latest, "left_anti").unionByName(latest))


def with_sale_day(output: DataFrame) -> DataFrame:
    """Add the date of the transaction, null without one."""
    return output.withColumn("sale_day", F.substring("transaction_ts", 1, 10).cast("date"))


def changed_partitions(previous: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Channels and sale days in which a merge adds, removes or changes a row.
    Rows replaced by equal ones cancel out."""
    if previous is None:
        return with_sale_day(latest).select(*PARTITION_COLS).distinct()
    signed = lambda df, sign: df.select(*OUTPUT_COLS, F.lit(sign).alias("sign"))
    both = signed(_replaced(previous, latest, "left_semi"), -1).unionByName(signed(latest, 1))
    net = both.groupBy(*OUTPUT_COLS).agg(F.sum("sign").alias("net")).filter("net <> 0")
    return with_sale_day(net).select(*PARTITION_COLS).distinct()

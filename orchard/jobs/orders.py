"""Order reports, repairs and feeds over the retailer's order tables, and
the part scorecard.

Each job takes ``(spark, root)``; ``*_SQL`` constants state the results that
SQL can state exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.aggregates import latest_per_key, pearson, sorted_value_lists
from orchard.operators.windows import global_row_number
from orchard.plans import repair
from orchard.plans.reconcile import HEADER_COLS
from orchard.sources.catalog import sql_over_views
from orchard.sources.files import read_csv, write_csv
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir


def _headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_headers")


def latest_header_versions(spark: SparkSession, root: str) -> DataFrame:
    """One header per order: the version with the latest update."""
    return latest_per_key(_headers(spark, root).select(*HEADER_COLS), ["order_number"], "updated_ts")


LATEST_HEADER_VERSIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM order_headers)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_ts DESC) = 1
"""


def store_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per store: count, total, mean, sample deviation and extremes of sale
    line amounts, with the first and last sale time."""
    lines = read_table(spark, root, "order_lines").distinct().filter(F.col("transaction_type") == "S")
    h = latest_header_versions(spark, root).select("order_number", "store", "transaction_ts")
    j = lines.select("order_number", "line_total").join(h, "order_number", "inner")
    return j.groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("line_total").alias("total"),
        F.avg("line_total").alias("mean"),
        F.stddev_samp("line_total").alias("stddev"),
        F.min("line_total").alias("min"),
        F.max("line_total").alias("max"),
        F.min("transaction_ts").alias("first_sale"),
        F.max("transaction_ts").alias("last_sale"),
    )


STORE_LINE_STATS_SQL = """
WITH h AS (""" + LATEST_HEADER_VERSIONS_SQL + """),
     l AS (SELECT * FROM (SELECT DISTINCT * FROM order_lines) WHERE transaction_type = 'S')
SELECT h.store, count(*) AS lines, count(DISTINCT l.order_number) AS orders, sum(l.line_total) AS total,
       avg(l.line_total) AS mean, stddev_samp(l.line_total) AS stddev, min(l.line_total) AS min,
       max(l.line_total) AS max, min(h.transaction_ts) AS first_sale, max(h.transaction_ts) AS last_sale
FROM l JOIN h ON l.order_number = h.order_number GROUP BY h.store
"""


def sku_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows with a SKU, distinct SKUs, and distinct SKU values with
    null counted once as a value."""
    lines = read_table(spark, root, "order_lines")
    return lines.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count("sku").alias("sku_rows"),
        F.count_distinct("sku").alias("distinct_skus"),
        (F.count_distinct("sku") + F.coalesce(F.max(F.col("sku").isNull().cast("int")), F.lit(0))).alias(
            "distinct_with_null"
        ),
    )


SKU_COUNTS_SQL = """
SELECT count(*) AS all_rows, count(sku) AS sku_rows, count(DISTINCT sku) AS distinct_skus,
       (SELECT count(*) FROM (SELECT DISTINCT sku FROM order_lines)) AS distinct_with_null
FROM order_lines
"""


def approx_customers_per_store(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per store: exact distinct orders and an approximate distinct customer
    count (HyperLogLog++, relative standard deviation ``rsd``). The two are
    counted apart, so that only one sketch per store is shuffled."""
    h = _headers(spark, root).withColumn("store", F.coalesce("store", F.lit("")))
    orders = h.groupBy("store").agg(F.count_distinct("order_number").alias("exact_orders"))
    return orders.join(h.groupBy("store").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")), "store")


def units_amount_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of units and line amount per transaction type."""
    lines = read_table(spark, root, "order_lines").distinct()
    both = F.col("units").isNotNull() & F.col("line_total").isNotNull()
    return lines.groupBy("transaction_type").agg(
        F.count_if(both).cast("bigint").alias("pairs"), pearson("units", "line_total").alias("correlation")
    )


def order_sku_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each order's SKU texts as one sorted list, and its line count. The
    lines are counted per (order, SKU) before the lists are gathered."""
    lines = read_table(spark, root, "order_lines").distinct()
    return sorted_value_lists(lines, ["order_number"], "sku", "skus", "line_count")


ORDER_SKU_LISTS_SQL = """
SELECT order_number, coalesce(list_sort(list(sku) FILTER (WHERE sku IS NOT NULL)), []) AS skus,
       count(*) AS line_count
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_number
"""


# Daily sale totals per store, written against three named views.
STORE_DAY_SALES_QUERY = """
SELECT h.store, CAST(h.transaction_ts AS DATE) AS sale_date, count(*) AS line_count,
       CAST(round(sum(l.line_total), 2) AS DOUBLE) AS sales
FROM {headers} h, {lines} l, {products} p
WHERE h.order_number = l.order_number AND l.sku = p.sku AND l.transaction_type = 'S'
GROUP BY h.store, CAST(h.transaction_ts AS DATE)
"""


def store_day_sales_sql(spark: SparkSession, root: str) -> DataFrame:
    """Daily sale totals per store from SQL text over named views of the
    latest headers, distinct lines and distinct product SKUs."""
    return sql_over_views(
        spark,
        STORE_DAY_SALES_QUERY,
        headers=latest_header_versions(spark, root),
        lines=read_table(spark, root, "order_lines").distinct(),
        products=read_table(spark, root, "products").select("sku").distinct(),
    )


STORE_DAY_SALES_SQL = """
WITH h AS (""" + LATEST_HEADER_VERSIONS_SQL + """),
     l AS (SELECT DISTINCT * FROM order_lines), p AS (SELECT DISTINCT sku FROM products)
SELECT h.store, CAST(h.transaction_ts AS DATE) AS sale_date, count(*) AS line_count,
       CAST(round(sum(CAST(l.line_total AS DECIMAL(38, 10))), 2) AS DOUBLE) AS sales
FROM h, l, p WHERE h.order_number = l.order_number AND l.sku = p.sku AND l.transaction_type = 'S'
GROUP BY 1, 2
"""


def order_timestamp_drift(spark: SparkSession, root: str) -> DataFrame:
    """Headers created more than a day after the sale, with hour gaps."""
    h = _headers(spark, root).distinct()
    d = repair.timestamp_drift(
        h, {"create_gap_hours": ("created_ts", "transaction_ts"), "update_gap_hours": ("updated_ts", "created_ts")}
    )
    return d.filter(F.col("create_gap_hours") > 24).select(
        "order_number", "updated_ts", "transaction_ts", "created_ts", "create_gap_hours", "update_gap_hours"
    )


ORDER_TIMESTAMP_DRIFT_SQL = """
SELECT order_number, updated_ts, transaction_ts, created_ts,
       (floor(epoch(created_ts)) - floor(epoch(transaction_ts))) / 3600.0 AS create_gap_hours,
       (floor(epoch(updated_ts)) - floor(epoch(created_ts))) / 3600.0 AS update_gap_hours
FROM (SELECT DISTINCT * FROM order_headers)
WHERE (floor(epoch(created_ts)) - floor(epoch(transaction_ts))) / 3600.0 > 24
"""


def derive_tax_feed_job(spark: SparkSession, headers: DataFrame, fraction: float, as_of, out_root: str,
                        seed: int = 7) -> DataFrame:
    """Write a repeatable sample of distinct headers, with the terminal set
    to '00' and a batch stamp, as pipe-delimited text under
    ``out_root/<batch>``; returns the feed read back."""
    batch = as_of.strftime("%Y%m%d")
    feed = repair.derive_feed(
        headers.distinct(), "order_number", fraction, seed,
        {"terminal": F.lit("00"), "batch": F.lit(batch)},
    ).select("order_number", "store", "customer_id", "terminal", "batch")
    path = f"{out_root}/{batch}"
    write_csv(feed, path, header=True, sep="|")
    return read_csv(spark, path, schema=feed.schema, header=True, sep="|")


def derive_tax_feed(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """The dated customer feed of 2026-05-29 sampled from order headers."""
    return derive_tax_feed_job(spark, _headers(spark, root), fraction, dt.date(2026, 5, 29), work_dir(spark, "tax-feed"))


def extend_sales_feed(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Distinct order lines with generated fulfilment, gift wrap and feed id."""
    lines = read_table(spark, root, "order_lines").distinct()
    ext = repair.extend_feed(lines, ["order_number", "line_number"], seed)
    return ext.select("order_number", "line_number", "sku", "units", "line_total", "fulfilment", "gift_wrap", "feed_id")


def client_roster(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients by customer and loyalty id and basket (the sorted SKU
    list of an order), numbered 1..n in one total order, with basket size."""
    lines = read_table(spark, root, "order_lines").distinct()
    baskets = sorted_value_lists(lines, ["order_number"], "sku", "basket").drop("rows")
    h = latest_header_versions(spark, root).select("order_number", "customer_id", "loyalty_id")
    clients = h.join(baskets, "order_number", "inner").select("customer_id", "loyalty_id", "basket").distinct()
    keyed = clients.withColumn("basket_text", F.array_join("basket", ","))
    numbered = global_row_number(keyed, ["customer_id", "loyalty_id", "basket_text"])
    return numbered.select("row_number", "customer_id", "loyalty_id", "basket", F.size("basket").alias("basket_size"))


def brand_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean price and mean size of parts per brand and per type."""
    part = read_table(spark, root, "part")

    def by(dim: str, col: str) -> DataFrame:
        return part.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("items"),
            F.avg("p_retailprice").alias("mean_price"),
            F.avg("p_size").alias("mean_size"),
        ).select(F.lit(dim).alias("dimension"), "value", "items", "mean_price", "mean_size")

    return by("brand", "p_brand").unionByName(by("type", "p_type"))


BRAND_SCORECARD_SQL = """
SELECT 'brand' AS dimension, p_brand AS value, count(*) AS items, avg(p_retailprice) AS mean_price,
       avg(p_size) AS mean_size FROM part GROUP BY p_brand
UNION ALL
SELECT 'type', p_type, count(*), avg(p_retailprice), avg(p_size) FROM part GROUP BY p_type
"""

UNITS_AMOUNT_CORRELATION_SQL = """
SELECT transaction_type, count(*) FILTER (WHERE units IS NOT NULL AND line_total IS NOT NULL) AS pairs,
       CASE WHEN stddev_samp(units) FILTER (WHERE line_total IS NOT NULL) > 0
             AND stddev_samp(line_total) FILTER (WHERE units IS NOT NULL) > 0
            THEN corr(units, line_total) END AS correlation
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY transaction_type
"""


# Header columns a correction feed may repair.
PATCHED_HEADER_COLUMNS = ("submit_date", "updated_ts")


def patch_header_dates(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Headers with submit date and update time patched from a correction
    feed keyed by order number: the latest correction per order is used, a
    non-null correction wins, every other column passes through, and
    corrections for unknown orders add no row."""
    fixes = repair.one_correction_per_key(
        corrections.select("order_number", *PATCHED_HEADER_COLUMNS), ["order_number"], "updated_ts"
    )
    return repair.patch_columns(base, fixes, ["order_number"], PATCHED_HEADER_COLUMNS)


def header_feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Feed fields of each order's latest header version."""
    return repair.header_feed_fields(latest_header_versions(spark, root))


HEADER_FEED_FIELDS_SQL = """
WITH h AS (""" + LATEST_HEADER_VERSIONS_SQL + """)
SELECT order_number,
       CASE WHEN length(store) >= 5 THEN store ELSE lpad(store, 5, '0') END AS store_code,
       coalesce(nullif(upper(regexp_extract(lower(subtype), 'alpha|beta', 0)), ''), 'OTHER') AS channel,
       CASE WHEN terminal IS NULL THEN NULL WHEN length(terminal) >= 2 THEN right(terminal, 2) ELSE terminal END
         AS terminal_suffix,
       CAST(date_diff('day', CAST(transaction_ts AS DATE), coalesce(submit_date, CAST(created_ts AS DATE)))
            AS INTEGER) AS submit_lag_days,
       CASE WHEN loyalty_id IS NOT NULL THEN 'member' ELSE 'guest' END AS customer_kind,
       strftime(transaction_ts, '%Y%m%d') AS sale_day,
       coalesce(customer_id, 0) AS customer_id
FROM h
"""

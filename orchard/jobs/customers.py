"""Who the retailer's customers are, and how many it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.components import connected_components
from orchard.sources.files import write_parquet
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir

PERIODS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}
SKETCH_BITS = 13  # standard error 1.04 / sqrt(2 ** 13), about 1.1 %


def store_day_summaries(headers: DataFrame) -> DataFrame:
    """One row per day and store with a mergeable sketch of its customers, null
    if it had none that are known."""
    day = F.to_date("transaction_ts").alias("day")
    return headers.groupBy(day, "store").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def save_summaries(headers: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``headers``, which must hold all of
    their orders. Days loaded earlier are replaced, all others kept, so a day can
    be loaded late or twice."""
    write_parquet(store_day_summaries(headers).hint("rebalance", "day"), path, ["day"], replace_partitions=True)


def reach(summaries: DataFrame) -> DataFrame:
    """Approximate number of distinct customers per period, its first day and
    store, and in rows without a store for the whole chain. Sketches of days are
    merged; no order is read."""
    starts = F.array(*[F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(unit, "day")).alias("starts_on")) for name, unit in PERIODS.items()])
    spread = summaries.select("store", "customers", F.inline(starts))
    merged = spread.groupBy("period", "starts_on", "store").agg(F.hll_union_agg("customers").alias("customers"))
    chain = merged.groupBy("period", "starts_on").agg(F.hll_union_agg("customers").alias("customers")).withColumn("store", F.lit(None).cast("string"))
    customers = F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("customers")
    return merged.filter("store IS NOT NULL").unionByName(chain).select("period", "starts_on", "store", customers)


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all days and derive every period from them."""
    path = work_dir(spark, "customer-summaries")
    save_summaries(read_table(spark, root, "order_headers"), path)
    return reach(spark.read.parquet(path))


def identify_customers(headers: DataFrame) -> DataFrame:
    """The person behind every customer and loyalty number.

    Numbers used in one header belong together, as do all that are linked through
    others. A person is known by the smallest customer number, or by the loyalty
    number if that is the only one. ``ids`` counts the person's numbers and
    ``orders`` the orders placed under any of them."""
    # Both kinds on one number line: customer numbers even, loyalty numbers odd.
    # Numbers of 2 ** 62 and more fail the job rather than meet others there.
    used = headers.select("order_number", "customer_id", "loyalty_id").distinct()
    ids = used.select(F.inline(F.array(
        F.struct(F.lit("customer").alias("id_kind"), F.col("customer_id").alias("id")), F.struct(F.lit("loyalty").alias("id_kind"), F.col("loyalty_id").alias("id"))
    ))).filter("id IS NOT NULL").distinct()
    node = lambda kind, value: F.when(kind == "customer", 2 * value).otherwise(2 * value + 1)
    links = used.filter("customer_id IS NOT NULL AND loyalty_id IS NOT NULL").select((2 * F.col("customer_id")).alias("a"), (2 * F.col("loyalty_id") + 1).alias("b")).distinct()
    groups = connected_components(links)
    placed = ids.withColumn("node", node(F.col("id_kind"), F.col("id"))).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    persons = placed.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("id_kind") == "customer", F.col("id"))), F.min("id")).alias("person_id"), F.count(F.lit(1)).alias("ids")
    )
    any_id = F.coalesce(2 * F.col("customer_id"), 2 * F.col("loyalty_id") + 1)
    orders = used.select("order_number", any_id.alias("node")).filter("node IS NOT NULL").distinct().join(placed.select("node", "component"), "node")
    counted = orders.select("component", "order_number").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("orders"))
    return placed.join(persons, "component").join(counted, "component").select("id_kind", "id", "person_id", "ids", "orders")


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every number in the order headers."""
    return identify_customers(read_table(spark, root, "order_headers"))


CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT order_number, 'c' || customer_id AS c, 'l' || loyalty_id AS l FROM order_headers),
edges AS (SELECT DISTINCT c AS a, l AS b FROM used WHERE c || l IS NOT NULL UNION SELECT l, c FROM used WHERE c || l IS NOT NULL),
nodes AS (SELECT c AS n FROM used WHERE c IS NOT NULL UNION SELECT l FROM used WHERE l IS NOT NULL),
reached(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reached r JOIN edges e ON e.a = r.m),
persons AS (
  SELECT n, coalesce(min(m[2:]::BIGINT) FILTER (WHERE m[1] = 'c'), min(m[2:]::BIGINT)) AS person_id, count(DISTINCT m) AS ids, count(DISTINCT order_number) AS orders
  FROM reached JOIN (SELECT order_number, c AS m FROM used UNION SELECT order_number, l FROM used) USING (m) GROUP BY n
)
SELECT CASE n[1] WHEN 'c' THEN 'customer' ELSE 'loyalty' END AS id_kind, n[2:]::BIGINT AS id, person_id, ids, orders FROM persons
"""

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.workspace import work_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours, only larger ones for ``large`` and only
    smaller ones otherwise, to the smallest node around it."""
    pairs = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = pairs.join(least, "a")
    moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
        moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    )
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) to (node, component), where the component is its smallest
    node. Nodes without a link to another one do not appear. Every round is
    written to shared storage, so nothing is computed twice."""
    spark = links.sparkSession
    path = work_dir(spark, "components")
    current = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, number = None, 0
    while True:
        current.write.parquet(f"{path}/round={number}")
        current = spark.read.parquet(f"{path}/round={number}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, number = state, number + 1
        current = _star(_star(current, large=True), large=False)
    roots = current.select("b").distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))

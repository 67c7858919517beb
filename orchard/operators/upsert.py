"""Upserts by keys that a feed may know only in part."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.files import read_or_empty, write_parquet

LOADS = ("first_load", "last_load")


def upsert_by_partial_key(target: DataFrame, source: DataFrame, keys: Sequence[str], load: int) -> DataFrame:
    """``target`` after loading ``source``, whose rows name their target row by
    four ``keys`` or by some of them.

    A source row matches the target row with the same keys, nulls alike. Failing
    that, it matches rows with the same first two keys if its last two are null,
    or with the same last three if its first is null; of several, the first by
    their keys, nulls first. So no source row updates two targets. An update sets
    last_load and every value that the source knows; if several source rows
    update one target, an exact match and then the greater value wins. Rows
    without a match are inserted.

    ``target`` has the columns of ``source`` and first_load and last_load. Rows
    that this same load inserted earlier match exactly or not at all, so loading
    a feed again changes nothing."""
    if len(keys) != 4:
        raise ValueError("upsert_by_partial_key needs exactly four keys")
    values = [c for c in source.columns if c not in keys]
    source, earlier = source.distinct(), target.filter(F.col("first_load") < load)
    found = [f"_found_{k}" for k in keys]
    named = lambda df: df.select(*[F.col(k).alias(f) for k, f in zip(keys, found)]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f)) for k, f in zip(keys, found)])

    exact = source.join(named(target), same).withColumn("_exact", F.lit(True))
    rest = source.join(named(target), same, "left_anti")

    def by(part: Sequence[str], missing: Sequence[str]) -> DataFrame:
        """Rows without ``missing``, with the first target that has their ``part``."""
        first = earlier.groupBy(*part).agg(F.min(F.struct(*keys)).alias("_first"))
        rows = rest.filter(reduce(lambda a, b: a & b, [F.col(k).isNull() for k in missing]))
        return rows.join(first, list(part)).select(*source.columns, *[F.col("_first")[k].alias(f) for k, f in zip(keys, found)], F.lit(False).alias("_exact"))

    partial = by(keys[:2], keys[2:]).unionByName(by(keys[1:], keys[:1]))
    best = [F.max(F.when(F.col(v).isNotNull(), F.struct("_exact", v)))[v].alias(f"_new_{v}") for v in values]
    updates = exact.unionByName(partial).groupBy(*found).agg(F.lit(True).alias("_updated"), *best)
    kept = target.join(updates, same, "left").select(
        *keys, *[F.coalesce(f"_new_{v}", v).alias(v) for v in values], "first_load", F.when(F.col("_updated"), load).otherwise(F.col("last_load")).alias("last_load")
    )
    inserted = rest.join(named(partial), same, "left_anti").groupBy(*keys).agg(F.lit(load).alias("first_load"), F.lit(load).alias("last_load"), *[F.max(v).alias(v) for v in values])
    return kept.unionByName(inserted)


def load_by_partial_key(spark: SparkSession, table: str, staging: str, source: DataFrame, keys: Sequence[str], load: int, buckets: int = 64) -> DataFrame:
    """Upsert a feed into the table stored at ``table`` and return the table.

    Every kind of match needs the same second key, so the table is partitioned
    by its hash, and a load reads and rewrites only the partitions that its rows
    fall into. The new rows are prepared under ``staging`` first. A load that was
    stopped at any point can be run again."""
    bucket = F.pmod(F.xxhash64(keys[1]), F.lit(buckets)).cast("int")
    schema = ", ".join([*(f"{n} {t}" for n, t in source.dtypes), *(f"{c} int" for c in LOADS), "bucket int"])
    touched = [r[0] for r in source.select(bucket.alias("bucket")).distinct().collect()]
    current = read_or_empty(spark, table, schema).filter(F.col("bucket").isin(touched)).drop("bucket")
    write_parquet(upsert_by_partial_key(current, source, keys, load).withColumn("bucket", bucket), staging)
    write_parquet(spark.read.parquet(staging).hint("rebalance", "bucket"), table, ["bucket"], replace_partitions=True)
    return spark.read.schema(schema).parquet(table).drop("bucket")

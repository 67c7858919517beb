"""Quality gates and table comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GateFailed(RuntimeError):
    """Raised by a job when a quality gate does not pass."""


def row_count_gate(df: DataFrame, predicate: Column, threshold: int) -> DataFrame:
    """One row: ``qualifying`` rows for which ``predicate`` is true (null is
    false), the ``threshold``, and ``passed`` when qualifying > threshold."""
    q = F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(q.alias("qualifying")).select(
        F.col("qualifying").cast("bigint").alias("qualifying"),
        F.lit(threshold).cast("bigint").alias("threshold"),
        (F.col("qualifying") > F.lit(threshold)).alias("passed"),
    )


def require_gate(gate: DataFrame) -> None:
    """Raise :class:`GateFailed` unless the one-row gate result passed."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise GateFailed(f"quality gate failed: {row.asDict() if row else 'no rows'}")


def compare_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """One row: ``old_rows``, ``new_rows`` and ``equal_pairs``, the number of
    (old, new) pairs equal on ``keys`` and ``measures``.

    By default two nulls are equal; with ``strict`` a null equals nothing.
    Pairs are counted from per-value multiplicities, so repeated rows never
    form a product of rows."""
    cols = list(keys) + [m for m in measures if m not in keys]
    o = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("__on"))
    n = new.groupBy(*cols).agg(F.count(F.lit(1)).alias("__nn"))
    n = n.select(*[F.col(c).alias(f"__new_{c}") for c in cols], "__nn")
    on = None
    for c in cols:
        eq = o[c].eqNullSafe(n[f"__new_{c}"])
        if strict:
            eq = eq & o[c].isNotNull()
        on = eq if on is None else on & eq
    both = o.join(n, on, "full")
    matched = F.col("__on").isNotNull() & F.col("__nn").isNotNull()
    return both.agg(
        F.coalesce(F.sum("__on"), F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce(F.sum("__nn"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("__on") * F.col("__nn"))), F.lit(0)).cast("bigint").alias("equal_pairs"),
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Row-level difference of two tables keyed by ``keys`` (unique on each
    side): one row per key present on either side with ``change`` =
    ``added``, ``removed``, ``changed`` or ``unchanged`` (measures compared
    null-safely) and the old and new value of every measure.

    One full outer join on the keys: each side is shuffled once by key, and
    no key meets more than one row from each side."""
    o = old.select(*keys, *[F.col(m).alias(f"old_{m}") for m in measures], F.lit(True).alias("__old"))
    n = new.select(*keys, *[F.col(m).alias(f"new_{m}") for m in measures], F.lit(True).alias("__new"))
    j = o.join(n, list(keys), "full")
    same = None
    for m in measures:
        eq = F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("__old").isNull(), F.lit("added"))
        .when(F.col("__new").isNull(), F.lit("removed"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(*keys, change.alias("change"), *[f"old_{m}" for m in measures], *[f"new_{m}" for m in measures])


FINGERPRINT_BUCKETS = 1024


def row_bucket(df: DataFrame) -> Column:
    """The bucket that a row's content falls into."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(FINGERPRINT_BUCKETS))


def fingerprints(df: DataFrame) -> DataFrame:
    """Rows of each bucket and the sums of two hashes over them, which do not
    depend on the order of rows. Equal tables have equal fingerprints; different
    ones agree by a chance of one in 2 ** 128. Only sums are shuffled."""
    code = lambda seed: F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(20,0)"))
    return df.groupBy(row_bucket(df).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), code(1).alias("a"), code(2).alias("b"))


def unmatched_rows(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Number of rows of ``old`` without a counterpart in ``new``, and the
    reverse. Both have the same columns; repeated rows need as many counterparts."""
    both = old.withColumn("_old", F.lit(1)).unionByName(new.withColumn("_old", F.lit(-1)))
    more = both.groupBy(*old.columns).agg(F.sum("_old").alias("more"))
    total = lambda side: F.coalesce(F.sum(F.greatest(side, F.lit(0))), F.lit(0))
    return tuple(more.agg(total(F.col("more")), total(-F.col("more"))).first())

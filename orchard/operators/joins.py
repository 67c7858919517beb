"""Join operators beyond a plain equi-join.

Spark chooses the physical join (broadcast, shuffled hash or sort-merge) and
adaptive execution revises the choice with run-time sizes; nothing here forces
a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which null keys match each other; each key
    appears once in the result, taken from the left side (right side for a
    right join, either for a full join)."""
    lk = [f"__l_{k}" for k in keys]
    rk = [f"__r_{k}" for k in keys]
    l2 = left.withColumnsRenamed(dict(zip(keys, lk)))
    r2 = right.withColumnsRenamed(dict(zip(keys, rk)))
    cond = None
    for a, b in zip(lk, rk):
        c = l2[a].eqNullSafe(r2[b])
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, how)
    merged = [F.coalesce(F.col(a), F.col(b)).alias(k) for k, a, b in zip(keys, lk, rk)]
    rest = [c for c in joined.columns if c not in lk and c not in rk]
    return joined.select(*merged, *rest)


def join_with_sentinel(left: DataFrame, right: DataFrame, keys: Sequence[str], sentinel: str, how: str = "inner") -> DataFrame:
    """Join after replacing null keys (only the keys) by ``sentinel`` on both
    sides; a real value equal to the sentinel then matches the nulls too."""
    fill = {k: F.coalesce(F.col(k), F.lit(sentinel)) for k in keys}
    return left.withColumns(fill).join(right.withColumns(fill), list(keys), how)


def join_date_band(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_date: str,
    right_date: str,
    days: int,
    how: str = "left",
) -> DataFrame:
    """Left or inner join on the equal pairs ``on`` with ``right_date`` within
    ``days`` of ``left_date`` (inclusive) or null.

    Time is cut into spans of a week or more, and the span is a join key like
    the others, so rows of a frequent key meet only those of nearby dates, in
    tasks of their own. A right row goes to the one or two spans that its band
    touches; one without a date goes to the spans in which the left side has
    its key. Each pair of rows meets once."""
    if how not in ("left", "inner"):
        raise ValueError(f"join_date_band is a left or inner join, not {how!r}")
    length = max(7, 4 * days)

    def span(date: Column) -> Column:
        return F.floor(F.unix_date(date) / length)

    # Left rows without a date match only right rows without one; they have a
    # span that no date lies in.
    l = left.withColumn("__span_l", F.coalesce(span(F.col(left_date)), F.lit(-(1 << 40))))
    keys = [(f"__undated_{i}", f"__key_{i}") for i in range(len(on))]
    used = l.groupBy(*[F.col(a).alias(k) for (a, _), (_, k) in zip(on, keys)]).agg(F.collect_set("__span_l").alias("__used"))
    undated = {u: F.when(F.col(right_date).isNull(), F.col(b)) for (_, b), (u, _) in zip(on, keys)}
    touched = F.array_distinct(F.array(span(F.date_sub(right_date, days)), span(F.date_add(right_date, days))))
    r = left_join_spread_nulls(right.withColumns(undated), used, keys)
    r = r.withColumn("__span_r", F.explode(F.when(F.col(right_date).isNull(), F.col("__used")).otherwise(touched)))
    r = r.drop("__used", *[c for pair in keys for c in pair])
    cond = l["__span_l"] == r["__span_r"]
    for a, b in on:
        cond = cond & (l[a] == r[b])
    band = r[right_date].isNull() | r[right_date].between(F.date_sub(l[left_date], days), F.date_add(l[left_date], days))
    return l.join(r, cond & band, how).drop("__span_l", "__span_r")


def join_partial_key(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    on: Sequence[str] = (),
    source_prefix: str = "s_",
    target_prefix: str = "t_",
) -> DataFrame:
    """Match ``source`` rows to ``target`` rows when all four ``keys`` are
    equal; or the first two are equal and the source's last two are null; or
    the last three are equal and the source's first key is null. Null never
    equals anything. Columns ``on`` must always be equal. Every column of
    the result carries the prefix of its side.

    The three branches exclude each other, so the result is the union of
    three equi-joins. Each branch has its own hash keys, and the source rows
    of a branch are selected by their null pattern before joining, so no
    branch compares all pairs."""
    if len(keys) != 4:
        raise ValueError("join_partial_key needs exactly four keys")
    s = source.select(*[F.col(c).alias(source_prefix + c) for c in source.columns])
    t = target.select(*[F.col(c).alias(target_prefix + c) for c in target.columns])
    k1, k2, k3, k4 = keys

    def sc(k: str) -> Column:
        return F.col(source_prefix + k)

    full = s.filter(sc(k1).isNotNull() & sc(k2).isNotNull() & sc(k3).isNotNull() & sc(k4).isNotNull())
    head = s.filter(sc(k1).isNotNull() & sc(k2).isNotNull() & sc(k3).isNull() & sc(k4).isNull())
    tail = s.filter(sc(k1).isNull() & sc(k2).isNotNull() & sc(k3).isNotNull() & sc(k4).isNotNull())

    def branch(src: DataFrame, eq: Sequence[str]) -> DataFrame:
        cond = None
        for k in [*on, *eq]:
            c = src[source_prefix + k] == t[target_prefix + k]
            cond = c if cond is None else cond & c
        return src.join(t, cond, "inner")

    return branch(full, keys).unionByName(branch(head, [k1, k2])).unionByName(branch(tail, [k2, k3, k4]))


def join_kind_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row count of each join kind of ``left`` and ``right`` on one key.

    Kinds are inner, left, right, full, semi, anti (null never matches) and
    null_safe (an inner join where null matches null). Both sides are first
    reduced to (key, multiplicity), so the counts come from joins of distinct
    keys and never materialise a product of repeated keys."""
    lc = left.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("ln"))
    rc = right.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rn"))
    j = lc.join(rc, lc["k"].eqNullSafe(rc["k"]), "full")
    ln = F.coalesce(F.col("ln"), F.lit(0))
    rn = F.coalesce(F.col("rn"), F.lit(0))
    has_key = F.coalesce(lc["k"], rc["k"]).isNotNull()
    matched = has_key & (ln > 0) & (rn > 0)
    pairs = F.when(matched, ln * rn).otherwise(F.lit(0))
    left_only = F.when(matched, F.lit(0)).otherwise(ln)
    right_only = F.when(matched, F.lit(0)).otherwise(rn)
    totals = j.agg(
        F.sum(pairs).alias("inner"),
        F.sum(pairs + left_only).alias("left"),
        F.sum(pairs + right_only).alias("right"),
        F.sum(pairs + left_only + right_only).alias("full"),
        F.sum(F.when(matched, ln).otherwise(F.lit(0))).alias("semi"),
        F.sum(left_only).alias("anti"),
        F.sum(ln * rn).alias("null_safe"),
    )
    kinds = ["inner", "left", "right", "full", "semi", "anti", "null_safe"]
    stacked = ", ".join(f"'{k}', `{k}`" for k in kinds)
    return totals.selectExpr(f"stack({len(kinds)}, {stacked}) as (kind, rows)").select(
        "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def left_join_spread_nulls(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                           buckets: int = 4096) -> DataFrame:
    """Left outer equi-join on ``pairs`` of (left column, right column).

    A left row with a null key can match nothing, but a plain left join
    still shuffles it by that key, and every such row hashes to the same
    partition: with a key that is mostly null (return references on sale
    lines) one task would receive most of the table. Here both sides also
    join on a salt: 0 for rows whose keys are all present, and for the
    others a bucket from a hash of the whole row, so null-key rows spread
    over ``buckets`` partitions and pass through unmatched. The salt is
    deterministic, so a retried task sends every row where it went before."""
    present = None
    for a, _ in pairs:
        c = F.col(a).isNotNull()
        present = c if present is None else present & c
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    l = left.withColumn("__salt_l", F.when(present, F.lit(0)).otherwise(F.pmod(row_hash, F.lit(buckets)) + 1))
    # The right salt is 0 on every row. It is written as an expression of a
    # key column that the optimizer cannot fold to a constant; a constant
    # would turn the salt into a residual condition and drop it from the
    # shuffle keys.
    r = right.withColumn("__salt_r", F.pmod(F.xxhash64(F.col(pairs[0][1])), F.lit(1)))
    cond = l["__salt_l"] == r["__salt_r"]
    for a, b in pairs:
        cond = cond & (l[a] == r[b])
    return l.join(r, cond, "left").drop("__salt_l", "__salt_r")

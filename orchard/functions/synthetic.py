"""Deterministic generated columns.

Each generated value is a pure function of a row key and a seed, computed
with Spark's built-in 64-bit hash. Reruns, retried tasks and different
partitionings therefore give the same values, which a per-task random
generator or the wall clock cannot promise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _key_hash(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def synthetic_choice(keys: Sequence[ColumnOrName], values: Sequence[str], seed: int) -> Column:
    """A uniform pick from ``values`` for each key."""
    idx = F.pmod(_key_hash(keys, seed, "choice"), F.lit(len(values))).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), idx)


def synthetic_flag(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """A fair boolean for each key."""
    return F.pmod(_key_hash(keys, seed, "flag"), F.lit(2)) == F.lit(0)


def keep_by_hash(keys: Sequence[ColumnOrName], fraction: float, seed: int) -> Column:
    """A repeatable sample predicate: keeps a row when the hash of its key
    and the seed falls in the lowest ``fraction`` of the 64-bit range, so a
    rerun over the same keys keeps the same rows."""
    buckets = 1_000_000
    return F.pmod(_key_hash(keys, seed, "sample"), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))

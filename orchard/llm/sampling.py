"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bound(rows: int, most: int) -> int | None:
    """The signed 64-bit value below which about ``most`` of ``rows`` hashes lie;
    none is needed if there are no more rows than that."""
    return None if rows <= most else -(2**63) + (most << 64) // rows


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, most: int, labels: int = 100) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer, chosen by
    a hash of the id. Rows without a label are left out; of more than ``labels``
    different ones, the most frequent are taken."""
    rows = rows.filter(F.col(label_col).isNotNull())
    counts = rows.groupBy(label_col).count().orderBy(F.desc("count"), label_col).limit(labels).collect()
    chosen = F.lit(False)
    for label, n in counts:
        bound = hash_bound(n, most)
        chosen = chosen | ((F.col(label_col) == F.lit(label)) & (F.lit(True) if bound is None else F.xxhash64(id_col) < bound))
    return rows.filter(chosen)

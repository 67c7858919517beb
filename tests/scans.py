"""Which stored tables a query reads."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


def tables_read(df: DataFrame) -> Counter[str]:
    """How often the optimized plan of ``df`` reads each stored table."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [leaves.apply(i) for i in range(leaves.size()) if leaves.apply(i).nodeName().startswith("LogicalRelation")]
    return Counter(leaf.relation().location().rootPaths().mkString().rsplit("/", 1)[-1] for leaf in files)

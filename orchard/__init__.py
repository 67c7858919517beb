"""orchard: batch analytics on Spark DataFrames.

The package is a set of DataFrame-in, DataFrame-out functions for trip
analytics, marketplace order reconciliation, daily inventory snapshots,
data repair and reporting, plus the readers, writers and catalog helpers
those jobs need. Every transform is lazy: planning, pushdown, join choice
and shuffles are left to Spark's optimizer and adaptive execution.

Layout:

- ``functions``: column expressions (dates, text tests, lenient casts,
  deterministic pseudo-random columns).
- ``operators``: reusable table operators (joins, deduplication, windows,
  unions, quality gates, high-water marks).
- ``sources``: file, catalog and JDBC input and output.
- ``plans``: the domain pipelines built from the operators.
- ``streaming``: Structured Streaming versions of two pipelines.
- ``jobs``: runnable jobs that read a folder of Parquet tables and return
  the result of one pipeline step.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]

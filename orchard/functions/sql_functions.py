"""Functions registered for SQL text.

They are SQL-bodied temporary functions: Spark inlines their bodies into
the plans that call them, so they run inside whole-stage code generation
with no Python at run time. Registration is per session and idempotent.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> parameter list, return type and body.
SQL_FUNCTIONS = {
    # The nearest multiple of ``seconds`` of a wall-clock timestamp, halves
    # rounded away from zero (the same value as dates.nearest_time_bucket).
    "orchard_nearest_mark": (
        "(ts TIMESTAMP_NTZ, seconds INT) RETURNS TIMESTAMP_NTZ "
        "RETURN timestampadd(SECOND, CAST(round(unix_timestamp(ts) / seconds) AS BIGINT) * seconds, "
        "TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    ),
    # A trip with fewer than ``below`` passengers; unknown passengers give
    # null, which no filter keeps (the same test as trips.shareable).
    "orchard_is_shareable": "(passengers INT, below INT) RETURNS BOOLEAN RETURN passengers < below",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register every function of :data:`SQL_FUNCTIONS` as a temporary
    function of ``spark``; returns their names."""
    for name, signature in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature}")
    return list(SQL_FUNCTIONS)

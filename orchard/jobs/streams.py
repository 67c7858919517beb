"""Streaming jobs over a folder of tables.

Each job streams its input tables from ``root`` with declared schemas,
processes everything available, stops, and returns the table it maintains.
Progress lives in a checkpoint under the session's shared folder, so the
same call with the same paths resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.jobs import reconcile, trips
from orchard.sources.tables import read_table, table_glob
from orchard.sources.workspace import work_dir
from orchard.streaming import logs as log_stream
from orchard.streaming.files import DEFAULT_MAX_FILES
from orchard.streaming import trips as trip_stream


def ride_share_groups_stream_job(spark: SparkSession, trips_path: str, zones: DataFrame, base: str,
                                 max_files: int | None = DEFAULT_MAX_FILES,
                                 compact_every: int = trip_stream.COMPACT_EVERY) -> DataFrame:
    """Consume the trips under ``trips_path`` into the group table under
    ``base`` (resuming from ``base``'s checkpoint) and return the groups."""
    q = trip_stream.start_ride_share_groups(spark, trips_path, f"{base}/table", f"{base}/checkpoint",
                                            max_files=max_files, compact_every=compact_every)
    q.awaitTermination()
    return trip_stream.ride_share_groups_table(spark, f"{base}/table", zones)


def ride_share_groups_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ride-sharing groups kept up to date from the trips stream."""
    return ride_share_groups_stream_job(
        spark, table_glob(root, "trips"), read_table(spark, root, "zones"), work_dir(spark, "ride-share-stream")
    )


RIDE_SHARE_GROUPS_STREAM_SQL = trips.RIDE_SHARE_GROUPS_SQL


def channel_log_stream_job(spark: SparkSession, payments_path: str, order_log_path: str, base: str,
                           max_files: int | None = DEFAULT_MAX_FILES, compact_every: int = log_stream.COMPACT_EVERY) -> DataFrame:
    """Consume both log streams into the log table under ``base`` (resuming
    from ``base``'s checkpoint) and return the table."""
    q = log_stream.start_channel_log(spark, payments_path, order_log_path, f"{base}/table", f"{base}/checkpoint",
                                     max_files=max_files, compact_every=compact_every)
    q.awaitTermination()
    return log_stream.channel_log_table(spark, f"{base}/table")


def channel_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both marketplace logs ingested as streams into one log table."""
    return channel_log_stream_job(
        spark, table_glob(root, "payments"), table_glob(root, "order_log"), work_dir(spark, "channel-log-stream")
    )


CHANNEL_LOG_STREAM_SQL = (
    "WITH " + reconcile.retail_cte() + """
SELECT 'alpha' AS channel, log_order_id, NULL::VARCHAR AS order_number, approval_code, store, transaction_ts,
       transaction_date, log_user_id, loaded_ts FROM pa
UNION ALL
SELECT 'beta', log_order_id, order_number, NULL, NULL, NULL, NULL, NULL, loaded_ts FROM ob
"""
)

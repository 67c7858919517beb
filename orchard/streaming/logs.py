"""One deduplicated log table fed by both marketplace logs as streams.

Channel A (``payments``) and channel B (``order_log``) rows are brought to
one shape, tagged with their channel and read as a single streaming union.
The table is upserted by (channel, log order) in merge-on-read form: every
micro-batch writes the latest delivery of each key it holds as a batch
folder, and reading the table keeps the latest delivery per key across
folders. A re-delivery or an exact repeat, however late, therefore replaces
a row instead of adding one, and no per-key state is held between batches.
Picking the latest per key is associative, which is what lets the batches
be reduced independently and in any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.operators.aggregates import latest_per_key
from orchard.streaming.files import DEFAULT_MAX_FILES, file_stream, read_batches, start_batches

PAYMENTS_SCHEMA = (
    "log_order_id bigint, approval_code string, store string, transaction_ts timestamp_ntz, "
    "transaction_date date, loaded_ts timestamp_ntz, log_user_id string"
)
ORDER_LOG_SCHEMA = "log_order_id bigint, order_number string, courier_status string, loaded_ts timestamp_ntz"

LOG_KEY = ["channel", "log_order_id"]
LOG_SCHEMA = (
    "channel string, log_order_id bigint, order_number string, approval_code string, store string, "
    "transaction_ts timestamp_ntz, transaction_date date, log_user_id string, loaded_ts timestamp_ntz"
)
LOG_COLUMNS = [f.split()[0] for f in LOG_SCHEMA.split(", ")]


def log_rows(payments: DataFrame, order_log: DataFrame) -> DataFrame:
    """Both logs in one shape with a channel column; the columns a channel
    lacks are typed nulls. Works on streaming and static inputs alike."""
    a = payments.select(
        F.lit("alpha").alias("channel"), "log_order_id", F.lit(None).cast("string").alias("order_number"),
        "approval_code", "store", "transaction_ts", "transaction_date", "log_user_id", "loaded_ts",
    )
    b = order_log.select(
        F.lit("beta").alias("channel"), "log_order_id", "order_number",
        F.lit(None).cast("string").alias("approval_code"), F.lit(None).cast("string").alias("store"),
        F.lit(None).cast("timestamp_ntz").alias("transaction_ts"), F.lit(None).cast("date").alias("transaction_date"),
        F.lit(None).cast("string").alias("log_user_id"), "loaded_ts",
    )
    return a.unionByName(b)


def latest_log_rows(rows: DataFrame) -> DataFrame:
    """The latest delivery of each (channel, log order)."""
    return latest_per_key(rows.select(*LOG_COLUMNS), LOG_KEY, "loaded_ts")


# Batches between snapshots of the log table.
COMPACT_EVERY = 50


def start_channel_log(spark: SparkSession, payments_path: str, order_log_path: str, table_path: str, checkpoint: str,
                      max_files: int | None = DEFAULT_MAX_FILES, available_now: bool = True,
                      interval: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the query that upserts both
    log streams into the table at ``table_path``."""
    rows = log_rows(
        file_stream(spark, payments_path, PAYMENTS_SCHEMA, max_files),
        file_stream(spark, order_log_path, ORDER_LOG_SCHEMA, max_files),
    )
    return start_batches(rows, latest_log_rows, table_path, checkpoint, available_now=available_now,
                         interval=interval, combine=latest_log_rows, schema=LOG_SCHEMA,
                         compact_every=compact_every)


def channel_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The log table as it stands: one row per (channel, log order)."""
    return latest_log_rows(read_batches(spark, table_path, LOG_SCHEMA))

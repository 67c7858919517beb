"""Micro-batch output shared by the streaming jobs.

Each micro-batch is reduced on the cluster and written to its own folder,
``batch_id=<n>``, under the job's table path, replacing whatever an earlier
attempt of the same batch left there. Spark logs a batch's input offsets in
the checkpoint before running it and re-runs the same batch after a
failure, so a replayed batch rewrites the same folder and no row is counted
twice. Readers combine the batch folders (a sum or a latest-per-key pick),
which needs no state store and accepts rows of any lateness.

So that reading does not grow with the age of the stream, every
``compact_every`` batches the job combines the latest snapshot and the
batches after it into a new snapshot, ``_compacted/upto=<n>``, and only
then records ``n`` in ``_compacted_log``. Readers take the latest recorded
snapshot plus the batches after it; a snapshot whose write did not finish
is never recorded, and the replayed batch writes it again. Folders whose
names start with an underscore are invisible to the table's own listing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orchard.sources.files import read_or_empty

BATCH_COLUMN = "batch_id"
COMPACTED = "_compacted"
COMPACTED_LOG = "_compacted_log"


# Files per micro-batch unless a job asks otherwise: a backlog (a first
# run over history, a restart after an outage) is then consumed in bounded
# steps instead of one batch the size of the whole backlog.
DEFAULT_MAX_FILES = 1000


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob), read with
    a declared schema, oldest files first, at most ``max_files`` files per
    micro-batch (no limit with None)."""
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    """The last batch covered by a recorded snapshot, or None."""
    log = read_or_empty(spark, f"{table_path.rstrip('/')}/{COMPACTED_LOG}", "upto bigint")
    row = log.agg(F.max("upto").alias("upto")).first()
    return None if row is None or row["upto"] is None else int(row["upto"])


def read_batches(spark: SparkSession, table_path: str, schema: StructType | str, upto: int | None = None) -> DataFrame:
    """The rows to combine for the table as it stands (or as of batch
    ``upto``): the latest recorded snapshot, if any, plus every batch written
    after it. Empty with ``schema`` before the first batch."""
    base = table_path.rstrip("/")
    snap = latest_snapshot(spark, base)
    if snap is not None and upto is not None and snap > upto:
        snap = None
    df = read_or_empty(spark, base, schema)
    if BATCH_COLUMN in df.columns:
        if snap is not None:
            df = df.filter(F.col(BATCH_COLUMN) > F.lit(snap))
        if upto is not None:
            df = df.filter(F.col(BATCH_COLUMN) <= F.lit(upto))
        df = df.drop(BATCH_COLUMN)
    if snap is not None:
        df = df.unionByName(spark.read.schema(schema).parquet(f"{base}/{COMPACTED}/upto={snap}"))
    return df


def compact_batches(spark: SparkSession, table_path: str, schema: StructType | str,
                    combine: Callable[[DataFrame], DataFrame], upto: int) -> None:
    """Write ``combine`` of everything up to batch ``upto`` as a snapshot,
    then record it. Does nothing when a later snapshot is recorded."""
    base = table_path.rstrip("/")
    last = latest_snapshot(spark, base)
    if last is not None and last >= upto:
        return
    combine(read_batches(spark, base, schema, upto)).write.mode("overwrite").parquet(f"{base}/{COMPACTED}/upto={upto}")
    spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(f"{base}/{COMPACTED_LOG}")


def start_batches(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str,
                  name: str | None = None, available_now: bool = True, interval: str | None = None,
                  combine: Callable[[DataFrame], DataFrame] | None = None, schema: StructType | str | None = None,
                  compact_every: int | None = None) -> StreamingQuery:
    """Start a query that writes ``reduce(batch)`` of every micro-batch to
    its own batch folder. ``available_now`` processes what is there and
    stops; otherwise the query runs on ``interval`` (or as fast as it can).
    With ``combine``, ``schema`` and ``compact_every``, every
    ``compact_every``-th batch also writes a snapshot."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(batch_folder(table_path, batch_id))
        if combine is not None and compact_every and (batch_id + 1) % compact_every == 0:
            compact_batches(batch.sparkSession, table_path, schema, combine, batch_id)

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()

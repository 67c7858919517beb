"""File readers and writers.

Formats are named explicitly, text sources get declared schemas (schema
inference costs an extra pass over the data and guesses types), and every
writer overwrites its target unless it says otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Compression codecs accepted for JSON and CSV output.
TEXT_CODECS = ("gzip", "bzip2", "lz4", "snappy", "deflate")

# Timestamp text patterns that keep microseconds (the defaults keep milliseconds).
TS_NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text written for null by the delimited writer, so that null and the empty
# string stay apart in a round trip.
NULL_MARKER = "\\N"

# Malformed-row policies of the JSON and CSV readers.
READ_MODES = {"permissive": "PERMISSIVE", "dropmalformed": "DROPMALFORMED", "failfast": "FAILFAST"}


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, mode: str = "permissive",
              date_format: str | None = None, allow_single_quotes: bool = False, malformed: str | None = None) -> DataFrame:
    """JSON lines; with a schema, fields bind by name. ``mode`` decides what
    a malformed line gives: an all-null row, nothing, or a failed job. The
    text column ``malformed`` of the schema, if named, gets the whole line."""
    r = (
        spark.read.option("mode", READ_MODES[mode.lower()])
        .option("timestampNTZFormat", TS_NTZ_PATTERN)
        .option("timestampFormat", TS_PATTERN)
    )
    if date_format:
        r = r.option("dateFormat", date_format)
    if allow_single_quotes:
        r = r.option("allowSingleQuotes", "true")
    if malformed:
        r = r.option("columnNameOfCorruptRecord", malformed)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def write_json(df: DataFrame, path: str, codec: str | None = None) -> None:
    """Overwrite ``path`` with JSON lines, optionally compressed; timestamps
    keep their microseconds."""
    w = df.write.mode("overwrite").option("timestampNTZFormat", TS_NTZ_PATTERN).option("timestampFormat", TS_PATTERN)
    if codec:
        if codec not in TEXT_CODECS:
            raise ValueError(f"unknown codec {codec!r}; use one of {TEXT_CODECS}")
        w = w.option("compression", codec)
    w.json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             sep: str = ",", mode: str = "permissive", infer: bool = False, null_value: str = "",
             multi_line: bool = False, malformed: str | None = None) -> DataFrame:
    """Delimited text. With a schema, columns bind by position; without one
    every column is text unless ``infer`` asks for a typing pass. A field
    equal to ``null_value`` is null. Texts with line breaks need
    ``multi_line``, which reads each file in one task. The text column
    ``malformed`` of the schema, if named, gets every line whose fields don't
    match the columns."""
    r = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("mode", READ_MODES[mode.lower()])
        .option("nullValue", null_value)
        .option("multiLine", str(multi_line).lower())
    )
    if malformed:
        r = r.option("columnNameOfCorruptRecord", malformed)
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", "true")
    return r.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", codec: str | None = None,
              null_value: str = "") -> None:
    """Overwrite ``path`` with delimited text. Null is written as
    ``null_value`` and the empty string as a quoted empty field; with
    ``null_value=NULL_MARKER`` both survive a read with the same marker.
    Leading and trailing spaces are kept."""
    w = (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if codec:
        w = w.option("compression", codec)
    w.csv(path)


def protect_marker(df: DataFrame) -> DataFrame:
    """Give texts that read like ``NULL_MARKER`` a leading ``=``, one more if
    they have some, so that they are not taken for null."""
    return _map_texts(df, lambda c: F.when(c.rlike(r"^=*\\N$"), F.concat(F.lit("="), c)).otherwise(c))


def restore_marker(df: DataFrame) -> DataFrame:
    """Undo :func:`protect_marker` after reading."""
    return _map_texts(df, lambda c: F.when(c.rlike(r"^=+\\N$"), F.substring(c, 2, F.length(c))).otherwise(c))


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in df.schema])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its own schema."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace_partitions: bool = False) -> None:
    """Overwrite Parquet at ``path``. With ``replace_partitions`` only the
    partitions present in ``df`` are replaced and the others are kept."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table stored at a path, in the named format (``delta`` needs its
    connector on the classpath; without it Spark fails with
    ``DATA_SOURCE_NOT_FOUND`` rather than misreading the files)."""
    return spark.read.format(fmt).load(path)


def write_table_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a path-addressed table in the named format."""
    df.write.format(fmt).mode("overwrite").save(path)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "PATH_NOT_FOUND" in str(err))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when the path
    does not exist. Any other failure (corrupt files, no permission) is
    raised, so a broken input is never mistaken for an empty one."""
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, without doubled slashes and dots."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(hadoop).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """Whether one path is the other or lies inside it."""
    x, y = (_full_path(spark, p).rstrip("/") + "/" for p in (a, b))
    return x.startswith(y) or y.startswith(x)


def read_text_records(spark: SparkSession, path: str, sep: str, schema: StructType, header_line: str | None = None) -> DataFrame:
    """Typed records from plain delimited lines.

    A line equal to ``header_line`` is dropped; fields are split on the
    literal ``sep``; an empty field is null; each field is cast to its
    declared type, a value that does not fit becoming null."""
    lines = spark.read.text(path)
    if header_line is not None:
        lines = lines.filter(F.col("value") != F.lit(header_line))
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def write_rebalanced(df: DataFrame, path: str, n: int, merge: bool = False, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``n`` files of near-equal row counts (a round
    robin shuffle), or with at most ``n`` files by merging partitions without
    a shuffle when ``merge`` is set."""
    out = df.coalesce(n) if merge else df.repartition(n)
    out.write.format(fmt).mode("overwrite").save(path)


def write_partitioned_files(df: DataFrame, path: str, by: str, files_per_value: int, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by column ``by`` with ``files_per_value`` files
    per value (fewer only if a value has too few rows), replacing only the
    values present.

    Every value and file has a task of its own; rows are dealt to the files of
    their value by a hash of the whole row. The distinct values, one folder
    each, are listed by the driver."""
    values = [r[0] for r in df.select(by).distinct().collect()]
    numbered = df.sparkSession.createDataFrame(list(enumerate(values)), StructType([StructField("__value_no", LongType()), StructField("__value", df.schema[by].dataType)]))
    file_no = F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.lit(files_per_value))
    spread = df.join(F.broadcast(numbered), df[by].eqNullSafe(numbered["__value"]))
    spread = spread.repartitionById(max(1, len(values) * files_per_value), (F.col("__value_no") * files_per_value + file_no).cast("int"))
    out = spread.drop("__value_no", "__value")
    out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).save(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Overwrite ``path`` with exactly one data file. Meant for small,
    bounded extracts: every row passes through one task."""
    w = df.coalesce(1).write.format(fmt).mode("overwrite")
    if fmt == "csv":
        w = w.option("header", str(header).lower())
    w.save(path)


def data_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """The data files that make up the table at ``path``."""
    return spark.read.format(fmt).load(path).inputFiles()

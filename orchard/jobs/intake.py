"""Intake of delivered files: profile them, type them, set bad rows aside."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orchard.functions.dates import parse_dates
from orchard.operators.aggregates import earliest_per_key
from orchard.plans.repair import conform_schema
from orchard.sources.files import read_csv, read_json

_NUMBER = r"-?(0|[1-9][0-9]*)"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Types that a text column can take, the first that fits wins: how a value
# must be written, and the Spark type that it must convert to.
COLUMN_TYPES = {
    "bigint": (rf"^{_NUMBER}\z", "bigint"),
    "double": (rf"^{_NUMBER}(\.[0-9]+)?([eE][+-]?[0-9]+)?\z", "double"),
    "date": (rf"^{_DAY}\z", "date"),
    "timestamp": (rf"^{_DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?\z", "timestamp_ntz"),
}


def profile_feed(feed: DataFrame, name: str) -> DataFrame:
    """One row per column of an all-text ``feed``: its position, the first of
    ``COLUMN_TYPES`` that fits every value (else string, or unknown without
    any value), rows, nulls and the approximate number of distinct values.
    All columns are profiled in a single pass."""
    measures = []
    for n, column in enumerate(feed.columns):
        value = F.nullif(F.col(f"`{column}`"), F.lit(""))
        measures += [F.count(value).alias(f"values_{n}"), F.approx_count_distinct(value, 0.02).alias(f"distinct_{n}")]
        for kind, (pattern, target) in COLUMN_TYPES.items():
            measures.append(F.count_if(value.rlike(pattern) & value.try_cast(target).isNotNull()).alias(f"{kind}_{n}"))
    totals = feed.agg(F.count(F.lit(1)).alias("total"), *measures)

    def described(n: int, column: str) -> Column:
        values, kind = F.col(f"values_{n}"), F.lit("string")
        for k in reversed(COLUMN_TYPES):
            kind = F.when(F.col(f"{k}_{n}") == values, F.lit(k)).otherwise(kind)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(n + 1).alias("position"),
            F.when(values == 0, F.lit("unknown")).otherwise(kind).alias("column_type"), F.col("total").alias("total_rows"),
            (F.col("total") - values).alias("null_rows"), F.col(f"distinct_{n}").alias("distinct_values"),
        )

    return totals.select(F.inline(F.array(*[described(n, c) for n, c in enumerate(feed.columns)])))


def profile_feeds(spark: SparkSession, feeds: dict[str, str], multi_line: Collection[str] = ()) -> DataFrame:
    """Profile delimited files with a header line, given by name and path.
    ``multi_line`` names the feeds whose texts may hold line breaks: their files
    are read by one task each, all others in parts."""
    return reduce(DataFrame.unionByName, [profile_feed(read_csv(spark, path, multi_line=name in multi_line), name) for name, path in feeds.items()])


HEADER_SCHEMA = (
    "order_number string, updated_ts timestamp_ntz, subtype string, store string, terminal string, transaction_number string, "
    "loyalty_id bigint, customer_id bigint, transaction_ts timestamp_ntz, created_ts timestamp_ntz, submit_text string"
)
# How delivered submit dates may be written.
SUBMIT_DATE_PATTERNS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd-MM-yy", "dd-MMM-yy")


def type_headers(delivered: DataFrame) -> DataFrame:
    """Order headers delivered as text, typed; empty fields are null. A row is
    accepted if every field that isn't empty could be read and the row's line,
    where it is given in ``line_text``, is not malformed."""
    names = {"submit_date": "submit_text"}
    texts = delivered.select([F.nullif(F.col(c), F.lit("")).alias(names.get(c, c)) for c in delivered.columns])
    date, wanted = parse_dates("submit_text", SUBMIT_DATE_PATTERNS), StructType.fromDDL(HEADER_SCHEMA)
    lost = F.col("submit_text").isNotNull() & date.isNull()
    for field in wanted.fields:
        lost = lost | (F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull())
    line = F.col("line_text") if "line_text" in texts.columns else F.lit(None).cast("string")
    judged = texts.select("*", date.alias("_date"), (~lost & line.isNull()).alias("_accepted"), line.alias("_line"))
    return conform_schema(judged.drop("line_text").withColumnsRenamed({"_date": "submit_date", "_accepted": "accepted", "_line": "line_text"}),
                          f"{HEADER_SCHEMA}, submit_date date, accepted boolean, line_text string")


def load_headers(spark: SparkSession, delivery: str, table: str, fmt: str = "csv", multi_line: bool = False) -> DataFrame:
    """Load a delivery of order headers, delimited text or JSON lines with
    single-quoted strings, and return all of it.

    The delivery is read and written once: readable rows are the typed table
    ``accepted=true`` below ``table``, all others the quarantine
    ``accepted=false``, with their date as delivered and, if the line itself is
    malformed, the whole line. Delimited files are read in parts unless texts may
    hold line breaks (``multi_line``)."""
    if fmt == "json":
        names = [f.name.replace("submit_text", "submit_date") for f in StructType.fromDDL(HEADER_SCHEMA)]
    else:
        names = read_csv(spark, delivery, multi_line=multi_line).columns
    schema = StructType([StructField(n, StringType()) for n in [*names, "line_text"]])
    if fmt == "json":
        texts = read_json(spark, delivery, schema=schema, allow_single_quotes=True, malformed="line_text")
    else:
        texts = read_csv(spark, delivery, schema=schema, multi_line=multi_line, malformed="line_text")
    typed = type_headers(texts)
    typed.write.mode("overwrite").partitionBy("accepted").parquet(table)
    return spark.read.schema(typed.schema).parquet(table).select(typed.columns)


def unite_sales(history: DataFrame, daily: DataFrame) -> DataFrame:
    """One sales table from the old system's history and the daily feed.

    Both hold, in this order and under names of their own: order, line, store,
    sku, transaction type, sale day, sale time, units and amount. The history
    packs day and time into numbers (yyMMdd, HHmm), the daily feed has texts
    (dd-MM-yyyy, HH:mm:ss). A sale in both is taken from the daily feed."""
    names = ["order_number", "line_number", "store", "sku", "transaction_type", "day", "time", "units", "line_total"]
    old, new = history.toDF(*names), daily.toDF(*names)
    packed = F.concat(F.lpad(F.col("day").cast("string"), 6, "0"), F.lit(" "), F.lpad(F.col("time").cast("string"), 4, "0"))
    written = F.concat("day", F.lit(" "), F.substring("time", 1, 5))

    def sales(feed: DataFrame, name: str, sold_at: Column) -> DataFrame:
        money = [F.col(c).cast("decimal(12,2)").alias(c) for c in ("units", "line_total")]
        return feed.select(*names[:2], F.lit(name).alias("feed"), *names[2:5], sold_at.alias("sold_at"), *money)

    both = sales(old, "history", F.to_timestamp_ntz(packed, F.lit("yyMMdd HHmm"))).union(
        sales(new, "daily", F.to_timestamp_ntz(written, F.lit("dd-MM-yyyy HH:mm")))
    )
    # The daily feed comes first in the alphabet.
    return earliest_per_key(both, ["order_number", "line_number"], "feed")

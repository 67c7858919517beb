"""File-format, layout and catalog jobs.

Round trips write a table in one format and read it back with a declared
schema; the returned rows are the read-back rows, so a lossy format setting
shows up as a difference from the source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.plans.repair import conform_schema
from orchard.sources import catalog
from orchard.sources.files import (
    NULL_MARKER,
    protect_marker,
    read_csv,
    read_json,
    read_text_records,
    restore_marker,
    write_csv,
    write_json,
    write_rebalanced,
    write_single_file,
)
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir


def trips_json_round_trip(spark: SparkSession, root: str, codec: str = "gzip") -> DataFrame:
    """Trips written as compressed JSON lines and read back by field name
    with the declared trips schema."""
    trips = read_table(spark, root, "trips")
    path = work_dir(spark, "trips-json")
    write_json(trips, path, codec)
    return read_json(spark, path, schema=trips.schema)


def locations_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Locations to pipe-delimited text with a header, back by position with
    the declared schema, then to Parquet; returns the Parquet read back.
    Null is written as a marker so it stays apart from the empty string."""
    loc = read_table(spark, root, "locations")
    base = work_dir(spark, "locations")
    write_csv(protect_marker(loc), f"{base}/text", header=True, sep="|", null_value=NULL_MARKER)
    typed = restore_marker(
        read_csv(spark, f"{base}/text", schema=loc.schema, header=True, sep="|", null_value=NULL_MARKER, multi_line=True)
    )
    typed.write.mode("overwrite").parquet(f"{base}/parquet")
    return spark.read.parquet(f"{base}/parquet")


def trips_rebalanced_write(spark: SparkSession, root: str, n: int = 8, merge: bool = False) -> DataFrame:
    """Trips rewritten into ``n`` even files (or at most ``n`` by merging)."""
    path = work_dir(spark, "trips-rebalanced")
    write_rebalanced(read_table(spark, root, "trips"), path, n, merge)
    return spark.read.parquet(path)


EXTRACT_TABLES = ("stock", "transfers", "assortment", "locations", "products")


def extract_subsets_job(spark: SparkSession, tables: dict[str, DataFrame], n: int, out: str) -> DataFrame:
    """Write ``min(n, rows)`` rows of each table as one file under
    ``out/<name>`` (overwriting) and return the rows written per table."""
    counts = None
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_single_file(df.limit(n), path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def extract_subsets(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """A capped single-file extract of five stock tables."""
    tables = {t: read_table(spark, root, t) for t in EXTRACT_TABLES}
    return extract_subsets_job(spark, tables, n, work_dir(spark, "extracts"))


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Managed and external tables of a ``retail`` database: locations saved
    as a managed table, the selling locations inserted by query into an
    external CSV table, which is then read by name."""
    loc = read_table(spark, root, "locations")
    work = work_dir(spark, "store-locations")
    return catalog.store_locations_tables(spark, loc, f"{work}/external", database_location=f"{work}/retail.db")


EXTRACT_SUBSETS_SQL = """
SELECT 'stock' AS table_name, least(count(*), 1000) AS rows_written FROM stock
UNION ALL SELECT 'transfers', least(count(*), 1000) FROM transfers
UNION ALL SELECT 'assortment', least(count(*), 1000) FROM assortment
UNION ALL SELECT 'locations', least(count(*), 1000) FROM locations
UNION ALL SELECT 'products', least(count(*), 1000) FROM products
"""

TRIPS_JSON_ROUND_TRIP_SQL = "SELECT * FROM trips"
TRIPS_REBALANCED_WRITE_SQL = "SELECT * FROM trips"
LOCATIONS_CSV_ROUND_TRIP_SQL = "SELECT * FROM locations"
CATALOG_TABLES_SQL = "SELECT * FROM locations WHERE is_sales = 'Y'"


# Zones as delivered in plain text: one record per line, fields separated
# by a bar, the first line naming the fields, an empty field for null.
ZONES_TEXT_SCHEMA = "zone_id int, borough string, zone string, service_zone string"
ZONES_TEXT_HEADER = "zone_id|borough|zone|service_zone"


def zones_from_text(spark: SparkSession, path: str, sep: str = "|", header_line: str = ZONES_TEXT_HEADER) -> DataFrame:
    """Zones parsed from delimited text lines: the header line is dropped
    wherever it appears, fields are split on the literal separator (commas
    and quotes are ordinary text) and typed; a non-integer id is null."""
    return read_text_records(spark, path, sep, StructType.fromDDL(ZONES_TEXT_SCHEMA), header_line)


# Order lines as the typed table downstream jobs expect.
ORDER_LINES_TYPED_SCHEMA = (
    "order_number string, line_number int, sku string, original_order_number string, transaction_type string, "
    "units decimal(12,2), tax decimal(12,2), discount decimal(12,2), line_total decimal(12,2)"
)


def order_lines_from_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Order lines delivered as all-text CSV with a header: every column is
    read as text (an empty field is null), then cast by name to the declared
    types; a value that does not parse becomes null. Repeated rows stay."""
    return conform_schema(read_csv(spark, path, header=True, sep=sep), ORDER_LINES_TYPED_SCHEMA)


# Order lines as delivered in JSON lines.
ORDER_LINES_JSON_SCHEMA = (
    "order_number string, line_number string, sku string, original_order_number string, transaction_type string, "
    "units double, tax double, discount double, line_total double"
)


def order_lines_from_json(spark: SparkSession, path: str, mode: str = "permissive") -> DataFrame:
    """Order lines from JSON lines, fields bound by name. A malformed line
    gives an all-null row (``permissive``), is skipped (``dropmalformed``)
    or fails the job (``failfast``)."""
    return read_json(spark, path, schema=ORDER_LINES_JSON_SCHEMA, mode=mode)

"""Orders published as nested documents for downstream services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orchard.functions.nested import fit
from orchard.sources.files import read_json, write_json
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir

LINE_FIELDS = ["line_number", "sku", "transaction_type", "units", "line_total"]
PAYMENT_FIELDS = ["tender_type", "approval_code", "amount"]
HEADER_FIELDS = ["updated_ts", "store", "customer_id", "transaction_ts"]
GIFT = "GIFT"


def nest_orders(headers: DataFrame, lines: DataFrame, tenders: DataFrame) -> DataFrame:
    """One row per order found in any table: fields of its latest header, its
    lines and payments as sorted lists (empty if there are none), and whether
    a gift payment is among them. Repeated rows count once.

    The three tables are stacked and grouped together, so each row is
    shuffled once and nothing is joined."""
    part = lambda df, name, fields: df.select("order_number", F.struct(*fields).alias(name))
    rows = part(headers, "header", HEADER_FIELDS).unionByName(part(lines, "line", LINE_FIELDS), allowMissingColumns=True)
    rows = rows.unionByName(part(tenders, "payment", PAYMENT_FIELDS), allowMissingColumns=True)
    orders = rows.groupBy("order_number").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_set("line")).alias("lines"), F.sort_array(F.collect_set("payment")).alias("payments")
    )
    gift = F.exists("payments", lambda p: p["tender_type"].eqNullSafe(F.lit(GIFT)))
    return orders.select("order_number", *[F.col(f"header.{c}") for c in HEADER_FIELDS[1:]], "lines", "payments", gift.alias("paid_by_gift"))


def publish_orders(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per order and return them as a consumer reads
    them, with the declared schema; an unreadable document fails the job."""
    write_json(documents, path)
    return read_json(documents.sparkSession, path, schema=documents.schema, mode="failfast")


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every order as one document, written and read back."""
    tables = [read_table(spark, root, name) for name in ("order_headers", "order_lines", "tenders")]
    return publish_orders(nest_orders(*tables), work_dir(spark, "order-documents"))


DOCUMENT_SCHEMA = (
    "order_number string, store string, customer_id bigint, transaction_ts timestamp_ntz, "
    "lines array<struct<line_number:string,sku:string,transaction_type:string,units:double,line_total:double>>, "
    "payments array<struct<tender_type:string,approval_code:string,amount:double>>, paid_by_gift boolean"
)


def load_documents(spark: SparkSession, delivery: str, table: str, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Load JSON lines into a typed table and return every line of them.

    An inner value that doesn't fit its type becomes null alone. The delivery is
    read and written once: documents are the table ``accepted=true`` below
    ``table``. Lines that aren't a JSON object are the quarantine
    ``accepted=false``: ``line_text`` as delivered, and the name of its file."""
    lines = spark.read.text(delivery).select(F.col("value").alias("line_text"), F.col("_metadata.file_path").alias("file_name"))
    read = lines.select("*", fit(F.col("line_text"), StringType(), StructType.fromDDL(schema)).alias("document"))
    good = F.col("document").isNotNull()
    rows = read.select("document.*", good.alias("accepted"), *[F.when(~good, F.col(c)).alias(c) for c in ("line_text", "file_name")])
    rows.write.mode("overwrite").partitionBy("accepted").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).select(rows.columns)


ORDER_DOCUMENTS_SQL = """
WITH h AS (
  SELECT DISTINCT order_number, store, customer_id, transaction_ts, updated_ts FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_ts DESC) = 1
), l AS (
  SELECT order_number, list(row(line_number, sku, transaction_type, units, line_total) ORDER BY line_number) AS lines
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_number
), t AS (
  SELECT order_number, list(row(tender_type, approval_code, amount) ORDER BY tender_type, approval_code NULLS FIRST, amount) AS payments,
         bool_or(tender_type = 'GIFT') AS gift
  FROM (SELECT DISTINCT * FROM tenders) GROUP BY order_number
), k AS (
  SELECT order_number FROM order_headers UNION SELECT order_number FROM order_lines UNION SELECT order_number FROM tenders
)
SELECT order_number, store, customer_id, transaction_ts, coalesce(lines, []) AS lines, coalesce(payments, []) AS payments,
       coalesce(gift, false) AS paid_by_gift
FROM k LEFT JOIN h USING (order_number) LEFT JOIN l USING (order_number) LEFT JOIN t USING (order_number)
"""

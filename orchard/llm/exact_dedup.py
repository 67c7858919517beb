"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size. Equal blocks get one integer name,
found by sorting the blocks themselves. Adjacent names are then paired and the
pairs named the same way, until one name stands for the whole text. Two texts
have the same name exactly if they are equal: names come from comparing
contents, never from a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.sources.workspace import work_dir

BLOCK_CHARS = 4096
FREQUENT_BLOCKS = 1024


def squeezed(text: str = "text"):
    """Text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    whole = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"), squeezed(text_col).alias("whole"))
    # One pass over the text, however long; an empty one is one empty block.
    cut = F.when(F.length("whole") <= block_chars, F.array("whole")).otherwise(F.regexp_extract_all("whole", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    parts = whole.select("doc_id", "row_id", F.sha2("whole", 256).alias("text_sha256"), cut.alias("parts"))
    return parts.select("doc_id", "row_id", "text_sha256", F.size("parts").alias("n_blocks"), F.posexplode("parts").alias("place", "block"))


def _named_blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """Blocks with integer names. The most frequent contents, at most
    ``FREQUENT_BLOCKS`` of them, are named first and looked up by broadcast,
    so that no sort receives a large group of equal blocks."""
    blocks = _blocks(docs, id_col, text_col, block_chars)
    frequent = (
        blocks.groupBy(F.xxhash64("block").alias("code")).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("example")).filter("n > 1")
        .orderBy(F.desc("n"), "code").limit(FREQUENT_BLOCKS)
    )
    # Their contents are read from one document each.
    path = work_dir(docs.sparkSession, "frequent-blocks")
    frequent.write.parquet(path)
    frequent = docs.sparkSession.read.parquet(path)
    examples = docs.join(F.broadcast(frequent.select(F.col("example").alias(id_col)).distinct()), id_col, "left_semi")
    coded = _blocks(examples, id_col, text_col, block_chars).select("block", F.xxhash64("block").alias("code"))
    contents = coded.join(F.broadcast(frequent.select("code")), "code", "left_semi").select("block").distinct()
    known = contents.select("block", (-1 - F.monotonically_increasing_id()).alias("known"))
    marked = blocks.withColumn("block_id", F.monotonically_increasing_id()).join(F.broadcast(known), "block", "left")
    # Blocks with a name need no comparison: they go anywhere, without their text.
    rare = marked.select(
        "doc_id", "row_id", "text_sha256", "n_blocks", "place", "block_id", "known",
        F.when(F.col("known").isNull(), F.col("block")).alias("block"), F.when(F.col("known").isNotNull(), F.xxhash64("block_id")).alias("spread"),
    )
    first = F.min("block_id").over(Window.partitionBy("block", "spread"))
    return rare.withColumn("name", F.coalesce("known", first)).drop("known", "block", "spread")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: doc_id, row_id (unique), text_sha256, n_blocks and
    name; rows are equal texts exactly if n_blocks and name agree."""
    spark = docs.sparkSession
    path = work_dir(spark, "block-names")
    _named_blocks(docs, id_col, text_col, block_chars).write.parquet(f"{path}/level=0")
    base = spark.read.parquet(f"{path}/level=0")
    longest = base.agg(F.max("n_blocks")).first()[0] or 1
    names, level = base.filter("n_blocks > 1").select("row_id", "place", "block_id", "name"), 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        side = lambda odd, column: F.max(F.when(F.col("place") % 2 == odd, F.col(column)))
        pairs = names.groupBy("row_id", F.floor(F.col("place") / 2).alias("place")).agg(
            side(0, "block_id").alias("block_id"), side(0, "name").alias("left"), F.coalesce(side(1, "name"), F.lit(-(2**63))).alias("right")
        )
        named = pairs.groupBy("left", "right").agg(F.min("block_id").alias("name"))
        pairs.join(named, ["left", "right"]).select("row_id", "place", "block_id", "name").write.parquet(f"{path}/level={level}")
        names = spark.read.parquet(f"{path}/level={level}")
    firsts = base.filter("place = 0").select("doc_id", "row_id", "text_sha256", "n_blocks", "name")
    long = firsts.filter("n_blocks > 1").drop("name").join(names.select("row_id", "name"), "row_id")
    return firsts.filter("n_blocks = 1").unionByName(long)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group rows with equal texts after white space is squeezed.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row. The smallest id of a group stays; a null id only if no other
    is there; of rows that repeat an id one stays. A null text equals an empty
    one. An empty table gives no rows; other columns are ignored.
    """
    named = text_identities(docs, id_col, text_col, block_chars)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("row_id").alias("row"))
    groups = named.groupBy("n_blocks", "name").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row_id") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id stays; rows that share an id count as one
    document. Columns are unchanged."""
    kept = exact_groups(docs, id_col, text_col).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")

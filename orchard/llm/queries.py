"""The operators applied to a folder of tables, one function for each.

Every function takes the session and the folder and covers the whole table.
Operators return texts, ids and spans; where a result is only to be compared,
these functions reduce them to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import embedding_dedup, exact_dedup, language_id, license_scan, near_dedup, packing, personal_data, quality_rules, toxicity, word_bpe
from orchard.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside fold 0 of 5."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels").filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    coded = word_bpe.encode(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece, with a
    checksum in place of its ids."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_groups(read_table(spark, root, "documents"), shingle_words=4)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in every document: counts and a digest of the plainly
    written ones, and all spans with the disguised ones."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt outside fold 2 of 4."""
    docs = read_table(spark, root, "documents")
    found = language_id.identify(docs, language_id.fit(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(c)["label"] for c in columns]))), ",")
    share = F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(F.col("phrases")["word"]).alias("first_word"),
        F.array_max(F.col("phrases")["word"]).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(share).alias("score"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embedding_dedup.near_vectors(read_table(spark, root, "embeddings"))

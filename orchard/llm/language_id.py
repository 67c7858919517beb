"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams. The training vectors of
each language are clustered, so that one language may have several kinds of
text. A text gets the language of the centroid with the largest cosine, and is
marked as rejected when it lies further away than that centroid's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.sampling import labelled_sample
from orchard.llm.text_batches import bounded, text_bytes

BUCKETS = 4096
CLUSTERS = 3
TRAINING_TEXTS = 1000
TRAINING_CHARS = 1 << 14  # read of each text when fitting
UNKNOWN = "und"

# Letters stay, A-Z in lower case; everything else below U+0080 is one blank.
_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has each hashed trigram, as 1 + log. Two blanks
    follow every text."""
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    padded = np.full(len(data) + 2 * len(texts), 32, dtype=np.uint32)
    at = np.arange(len(data)) + 2 * rows
    padded[at] = _LETTER[data]
    codes = (padded[at] << 16) | (padded[at + 1] << 8) | padded[at + 2]
    codes = ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    counts = np.bincount(rows * BUCKETS + codes, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS).astype(np.float32)
    return np.log1p(counts, out=counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by cosine k-means from far-apart starts, and the cosine
    below which a text is too far from each."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(10):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.array([vectors[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]))
    cosines = vectors @ centres.T
    own = np.argmax(cosines, axis=1)
    return centres, np.array([0.8 * np.quantile(cosines[own == k, k], 0.01) if (own == k).any() else 1.0 for k in range(len(centres))])


class CentroidModel:
    def __init__(self, texts: list[str], languages: list[str], clusters: int = CLUSTERS):
        self.languages: list[str] = []
        if not texts:
            return
        counts = np.vstack([trigram_counts(pa.array(texts[i : i + 200], pa.string())) for i in range(0, len(texts), 200)])
        self.idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors, of = _unit(counts * self.idf), np.array(languages)
        found = {lang: _cluster(vectors[of == lang], clusters) for lang in sorted(set(languages))}
        self.languages = [lang for lang, (centres, _) in found.items() for _ in centres]
        self.centres = np.vstack([c for c, _ in found.values()]).astype(np.float32)
        self.least = np.concatenate([r for _, r in found.values()])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid and whether that is too low."""
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], dtype=bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        # Rounded, as the last digits depend on how many texts are multiplied at once.
        cosines = np.round(_unit(trigram_counts(texts) * self.idf) @ self.centres.T, 5)
        best = np.argmax(cosines, axis=1)
        score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score, ~lettered | (score < self.least[best])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_TEXTS) -> CentroidModel:
    """Fit on about ``most`` texts of each language and the first
    ``TRAINING_CHARS`` of each; the bounds keep what the driver gathers small."""
    text = F.left(F.col(text_col), F.lit(TRAINING_CHARS))
    rows = labelled.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), text.alias("text"), F.col(lang_col).alias("lang"))
    sample = sorted((r["doc_id"], r["lang"], r["text"]) for r in labelled_sample(rows, "doc_id", "lang", most).collect())
    return CentroidModel([r[2] for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: CentroidModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and rejected, one row per input row.

    All of a text counts, and nothing but the text: repeated rows get the same
    answer. Null texts and texts without a letter are ``und``, as are all texts
    if the model has learnt nothing. An empty table gives no rows; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=1 << 20):
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                names, score, rejected = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")

"""Toxic text by a subsequence string kernel and a support vector machine.

Two words are alike by the letter triples they share in order, gaps allowed
and weighted down, so an insult is still recognised with letters inserted,
replaced or stretched, or with an unknown ending. A Nystroem approximation
expresses every word by its kernel values to a few landmark words. The machine
is trained on labelled texts as bags of sentences: every word of a clean text
is harmless, and a toxic text has a sentence with at least one word that is
not. Which word that is, training finds out in turns.

A second machine on the same landmarks judges passages of a few words, each
the mean of its words, so a threat made of common words counts as well. A text
is scored by its worst word and its worst passage together.

As the kernel is a sum over triples, each trained machine folds into one table
of triple weights, and scoring a word takes a few lookups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.sampling import labelled_sample
from orchard.llm.text_batches import bounded

LANDMARKS = 64
TRAINING_TEXTS = 1500
TRAINING_CHARS = 1 << 17  # read of each text when fitting
GAP_WEIGHT = 0.5
KNOWN_WORDS = 300_000
WORDS_AT_ONCE = 10_000  # whose triples are in memory together
TEXT_BYTES = 1 << 20  # of the texts that are split into words together
PASSAGE = 6  # words judged together
HARMLESS_PASSAGES = 32  # of each clean text, evenly spaced, when fitting

# Offsets of the second and third letter of a triple within six letters.
_TRIPLES = [(a, b) for b in range(2, 6) for a in range(1, b)]
_CODES = 64
# Digits and signs that stand for letters.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_ASCII = np.zeros(128, dtype=np.int64)
_ASCII[97:123] = np.arange(1, 27)
for _sign, _letter in _STAND_INS.items():
    _ASCII[ord(_sign)] = ord(_letter) - 96
_SPACED_OUT = re.compile(r"(?<!\w)(?:[^\W\d_][^\w\n]{1,3}){3,}[^\W\d_](?!\w)")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words; letters written apart also form a word."""
    text = text.lower()
    words = set(text.split())
    words.update(re.sub(r"\W+", "", m[0]) for m in _SPACED_OUT.finditer(text))
    return words


class Triples:
    """Letter triples of many words: codes, weights and the word of each."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        letters = np.where(points < 128, _ASCII[np.minimum(points, 127)], 27 + points % 37)
        stressed = (letters == _ASCII[ord("!")]) & (points == ord("!")) & np.append(np.diff(owner) != 0, True)
        kept = (letters > 0) & ~stressed
        letters, owner = letters[kept], owner[kept]
        codes, weights, owners = [], [], []
        for a, b in _TRIPLES:
            if len(letters) > b:
                same = np.flatnonzero(owner[:-b] == owner[b:])
                codes.append((letters[same] * _CODES + letters[same + a]) * _CODES + letters[same + b])
                weights.append(np.full(len(same), GAP_WEIGHT ** (b - 2), dtype=np.float32))
                owners.append(owner[same])
        self.size = len(words)
        self.codes, self.weights, self.owner = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (codes, weights, owners))
        self.weights = self.weights / np.sqrt(np.maximum(np.bincount(self.owner, self.weights**2, self.size), 1e-9))[self.owner]

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of table entries over its triples."""
        return np.bincount(self.owner, table[self.codes] * self.weights, self.size)


def _table(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights by triple code; triples that are not named weigh nothing."""
    table = np.zeros(_CODES**3)
    table[codes] = weights
    return table


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last
    column of ``x`` is the constant."""
    v = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(v))
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        left, right = ridge.copy(), np.zeros(len(v))
        for start in range(0, len(x), 20_000):
            part = slice(start, start + 20_000)
            active = y[part] * (x[part] @ v) < 1
            weighted = x[part][active] * weight[part][active, None]
            left += weighted.T @ x[part][active]
            right += weighted.T @ y[part][active]
        new = np.linalg.solve(left, right)
        if np.allclose(new, v, atol=1e-6):
            break
        v = new
    return v


def _passages(values: np.ndarray) -> np.ndarray:
    """Mean value of each run of ``PASSAGE`` words; a shorter text is one run."""
    size = min(len(values), PASSAGE)
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return (sums[size:] - sums[:-size]) / size


def _suspect_passages(texts: list[np.ndarray], labels: np.ndarray, n_words: int) -> list[int]:
    """Where each text has the passage whose neighbouring words stand together
    in toxic texts more often than in clean ones."""
    pairs = [np.minimum(t[:-1], t[1:]) * n_words + np.maximum(t[:-1], t[1:]) for t in texts]
    known, bad = np.unique(np.concatenate([np.unique(p) for p, t in zip(pairs, labels) if t]), return_counts=True)
    if not len(known):
        return [0] * len(texts)
    places = [np.minimum(np.searchsorted(known, p), len(known) - 1) for p in pairs]
    good = np.zeros(len(known))
    for p, at, toxic in zip(pairs, places, labels):
        if not toxic:
            good[np.unique(at[known[at] == p])] += 1
    rating = bad * np.log((bad / labels.sum()) / ((good + 0.5) / (~labels).sum()))
    return [int(np.argmax(_passages(np.where(known[at] == p, rating[at], 0)))) if len(p) else 0 for p, at in zip(pairs, places)]


def _passage_machine(x: np.ndarray, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Machine that tells the worst passage of toxic texts from the passages
    of clean ones. ``texts`` holds the rows of ``x`` of each text's words in
    order."""
    worst = _suspect_passages(texts, labels, len(x))
    for _ in range(4):
        rows, sides = [], []
        for words, toxic, first in zip(texts, labels, worst):
            if len(words):
                starts = [first]
                if not toxic:
                    starts += range(0, len(words), max(PASSAGE, len(words) // HARMLESS_PASSAGES))
                rows += [x[words[i : i + PASSAGE]].mean(axis=0) for i in starts]
                sides += [toxic] * len(starts)
        toxic = np.array(sides, dtype=bool)
        weight = np.where(toxic, 1 / max(toxic.sum(), 1), 4 / max((~toxic).sum(), 1))
        v = _svm(np.array(rows), np.where(toxic, 1.0, -1.0), weight)
        values = x @ v
        worst = [int(np.argmax(_passages(values[words]))) if len(words) else 0 for words in texts]
    return v


class ToxicityModel:
    """``tables`` hold a weight per triple, for single words and for words as
    part of a passage. A text scores by its worst word and worst passage."""

    def __init__(self, texts: list[str], toxic: list[int], landmarks: int = LANDMARKS):
        self.tables, self.biases, self.slopes, self.shift = np.zeros((2, _CODES**3)), np.zeros(2), np.array([1.0, 0.0]), -5.0
        spoken = [(t, bool(y)) for t, y in zip(texts, toxic) if t.strip()]
        texts, labels = [t for t, _ in spoken], np.array([y for _, y in spoken], dtype=bool)
        bags = [words_of(t) for t in texts]
        if labels.all() or not labels.any():
            return
        part = np.arange(len(bags)) % 4 > 0
        if not (labels & part).any() or (labels | ~part).all():
            part[:] = True
        self._train([b for b, p in zip(bags, part) if p], [t for t, p in zip(texts, part) if p], labels[part], landmarks)
        del bags
        held = part if part.all() else ~part
        self._calibrate(self._worst([t for t, h in zip(texts, held) if h], {}), labels[held])

    def _train(self, bags: list[set[str]], texts: list[str], labels: np.ndarray, landmarks: int) -> None:
        bad, good = (Counter(w for b, t in zip(bags, labels) if t == side for w in b) for side in (True, False))
        n_bad, n_good = labels.sum(), (~labels).sum()
        link = {w: n * np.log((n / n_bad) / ((good[w] + 0.5) / n_good)) for w, n in bad.items()}
        suspects = [b for b, t in zip(bags, labels) if t and b]
        witness = Counter(max(sorted(b), key=link.get) for b in suspects)
        chosen = [w for w, _ in witness.most_common(landmarks // 2)]
        chosen += [w for w, _ in good.most_common() if w not in witness and len(w) > 4][: landmarks - len(chosen)]
        words = sorted(bad.keys() | good.keys())
        place = {w: i for i, w in enumerate(words)}
        marks = Triples(chosen)
        used, columns = np.unique(marks.codes, return_inverse=True)
        basis = np.zeros((len(chosen), len(used)))
        np.add.at(basis, (marks.owner, columns), marks.weights)
        values, vectors = np.linalg.eigh(basis @ basis.T)
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])

        def features(words: list[str]) -> np.ndarray:
            """Landmark features and a constant, a few words at a time."""
            out = np.ones((len(words), root.shape[1] + 1), dtype=np.float32)
            for start in range(0, len(words), WORDS_AT_ONCE):
                part = Triples(words[start : start + WORDS_AT_ONCE])
                out[start : start + part.size, :-1] = np.column_stack([part.sums(_table(used, row)) for row in basis]) @ root
            return out

        x = features(words)
        harmless = np.array([place[w] for w in good], dtype=int)
        members = [np.array([place[w] for w in sorted(b)]) for b in suspects]
        for _ in range(4):
            seen = np.array(list(witness.values()), dtype=float)
            stretched = [w[:i] + "x" + w[i:] for w, _ in witness.most_common(landmarks) for i in range(1, len(w))]
            more = features(stretched)
            guilty = np.vstack((x[[place[w] for w in witness]], more))
            y = np.concatenate((np.ones(len(guilty)), -np.ones(len(harmless))))
            weight = (seen / seen.sum(), np.full(len(more), 0.1 / max(len(more), 1)), np.full(len(harmless), 16 / max(len(harmless), 1)))
            v = _svm(np.vstack((guilty, x[harmless])), y, np.concatenate(weight))
            margin = x @ v
            witness = Counter(words[m[np.argmax(margin[m])]] for m in members)
        u = _passage_machine(x, [np.array([place[w] for w in t.lower().split()], dtype=int) for t in texts], labels)
        self.tables = np.array([_table(used, basis.T @ (root @ m[:-1])) for m in (v, u)])
        self.biases = np.array([v[-1], u[-1]], dtype=float)

    def _calibrate(self, worst: np.ndarray, labels: np.ndarray) -> None:
        """Logistic curve from the worst margins to a probability. A machine
        whose margins speak against toxicity here is left out."""
        x = np.column_stack((worst, np.ones(len(worst))))
        w = self._logistic(x, labels)
        if w[1] < 0:
            x[:, 1] = 0
            w = self._logistic(x, labels)
        self.slopes, self.shift = w[:2], float(w[2])

    @staticmethod
    def _logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w)), x.T @ (p - labels) + 1e-2 * w)
            w = w - np.clip(step, -5, 5)
        return w

    def margins(self, words: list[str]) -> Iterator[tuple[float, float]]:
        """Each word's margin alone and its part in a passage, a few words at
        a time."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            triples = Triples(words[start : start + WORDS_AT_ONCE])
            alone, part = (triples.sums(table) + bias for table, bias in zip(self.tables, self.biases))
            yield from zip(alone.tolist(), part.tolist())

    def _worst(self, texts: list[str], known: dict[str, tuple[float, float]]) -> np.ndarray:
        """Margins of the worst word and the worst passage of each text, NaN
        for a text without words."""
        bags = [words_of(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        if new := list(set().union(*bags) - known.keys()):
            known |= zip(new, self.margins(new))
        worst = np.full((len(texts), 2), np.nan)
        for i, (text, bag) in enumerate(zip(texts, bags)):
            if bag:
                parts = np.array([known[w][1] for w in text.lower().split()])
                worst[i] = max(known[w][0] for w in bag), _passages(parts).max()
        return worst

    def score(self, texts: list[str], known: dict[str, tuple[float, float]]) -> np.ndarray:
        """Probability that each text is toxic, 0 for a text without words.
        ``known`` keeps the margins of words between calls and is emptied when
        it grows too large."""
        return np.nan_to_num(1 / (1 + np.exp(-np.clip(self._worst(texts, known) @ self.slopes + self.shift, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on about ``most`` texts of each label and the first
    ``TRAINING_CHARS`` of each; the bounds keep what the driver gathers small.
    Without texts of both labels every score is low."""
    chosen = labelled_sample(labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")), "_id", "_label", most)
    rows = docs.select(F.col(id_col).alias("_id"), F.left(F.coalesce(F.col(text_col), F.lit("")), F.lit(TRAINING_CHARS)).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = sorted((r["_id"], r["_label"], r["_text"]) for r in rows.collect())
    return ToxicityModel([r[2] for r in sample], [int(r[1]) for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic), one row per input
    row. Texts are read whole; null ones score as empty ones, and repeated rows
    score alike. An empty table gives no rows; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, float]] = {}
        for batch in bounded(batches, limit=TEXT_BYTES):
            score = shared.value.score([t or "" for t in batch.column("text").to_pylist()], known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold`` under a model fitted
    on ``labels``. Columns are unchanged; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, float]] = {}
        for batch in bounded(batches, text_col, TEXT_BYTES):
            yield batch.filter(pa.array(shared.value.score([t or "" for t in batch.column(text_col).to_pylist()], known) < threshold))

    return docs.mapInArrow(run, docs.schema)

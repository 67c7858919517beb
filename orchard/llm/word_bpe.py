"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of a block of texts are laid out in one symbol array. An
index maps every mergeable pair to all its positions there. Ranks that occur
are taken in ascending order; each merges all its positions at once and adds
the pairs that this creates to the lists of their own ranks.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_batches import bounded

_ODD_SPACE = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
KNOWN_WORDS = 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a tokenizer file with word ends, lower-cased input and
    dropped white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.normalise = Tokenizer.from_file(path).normalizer.normalize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: t.encode() for t, i in (vocab | self.special).items()}
        self.tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        self.by_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        suffix, letters = spec["model"]["end_of_word_suffix"], byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = len(vocab)
        codes = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], dtype=np.int64)
        self.pair_order = np.argsort(codes, kind="stable")
        self.pair_codes = codes[self.pair_order]
        self.left, self.right = codes // self.width, codes % self.width
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _index(self, lists: dict[int, list[np.ndarray]], heap: list[int], symbols: np.ndarray, at: np.ndarray, follow: np.ndarray) -> None:
        """Enter the pairs (at, follow) under their ranks."""
        codes = symbols[at] * self.width + symbols[follow]
        found = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
        hit = self.pair_codes[found] == codes
        ranks, at = self.pair_order[found[hit]], at[hit]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, places in zip(ranks[np.concatenate(([0], cuts))].tolist() if len(ranks) else [], np.split(at, cuts)):
            if rank not in lists:
                heapq.heappush(heap, rank)
            lists[rank].append(places)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, which must not be empty, as little-endian
        32-bit integers."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words])
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        n = len(symbols)
        # A slot past the end, which no merge reaches, stands for "no neighbour".
        follow, before = np.arange(1, n + 1), np.arange(-1, n)
        follow[ends - 1] = n
        before[np.concatenate(([0], ends[:-1]))] = n
        symbols = np.append(symbols, -self.width)
        lists: dict[int, list[np.ndarray]] = defaultdict(list)
        heap: list[int] = []
        start = np.flatnonzero(follow < n)
        self._index(lists, heap, symbols, start, follow[start])
        while heap:
            rank = heapq.heappop(heap)
            left, right, new = self.left[rank], self.right[rank], self.merged[rank]
            at = np.unique(np.concatenate(lists.pop(rank)))
            at = at[(symbols[at] == left) & (symbols[follow[at]] == right)]
            if left == right:
                at = self._apart(at, follow)
            if not len(at):
                continue
            gone = follow[at]
            after = follow[gone]
            symbols[at], symbols[gone] = new, -self.width
            follow[at] = after
            before[after] = at
            previous = before[at]
            a, b = previous < n, after < n
            self._index(lists, heap, symbols, np.concatenate((previous[a], at[b])), np.concatenate((at[a], after[b])))
        alive = np.flatnonzero(symbols[:n] >= 0)
        ids, cuts = symbols[alive].astype("<u4").tobytes(), [0, *(4 * np.searchsorted(alive, ends)).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _apart(at: np.ndarray, follow: np.ndarray) -> np.ndarray:
        """Positions that merge when equal symbols stand in a row: from the
        left, each second one."""
        keep, taken = [], -1
        for place in at.tolist():
            if place != taken:
                keep.append(place)
                taken = follow[place]
        return np.array(keep, dtype=np.int64)

    def _pieces(self, words: list[str]) -> dict[str, list[str]]:
        """The pieces to merge of each word; special tokens stand for themselves."""
        pieces = {w: [w.lower()] for w in words if w.isascii() and w.isalpha()}
        others = [w for w in words if w not in pieces and "<|" not in w]
        clean = self.normalise(" ".join(others)).split(" ")
        if len(clean) != len(others):
            clean = [self.normalise(w) for w in others]
        pieces |= {w: [c] if c.isalpha() else self.split(c) for w, c in zip(others, clean, strict=True)}
        for word in words:
            if word not in pieces:
                parts = [[p] if p in self.special else self.split(self.normalise(p)) for p in self.by_special.split(word) if p]
                pieces[word] = [p for part in parts for p in part]
        return pieces

    def learn(self, words: set[str]) -> None:
        """Encode new words; they stay known until there are too many."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = list(words)
        if not new:
            return
        pieces = self._pieces(new)
        ids = {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}
        if distinct := list({p for parts in pieces.values() for p in parts} - ids.keys()):
            ids |= zip(distinct, self.merge([p.encode() for p in distinct]), strict=True)
        self.known |= {w: ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts]) for w, parts in pieces.items()}

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [[w for w in _WHITE_SPACE.split(t) if w] if _ODD_SPACE.search(t) else t.split() for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The tokens joined by spaces, as the tokenizer file names no decoder;
        in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (little-endian 32-bit integers) and the text decoded from
    them, one row per input row. Null and empty texts have no ids; other
    columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(tokenizer_file)
        for batch in bounded(batches):
            ids = coder.encode_block([t or "" for t in batch.column("text").to_pylist()])
            decoded = pa.array(map(coder.decode, ids), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")

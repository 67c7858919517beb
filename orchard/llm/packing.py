"""Packing token sequences by the sum-of-squares rule.

Documents are placed one after another into windows of fixed length. Of all
fill levels that leave room, a document goes to the one after which the sum
of squared counts of partially filled windows, kept in an array by level, is
smallest: this keeps the levels varied, so that later documents find a gap
that fits. What is still open at the end is closed by cutting documents, and
the last tokens form windows at powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_batches import bounded
from orchard.llm.word_bpe import byte_letters

WINDOW = 2048
END_OF_TEXT = 1
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# White space that the pattern, which steps back from the next word, cannot take.
LONG_BLANK = 100_000
_LONG_BLANK = regex.compile(rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{LONG_BLANK},}}+")

Piece = tuple[int, int, np.ndarray, int]  # row of the document, start, ids, tokens of the document


def byte_bpe(path: str):
    """A fast encoder for a byte-level tokenizer file; special tokens in a text
    are read as such."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(coder, text: str) -> np.ndarray:
    """Ids of a text of any content. A long run of white space is encoded on
    its own, but for the last character, which belongs to the next word."""
    cuts = [0]
    if len(text) > LONG_BLANK:
        for m in _LONG_BLANK.finditer(text):
            cuts += [m.start(), m.end() - (m.end() < len(text))]
    return np.concatenate([coder.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, [*cuts[1:], len(text)])])


class Packer:
    """Open windows by fill level."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it."""
        size = len(piece[2])
        levels = np.arange(self.window - size + 1)
        before, after = self.counts[levels], self.counts[levels + size]
        change = np.where(levels > 0, 1 - 2 * before, 0) + np.where(levels + size < self.window, 1 + 2 * after, 0)
        usable = (before > 0) | (levels == 0)
        level = int(levels[usable][::-1][np.argmin(change[usable][::-1])])
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + size == self.window:
            return window
        self.open[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with cut pieces of the emptiest, and end
        with windows at powers of two."""
        windows = [w for level in self.open for w in level]
        spare: list[Piece] = []
        while windows:
            window = windows.pop()
            room = self.window - sum(len(p[2]) for p in window)
            while room and (spare or windows):
                if not spare:
                    spare = windows.pop(0)
                row, start, ids, total = spare.pop()
                window.append((row, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((row, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if room:
                spare = window
            else:
                yield window
        while spare:
            room = 1 << (sum(len(p[2]) for p in spare).bit_length() - 1)
            window = []
            while room:
                row, start, ids, total = spare.pop()
                window.append((row, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((row, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield window


def _packed(path: str, window: int, end_id: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer, number = byte_bpe(path), Packer(window), TaskContext.get().partitionId() << 33
        done: list[tuple] = []

        def add(pieces: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, total in pieces:
                done.append((doc_id, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*done), schema)] if done else [pa.array([], f.type) for f in schema]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in bounded(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(coder, text or ""), end_id).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    add([(doc_id, start, ids[start : start + window], len(ids))])
                if whole < len(ids) and (full := packer.place((doc_id, whole, ids[whole:].copy(), len(ids)))):
                    add(full)
            yield flush()
        for pieces in packer.close():
            add(pieces)
            if len(done) > 2000:
                yield flush()
        yield flush()

    return run


def pack(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into windows.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian 32-bit integers), doc_tokens, sequence_id and
    offset within the sequence. A sequence holds ``window`` ids or a power of
    two. Every task packs the rows it reads, so nothing is shuffled. Null and
    empty texts consist of ``end_id``; repeated rows are packed each; other
    columns are ignored; an empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    schema = pa.schema([("doc_id", to_arrow_type(kind)), *fields])
    return source.mapInArrow(
        _packed(tokenizer_file, window, end_id, schema),
        f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )

"""License notices in texts: exact phrases, and near matches of templates.

Near matches are found by an exact set-similarity join between text windows
and a few templates. The tokens of the templates are ordered by how many
documents of the corpus have them. A window that holds the required share of a
template must hold one of its rarest tokens (prefix filter), must have room for
that many tokens (length filter), and from the place of its rarest token on
there must be enough of the template left (positional filter). Only windows
that pass are counted; none that meets the threshold is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_batches import bounded, hash_runs, text_bytes, word_runs

# Phrases that name a license, by label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening words of widespread notices, by label.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "all rights reserved": "reserved",
}
THRESHOLD = 0.8
SLACK = 1.25

_WORD = np.zeros(256, dtype=bool)
_WORD[0x30:0x3A] = _WORD[0x41:0x5B] = _WORD[0x61:0x7B] = _WORD[0x80:] = True


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_runs(_WORD[data], offsets)
    return hash_runs(data, starts, ends), counts


class Matcher:
    """Phrases and templates as token numbers."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], threshold: float, frequency: dict[int, int] | None = None):
        tokens = sorted({w for text in [*phrases, *templates] for w in text.split()})
        hashes, _ = _hashes(pa.array(tokens, pa.string()))
        order = np.argsort(hashes)
        self.sorted, self.number = hashes[order], order
        number = {w: i for i, w in enumerate(tokens)}
        self.phrases = [([number[w] for w in text.split()], label) for text, label in phrases.items()]
        self.templates = []
        for text, label in templates.items():
            wanted = sorted({number[w] for w in text.split()}, key=lambda i: ((frequency or {}).get(i, 0), i))
            needed = math.ceil(threshold * len(wanted) - 1e-9)
            self.templates.append((wanted, needed, math.ceil(SLACK * len(text.split())), label))

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text; places (over all texts) and numbers of
        the words that occur in phrases or templates."""
        hashes, counts = _hashes(texts)
        found = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        places = np.flatnonzero(self.sorted[found] == hashes)
        return counts, places, self.number[found[places]]

    def match(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
        """Word counts, phrase places and template matches of each text."""
        counts, places, numbers = self.tokens(texts)
        first = np.cumsum(counts) - counts
        owner = np.searchsorted(first + counts, places, side="right")
        exact: list[list[dict]] = [[] for _ in range(len(texts))]
        near: list[list[dict]] = [[] for _ in range(len(texts))]
        for wanted, label in self.phrases:
            n = len(wanted) - 1
            if len(places) > n:
                hit = (places[n:] - places[: len(places) - n] == n) & (owner[n:] == owner[: len(places) - n])
                for i, token in enumerate(wanted):
                    hit &= numbers[i : len(places) - n + i] == token
                for k in np.flatnonzero(hit).tolist():
                    exact[owner[k]].append({"label": label, "word": int(places[k] - first[owner[k]])})
        for wanted, needed, span, label in self.templates:
            rank = np.full(len(self.number) + 1, len(wanted))
            rank[wanted] = np.arange(len(wanted))
            inside = np.flatnonzero(rank[numbers] < len(wanted))
            at, ranks, text = places[inside], rank[numbers[inside]], owner[inside]
            anchors = np.flatnonzero((ranks <= len(wanted) - needed) & (counts[text] >= needed))
            reached = -1
            for k in anchors.tolist():
                if at[k] < reached:
                    continue
                low, high = np.searchsorted(at, (max(at[k] - span + 1, first[text[k]], reached), min(at[k] + span, first[text[k]] + counts[text[k]])))
                best = self._fullest(at[low:high].tolist(), ranks[low:high].tolist(), span, int(at[k]), needed)
                if best:
                    start, end, n = best
                    near[text[k]].append({"label": label, "start": int(start - first[text[k]]), "end": int(end + 1 - first[text[k]]), "share": n / len(wanted)})
                    reached = end + 1
        return counts, exact, near

    @staticmethod
    def _fullest(at: list[int], ranks: list[int], span: int, anchor: int, needed: int) -> tuple[int, int, int] | None:
        """First and last place and number of distinct tokens of the fullest
        window over the anchor, if it has enough. It ends where its last distinct
        token is, as another notice may follow."""
        if len(set(ranks)) < needed:
            return None
        best = None
        for i, start in enumerate(at):
            if start > anchor:
                break
            seen: set[int] = set()
            end = start
            for place, rank in zip(at[i:], ranks[i:]):
                if place < start + span and rank not in seen:
                    seen.add(rank)
                    end = place
            if end >= anchor and len(seen) >= needed and (best is None or len(seen) > best[2]):
                best = (start, end, len(seen))
        return best


def token_frequencies(docs: DataFrame, matcher: Matcher) -> dict[int, int]:
    """In how many documents each token of the templates occurs, over all
    documents; one number per token reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(matcher.number), dtype=np.int64)
        for batch in bounded(batches):
            counts, places, numbers = matcher.tokens(batch.column("text"))
            owner = np.searchsorted(np.cumsum(counts), places, side="right")
            total += np.bincount(np.unique(owner * len(total) + numbers) % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["token", "n"])

    return {r["token"]: r["n"] for r in docs.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """doc_id, n_words, phrases (label, word) and notices (label, start, end in
    words, share of the template's words), one row per input row. Words are
    counted from 0. Null texts have no words; other columns are ignored."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    frequency = token_frequencies(source.select("text"), Matcher(phrases, templates, threshold))
    matcher = Matcher(phrases, templates, threshold, frequency)
    exact_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    near_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            counts, exact, near = matcher.match(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(exact, exact_type), pa.array(near, near_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    return source.mapInArrow(
        run,
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, phrases array<struct<label:string,word:long>>, "
        "notices array<struct<label:string,start:long,end:long,share:double>>",
    )

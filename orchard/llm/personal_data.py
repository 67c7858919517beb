"""Personal data in plain and in disguised form, with spans in the source text.

Plain identifiers are found by patterns. Disguised ones are found on a
normalised copy: a transducer rewrites look-alike letters, spelled digits and
"at"/"dot" disguises, and remembers for every written character which source
characters it stands for. Spans found there are mapped back.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_batches import bounded

KINDS = ("email", "ip", "card", "phone")

# Every pattern takes a long run of letters, digits or blanks in one step: none
# starts again inside a run that it has already passed.
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones, and what they look like.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ",
    "ABEKMHOPCTXaeopcyxijsdhqwABEZHIKMNOPTYXaivopu",
    strict=True,
))
# Full-width forms of the printable ASCII characters, by rule.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
LOOKALIKES |= {"․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "​": "", "‌": "", "‍": "", "⁠": "", "﻿": "", "­": ""}
SPELLED_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Case is ignored in words only: a look-alike's other case can be another letter.
_DIGIT_WORD = rf"(?ai:{'|'.join(SPELLED_DIGITS)})"
_FIRST_LETTERS = "".join(sorted({c for word in ("plus", *SPELLED_DIGITS) for c in (word[0], word[0].upper())}))
_OPEN, _CLOSE = r"(?<![ \t])[ \t]*+[(\[{<][ \t]*+", r"[ \t]*+[)\]}>][ \t]*+"
_DOT = rf"{_OPEN}(?i:dot|\.){_CLOSE}|(?<=\w)[ \t]++(?i:dot)[ \t]++(?=\w)"
# Blanks, brackets and first letters are looked at first, so that most characters of a text are passed at once.
_DISGUISE = re.compile(
    rf"(?=[ \t(\[{{<])(?:(?P<at>{_OPEN}(?i:at|@){_CLOSE}|(?<=\w)[ \t]++(?i:at)[ \t]++(?=[\w-]++(?:\.[\w-]++)*+(?:{_DOT})\w))|(?P<dot>{_DOT}))"
    rf"|\b(?=[{_FIRST_LETTERS}])(?:(?P<digit>{_DIGIT_WORD})\b|(?P<plus>(?i:plus))[ \t]++(?=[0-9]|{_DIGIT_WORD}\b))|(?P<alike>[{re.escape(''.join(LOOKALIKES))}])"
)
# Every text with a disguise matches this simpler pattern, which Arrow (RE2) tries on a whole column.
# It has ASCII word boundaries only, so it finds some words more, never fewer.
MAY_DISGUISE = (
    rf"(?i:[(\[{{<][ \t]*(?:at|@|dot|\.)|[ \t](?:at|dot)[ \t]|\b(?:{'|'.join(SPELLED_DIGITS)})\b|\bplus[ \t])|[{''.join(LOOKALIKES)}]"
)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans of e-mail addresses, found from their @ signs."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, 0, domain.end()
        end = domain.end() if domain else at + 1


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every identifier written plainly."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


class Normalised:
    """A text without disguises that can map its spans to the source."""

    def __init__(self, text: str):
        pieces, self.at, self.source, end, size = [], [], [], 0, 0
        for m in _DISGUISE.finditer(text):
            kind = m.lastgroup
            new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or (LOOKALIKES[m[0]] if kind == "alike" else SPELLED_DIGITS[m[0].lower()])
            for piece, start, stop, copied in ((text[end : m.start()], end, m.start(), True), (new, m.start(), m.end(), False)):
                if piece:
                    pieces.append(piece)
                    self.at.append(size)
                    self.source.append((start, stop, copied))
                    size += len(piece)
            end = m.end()
        pieces.append(text[end:])
        self.at.append(size)
        self.source.append((end, len(text), True))
        self.text = "".join(pieces)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Source characters from which ``text[start:end]`` was written."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first, last = self.source[i], self.source[j]
        return first[0] + (start - self.at[i]) * first[2], last[0] + end - self.at[j] if last[2] else last[1]


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after normalisation; none that overlaps a
    plain one of its kind."""
    copy = Normalised(text)
    if copy.text == text:
        return []
    # Spans of one kind never overlap, so those that begin before the end of
    # another one also end in order: only the last of them can reach it.
    known = [[(s, e) for s, k, e in plain if k == kind] for kind in range(len(KINDS))]
    found = []
    for start, kind, end in plain_spans(copy.text):
        a, b = copy.span(start, end)
        before = bisect_left(known[kind], (b,))
        if not before or known[kind][before - 1][1] <= a:
            found.append((a, kind, b))
    return found


_SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"


def _redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    for batch in bounded(batches, "_text"):
        spans, clean = [], []
        texts = batch.column("_text")
        for text, disguised in zip(texts.to_pylist(), pc.match_substring_regex(texts, MAY_DISGUISE).to_pylist()):
            plain = plain_spans(text or "")
            more = disguised_spans(text, plain) if disguised else []
            hidden = set(more)
            spans.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": (s, k, e) in hidden} for s, k, e in sorted(plain + more)])
            clean.append(text if text is None else _redacted(text, sorted(plain + more)))
        keep = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_text"]
        names = [name for name in batch.schema.names if name != "_text"]
        yield pa.RecordBatch.from_arrays([*keep, pa.array(spans, kind_of), pa.array(clean, pa.string())], [*names, "_spans", "_clean"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, spans (kind, start, end in code points, disguised) and the text
    with each identifier replaced by its kind, one row per input row, repeated
    ones too. Texts are read whole, in time that grows with their length. Null
    texts have no spans and stay null; other columns are ignored."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_find, f"doc_id {kind}, _spans {_SPANS}, _clean string").toDF("doc_id", "spans", "clean_text")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with identifiers in the text replaced by their kind, such as
    ``[EMAIL]``. All rows and columns stay."""
    others = [f for f in docs.schema if f.name != text_col]
    source = docs.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(others)], F.col(text_col).alias("_text"))
    schema = ", ".join([*(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(others)), f"_spans {_SPANS}", "_clean string"])
    found = source.mapInArrow(_find, schema)
    back = {f.name: F.col(f"c{i}") for i, f in enumerate(others)} | {text_col: F.col("_clean")}
    return found.select(*[back[name].alias(name) for name in docs.columns])

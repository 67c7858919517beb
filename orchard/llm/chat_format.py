"""Chat transcripts as training text, from turns made of typed content parts.

A visitor writes each part of a turn: text is escaped and kept, an image, a
recording or a document becomes a numbered placeholder, with a reference to
the attachment and the number of tokens it expands to. Each turn becomes one
segment; a conversation is its segments in order, so that no conversation has
to fit into memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
SEGMENT = (
    "conv_id {id}, position long, segment string, loss_start int, loss_end int, "
    "attachments array<struct<placeholder:string,type:string,uri:string,tokens:int>>"
)
START, END = "<|im_start|>", "<|im_end|>"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_LINE_BREAK = "<|nl|>"


def escape(text: str) -> str:
    """No control string is left: each ``<|`` gets a backslash inside, one more
    if it has some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class PartWriter:
    """Visits the parts of one turn in order."""

    IMAGE_PATCH, AUDIO_TOKENS_A_SECOND, DOCUMENT_TOKENS_A_PAGE = 28, 25, 800

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.prod(math.ceil((part[k] or 0) / self.IMAGE_PATCH) for k in ("width", "height")))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.AUDIO_TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.DOCUMENT_TOKENS_A_PAGE)

    def visit_unknown(self, part: dict) -> None:
        self._attach(part | {"type": "file"}, 0)

    def _attach(self, part: dict, tokens: int) -> None:
        mark = f"<|{part['type']}_{len(self.attachments) + 1}|>"
        self.pieces.append(mark)
        self.attachments.append({"placeholder": mark, "type": part["type"], "uri": part["uri"], "tokens": tokens})


def _segments(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            writer = PartWriter()
            for part in row["parts"] or []:
                if part is not None:
                    writer.visit(part)
            body = "".join(writer.pieces)
            head = f"{START}{escape(row['role'] or '').replace(chr(10), _LINE_BREAK)}\n"
            learnt = row["role"] == "assistant"
            rows.append({
                "conv_id": row["conv_id"], "position": row["position"], "segment": f"{head}{body}{END}\n", "attachments": writer.attachments,
                "loss_start": len(head) if learnt else None, "loss_end": len(head) + len(body) if learnt else None,
            })
        yield pa.RecordBatch.from_pylist(rows, schema)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns with columns conv_id, turn, role and either ``parts`` (an
    array of ``PART``) or ``text``.

    Returns one segment per turn: conv_id, position (a sortable key), segment,
    loss_start and loss_end (code points of an assistant's words within the
    segment, else null) and attachments. Null texts and roles read as empty.
    Turns without a number come first; repeated numbers are all kept. Other
    columns are ignored.
    """
    if "parts" in turns.columns:
        parts = F.col("parts").cast(f"array<{PART}>")
    else:
        fields = [F.lit("text").alias("type"), F.coalesce(F.col("text"), F.lit("")).alias("text")]
        parts = F.array(F.struct(*fields, *[F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")])).cast(f"array<{PART}>")
    source = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("position"), "role", parts.alias("parts"))
    schema = SEGMENT.format(id=source.schema["conv_id"].dataType.simpleString())
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return source.mapInArrow(lambda batches: _segments(batches, arrow), schema)


_SEGMENT_TEXT = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*){re.escape(END)}\n", re.DOTALL)


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text from which a segment of plain text was written."""
    role, body = _SEGMENT_TEXT.fullmatch(segment).groups()
    return unescape(role.replace(_LINE_BREAK, "\n")), unescape(body)


class _Reader:
    """Digests of one conversation, taken segment by segment."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learnt = conv_id, sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, segment: str, loss_start: int | None, loss_end: int | None) -> None:
        role, text = read_segment(segment)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += 1
        self.formatted_chars += len(segment)
        if loss_start is not None:
            words = unescape(segment[loss_start:loss_end])
            self.learnt.update(words.encode())
            self.loss_chars += len(words)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, schema = None, None
    for batch in batches:
        done = []
        schema = schema or pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ])
        for row in batch.to_pylist():
            if reader is None or reader.conv_id != row["conv_id"]:
                done += [reader.row()] if reader else []
                reader = _Reader(row["conv_id"])
            reader.add(row["segment"], row["loss_start"], row["loss_end"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if reader:
        yield pa.RecordBatch.from_pylist([reader.row()], schema)


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read from its segments: conv_id,
    n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.

    Segments are streamed in order, so a conversation of any length passes
    through one task without being held there. Of equal positions, segments
    are read in the order of their text.
    """
    kind = segments.schema["conv_id"].dataType.simpleString()
    ordered = segments.select("conv_id", "position", "segment", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment")
    return ordered.mapInArrow(
        _read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

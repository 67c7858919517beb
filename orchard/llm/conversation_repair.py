"""Repair of conversations whose turns no longer alternate as they should.

A good conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Broken ones get the cheapest edits that lead there: turns are
kept, given the other role, deleted or inserted. The edits are found by
iterative-deepening A*: a depth-first search, in alphabetical order of the edits,
under a cost bound that grows until a path is accepted. States that failed are
remembered with the budget they failed with. The first path accepted is thus the
cheapest, and the alphabetically least of those.

The search sees one letter per turn. Long conversations are searched in segments:
the best edits are kept for every state that a segment can end in, which gives
the same answer as one search and needs little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.sources.workspace import work_dir

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
SEGMENT = 32
_SPREAD = 2 * INSERT + DELETE

# States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_WHITE = " \t\n\x0b\f\r"


def _least(turn: str) -> int:
    """What a turn costs at least, whatever is around it."""
    if turn == "x":
        return DELETE
    cost = (TRUNCATED if turn.isupper() else 0) + (RELABEL if turn in "oO" else 0)
    return min(cost, DELETE)


class _Search:
    """Depth-first searches over one segment that share what has failed."""

    def __init__(self, turns: str, ends: tuple[int, ...], last: bool):
        self.turns, self.ends, self.last = turns, ends, last
        self.failed: dict[tuple[int, int], int] = {}
        self.rest = [0]
        for turn in reversed(turns):
            self.rest.append(self.rest[-1] + _least(turn))
        self.rest.reverse()

    def moves(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in alphabetical order, with their cost and where they lead."""
        role, then = _NEXT[state]
        turn = self.turns[i] if i < len(self.turns) else ""
        extra = TRUNCATED if turn.isupper() else 0
        if turn:
            yield "D", DELETE, i + 1, state
        if turn or self.last:
            yield "I", INSERT, i, then
        if turn and turn != "x":
            if turn.lower() == role[0]:
                yield "K", extra, i + 1, then
            elif turn.lower() == "s" and state == START:
                yield "K", extra, i + 1, SYSTEM
            yield "R", RELABEL + extra, i + 1, then

    def path(self, i: int, state: int, budget: int) -> str | None:
        """The first accepted edits from turn ``i`` on within the budget."""
        if i == len(self.turns) and state in self.ends:
            return ""
        if budget < self.rest[i] or self.failed.get((i, state), -1) >= budget:
            return None
        for edit, cost, j, then in self.moves(i, state):
            if cost <= budget and (found := self.path(j, then, budget - cost)) is not None:
                return edit + found
        self.failed[i, state] = budget
        return None


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, state: int = START) -> tuple[int, str]:
    """Cost and edits (D, I, K, R) that end a conversation well.

    One letter stands for each turn: its role's initial s, u or a, or o for any
    other; in upper case if the turn is cut off, x if it must be deleted.
    """
    search = _Search(turns, (START, ASSISTANT), last=True)
    return next((bound, edits) for bound in count(search.rest[0]) if (edits := search.path(0, state, bound)) is not None)


@lru_cache(maxsize=1 << 16)
def edits_by_end(turns: str, state: int) -> dict[int, tuple[int, str]]:
    """The same for turns that others follow, for every state they can end in.
    States that cost over ``_SPREAD`` more than the cheapest are left out: two
    insertions and a deletion lead from there to anything that they allow."""
    searches, found = {end: _Search(turns, (end,), last=False) for end in range(4)}, {}
    for bound in count(searches[START].rest[0]):
        for end, search in searches.items():
            if end not in found and (edits := search.path(0, state, bound)) is not None:
                found[end] = bound, edits
        if found and bound >= min(found.values())[0] + _SPREAD:
            return found


class _Plan:
    """Counts and cheapest edits of one conversation, taken turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.seen, self.first, self.last, self.distinct = conv_id, [], "", None, None, 0
        self.faults, self.illegal, self.before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        # For each state: cost, rank among all by their edits, and the edits in parts.
        self.best: dict[int, tuple[int, int, tuple]] = {START: (0, 0, ())}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if len(self.turns) == SEGMENT:
            self._close()
        if turn is not None:
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        letter = initial if initial and initial in "sua" else "o"
        self.turns.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    def _close(self) -> None:
        """Carry the best edits over the held turns, for every state after them."""
        turns, found = "".join(self.turns), {}
        for state, (cost, rank, parts) in self.best.items():
            for end, (more, edits) in edits_by_end(turns, state).items():
                found[end] = min(found.get(end, (float("inf"),)), (cost + more, rank, edits, parts))
        order = sorted(found, key=lambda end: found[end][1:3])
        self.best = {end: (cost, order.index(end), (parts, edits)) for end, (cost, _, edits, parts) in found.items()}
        self.turns = []

    def row(self) -> dict:
        turns, ways = "".join(self.turns), []
        for state, (cost, rank, parts) in self.best.items():
            more, edits = cheapest_edits(turns, state)
            ways.append((cost + more, rank, edits, parts))
        cost, _, edits, parts = min(ways)
        pieces = [edits]
        while parts:
            parts, edits = parts
            pieces.append(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": "".join(reversed(pieces))}


def _plans(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if plan is None or plan.conv_id != row["conv_id"]:
                    done += [plan.row()] if plan else []
                    plan = _Plan(row["conv_id"])
                plan.add(row["turn"], row["initial"], row["fault"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if plan:
            yield pa.RecordBatch.from_pylist([plan.row()], schema)

    return run


def _ordered(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("text_key"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits to repair it.

    ``turns`` has the columns conv_id, turn, role and text. Returns one row per
    conversation: gaps (missing turn numbers), blank, duplicate and truncated
    (turns without text, said before, or without a final stop; the first of these
    counts), illegal (neighbouring roles that may not follow each other), cost and
    audit (one letter per edit: Keep, Relabel, Delete, Insert). Turns without a
    number come first; those with the same one are ordered by role, then by a
    digest of their text. Null roles and texts read as empty; an empty table has
    no conversations. Other columns are ignored.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "repair-plans")
    bare = F.rtrim(F.col("text"), F.lit(_WHITE))
    marked = _ordered(turns).select(
        "conv_id", "turn", "role", "text_key", (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated")
    ).repartition("conv_id")
    # The same words in a conversation: already in one task, and never held there.
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    fault = F.when(F.col("blank"), "blank").when(F.col("nth") > 1, "duplicate").when(F.col("truncated"), "truncated")
    judged = marked.withColumn("nth", nth).sortWithinPartitions("conv_id", "turn", "role", "text_key")
    judged = judged.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(c, pa.int64()) for c in counts], ("audit", pa.string())])
    judged.mapInArrow(_plans(schema), f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string").write.parquet(path)
    return spark.read.parquet(path)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, position (from 0),
    role and text. Inserted turns have an empty text. Each conversation lies in
    one partition, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["audit"] is not None:  # comes before the turns of its conversation
                    audit, at, state, position = row["audit"], 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role, then = _NEXT[state]
                        state = SYSTEM if edit == "K" and row["role"][0] == "s" else then
                        rows.append((row["conv_id"], position, row["role"] if edit == "K" else role, row["text"]))
                        position += 1
                while at < len(audit) and audit[at] == "I":
                    role, state = _NEXT[state]
                    rows.append((row["conv_id"], position, role, ""))
                    at, position = at + 1, position + 1
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["conv_id", "position", "role", "text"])

    rows = _ordered(turns).select("*", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", *[F.lit(None).alias(c) for c in ("turn", "role", "text", "text_key")], "audit")
    ordered = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_key")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(run, f"conv_id {kind}, position long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256 of every repaired conversation that has turns,
    over its lines of role, colon and text. Texts are read one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest, kind = None, None, None
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    done += [(conv_id, digest.hexdigest())] if digest else []
                    conv_id, digest = row["conv_id"], sha256()
                digest.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
            yield batch_of(done)
        if digest:
            yield batch_of([(conv_id, digest.hexdigest())])

    return repair_turns(turns, plans).mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")

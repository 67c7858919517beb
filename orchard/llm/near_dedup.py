"""Near duplicates by an inverted join over signature coordinates.

A document's set of word shingles gets a MinHash signature. Documents are
posted under each pair of coordinate and value. Two documents that are similar
enough agree in a minimum number of coordinates, so they meet under one of
their rarest pairs (prefix); the longest lists are skipped. Within a list,
agreeing coordinates of longer sketches are counted, and pairs above a match
threshold are retained, as few as connect what belongs together. The groups
found this way are then confirmed on the full shingle sets.

Documents with equal sets are one node throughout. Lists and groups are cut
into blocks, so none has to fit into one task. A few pivots are in every block:
copies connect through them, and only what does not is compared with all
blocks. Groups of copies thus cost in proportion to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.components import connected_components
from orchard.llm.text_batches import bounded, hashed_words, key_groups, mix
from orchard.sources.workspace import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 32
SKETCH = 128
BLOCK = 1024
PIVOTS = 32

_FACTORS = np.random.default_rng(11).integers(2**62, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(12).integers(2**62, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def surely_agreeing(coordinates: int, similarity: float) -> int:
    """Coordinates in which two sets of this similarity agree but for a chance
    of about one in ten million."""
    return max(1, int(coordinates * similarity - 5.4 * (coordinates * similarity * (1 - similarity)) ** 0.5))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text. Fewer words
    than ``size`` form one shingle; no words, none."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    codes = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        codes += words[k : k + len(codes)] * _PLACES[k]
    codes = mix(codes)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(codes[end - n : end - size + 1]))
        elif n:
            sets.append(mix(np.array([(words[end - n : end] * _PLACES[:n]).sum() + np.uint64(n)], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each coordinate over each (non-empty) set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.column_stack([np.minimum.reduceat((values * f) >> np.uint64(32), starts) for f in _FACTORS])


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = shingle_sets(batch.column("text"), size)
            full = np.flatnonzero([len(s) > 0 for s in sets])
            tokens, sketches, keys = ([None] * len(sets) for _ in range(3))
            if len(full):
                signature = _signatures([sets[i] for i in full])
                posted = (signature[:, :COORDINATES] | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))).astype(np.int64)
                short = signature.astype(np.uint8)
                for row, i in enumerate(full.tolist()):
                    tokens[i], sketches[i] = posted[row], short[row].tobytes()
                    keys[i] = np.array([mix(sets[i]).sum(), mix(sets[i] ^ _PLACES[0]).sum()]).tobytes()
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "tokens", "sketch"])

    return run


Alike = Callable[[int, np.ndarray], np.ndarray]


def _spanning(left: np.ndarray, alike: Alike) -> Iterator[tuple[list[int], list[tuple[int, int]]]]:
    """The items ``left`` in groups that the relation ``alike`` connects, each
    with links that connect it: an item is compared only with those not
    reached yet."""
    while len(left):
        members, links, place = [int(left[0])], [], 0
        left = left[1:]
        while place < len(members) and len(left):
            found = alike(members[place], left)
            links += [(members[place], int(x)) for x in left[found]]
            members += left[found].tolist()
            left, place = left[~found], place + 1
        yield members, links


def _found(rows: list[tuple[int, int, int | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "apart"])


def _compare(relation: Callable[[pa.Table], Alike]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) within each part of a list. In a list of many parts, rows
    that do not connect to the largest group of its pivots are returned as
    well, with the list's key as ``apart``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int | None]] = []
        for part in key_groups(batches, ["key", "part"]):
            if part.num_rows > 1 or part.column("split")[0].as_py():
                nodes, alike = part.column("node").to_numpy(), relation(part)
                groups = list(_spanning(np.arange(len(nodes)), alike))
                rows += [(int(nodes[a]), int(nodes[b]), None) for _, links in groups for a, b in links]
                if part.column("split")[0].as_py():
                    pivots = np.flatnonzero(part.column("pivot").to_numpy())
                    pivots = pivots[np.argsort(nodes[pivots])]
                    hub = max((members for members, _ in _spanning(pivots, alike)), key=len, default=[-1])[0]
                    key = part.column("key")[0].as_py()
                    rows += [(int(nodes[i]), int(nodes[i]), key) for members, _ in groups if hub not in members for i in members]
            if len(rows) > 50_000:
                yield _found(rows)
                rows = []
        yield _found(rows)

    return run


def _agreeing(similarity: float) -> Callable[[pa.Table], Alike]:
    """Whether sketches agree in as many coordinates as similar sets surely do."""
    needed = surely_agreeing(SKETCH, similarity)

    def relation(part: pa.Table) -> Alike:
        sizes = part.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(part.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            close = np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]) - 1e-9
            return close & (np.count_nonzero(sketches[others] == sketches[i], axis=1) >= needed)

        return alike

    return relation


def _sharing(size: int, percent: int) -> Callable[[pa.Table], Alike]:
    """Whether full shingle sets are similar enough."""

    def relation(part: pa.Table) -> Alike:
        sets = [s for chunk in part.column("text").chunks for s in shingle_sets(chunk, size)]
        sizes = np.array([len(s) for s in sets])

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            found = np.zeros(len(others), dtype=bool)
            close = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
            if len(close) and sizes[i]:
                near = [sets[j] for j in others[close]]
                values = np.concatenate(near)
                hit = sets[i][np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)] == values
                shared = np.add.reduceat(hit, np.cumsum([0] + [len(s) for s in near[:-1]]), dtype=np.int64)
                found[close] = 100 * shared >= percent * (sizes[others[close]] + sizes[i] - shared)
            return found

        return alike

    return relation


def _links_within(lists: DataFrame, attach: Callable[[DataFrame], DataFrame], relation: Callable[[pa.Table], Alike]) -> DataFrame:
    """Links (a, b) that connect what is alike within each list. ``lists`` has
    key, size (rows of the list) and node; ``attach`` adds what ``relation``
    compares.

    A long list is cut into blocks, and a few pivots go to every block. What
    connects to the pivots is connected across blocks too; only rows that stay
    apart meet the whole list, in blocks again.
    """
    spark = lists.sparkSession
    path = work_dir(spark, "links")
    lists.write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")

    def compared(placed: DataFrame, name: str) -> DataFrame:
        ordered = attach(placed).repartition("key", "part").sortWithinPartitions("key", "part")
        ordered.mapInArrow(_compare(relation), "a long, b long, apart long").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("long")

    def block_of(size: str) -> Column:
        return F.pmod(F.xxhash64("node"), blocks(size))

    def every_block(size: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), blocks(size) - 1)

    split = F.col("size") > 2 * BLOCK
    pivot = split & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < PIVOTS)
    part = F.when(pivot, every_block("size")).when(split, F.array(block_of("size"))).otherwise(F.array(F.lit(0).cast("long")))
    first = compared(lists.select("key", "node", split.alias("split"), pivot.alias("pivot"), F.explode(part).alias("part")), "blocks")
    apart = first.filter("apart IS NOT NULL").select(F.col("apart").alias("key"), F.col("a").alias("node")).distinct()
    if apart.isEmpty():
        return first.select("a", "b")

    sizes = lists.filter(split).select("key", "size").distinct()
    counts = apart.groupBy("key").agg(F.count(F.lit(1)).alias("others")).join(sizes, "key")
    whole = lists.filter(split).select("key", "node").join(counts, "key")
    whole = whole.select("key", "node", F.explode(every_block("others")).alias("other"), block_of("size").alias("own"), "others")
    seekers = apart.join(counts, "key").select("key", "node", block_of("others").alias("other"), F.explode(every_block("size")).alias("own"), "others")
    pairs = whole.unionByName(seekers).select("key", "node", (F.col("own") * blocks("others") + F.col("other")).alias("part")).distinct()
    second = compared(pairs.withColumns({"split": F.lit(False), "pivot": F.lit(False)}), "apart")
    return first.select("a", "b").unionByName(second.select("a", "b"))


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity``
    between their sets of word shingles (A-Z lower-cased, words between ASCII
    white space).

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether it is its own), one row per input row. Texts
    without words and rows without an id are linked with nothing; rows that
    share an id count as linked. Ids must be integers. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "signatures")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    source.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_key binary, tokens array<long>, sketch binary").write.parquet(path)
    signed = spark.read.parquet(path)
    nodes = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    chosen = signed.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").filter("n_shingles > 0")
    chosen = chosen.select(F.col("doc_id").alias("node"), "n_shingles", "tokens", "sketch")

    # Pairs of coordinate and value that only one document has cannot collide,
    # but as the rarest ones they count towards the prefix.
    posted = chosen.select("node", "n_shingles", F.explode("tokens").alias("token"))
    lists = posted.groupBy("token").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    shared = posted.join(lists, "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"))
    prefix = F.lit(COORDINATES - surely_agreeing(COORDINATES, similarity) + 1 - COORDINATES) + F.size("lists")
    rare = shared.filter(prefix > 0).select("node", F.explode(F.slice("lists", F.lit(1), prefix)).alias("list")).select("node", "list.*")
    postings = rare.select(F.col("token").alias("key"), F.col("length").alias("size"), "node")
    sketches = chosen.select("node", "n_shingles", "sketch")
    likely = connected_components(_links_within(postings, lambda rows: rows.join(sketches, "node"), _agreeing(similarity)))

    sizes = likely.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = likely.join(sizes, "component").select(F.col("component").alias("key"), "size", "node")
    texts = source.select(F.col("doc_id").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    # The list of members grows with the corpus: never a side to broadcast.
    found = connected_components(_links_within(members, lambda rows: rows.hint("merge").join(texts, "node"), _sharing(shingle_words, round(100 * similarity))))

    of_set = nodes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that are the smallest id of their group. Columns
    are unchanged; rows without an id stay."""
    lost = near_groups(docs, id_col, text_col, shingle_words, similarity).filter("NOT kept").select(F.col("doc_id").alias("_lost_id"))
    return docs.join(lost, docs[id_col] == lost["_lost_id"], "left_anti")

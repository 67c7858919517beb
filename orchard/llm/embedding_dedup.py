"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are sorted by their grid cells on the leading principal dimensions
and cut into intervals. Pairs of intervals are joined recursively: a pair whose
boxes lie further apart than the threshold allows is skipped with everything in
it. At the lowest level, vectors are compared by one matrix product; where two
intervals are so tight that all their vectors must be close, they are counted as
a whole, so that large groups of copies need no comparison of every pair.

Equal vectors are one node throughout. Tasks return how many links each node has
and a few links that connect a group, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.components import connected_components
from orchard.llm.text_batches import key_groups
from orchard.operators.windows import global_row_number
from orchard.sources.workspace import work_dir

COSINE = 0.95
GRID_DIMENSIONS = 16
CHUNK_VALUES = 1 << 20  # components of all vectors in an interval that goes to one task
LEAF = 512  # vectors in the smallest interval
FANOUT = 8
_SLACK = 1e-5  # more than single precision can err in a cosine


def _keyed(values: np.dtype, dimensions: int):
    """The bytes and a digest of every vector; both null if it has no direction."""

    def data(vector) -> bytes | None:
        row = np.array(vector, dtype=values) + values.type(0)  # -0.0 becomes 0.0
        return row.tobytes() if len(row) == dimensions and np.isfinite(row).all() and row.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [data(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None for v in batch.column("vector")]
            keys = [None if row is None else blake2b(row, digest_size=16).digest() for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "vector", "key"])

    return run


def _units(data: bytes, values: np.dtype, dimensions: int) -> np.ndarray:
    vectors = np.frombuffer(data, dtype=values).reshape(-1, dimensions).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame, values: np.dtype, dimensions: int, most: int = GRID_DIMENSIONS) -> np.ndarray:
    """The directions, as columns, in which the unit vectors vary most."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            units = _units(b"".join(batch.column("vector").to_pylist()), values, dimensions)
            units = np.pad(units, ((0, 0), (0, 1)), constant_values=1.0)
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    total = np.zeros((dimensions + 1) ** 2)
    for row in nodes.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toLocalIterator():
        total[row["place"]] = row["value"]
    total = total.reshape(dimensions + 1, -1) / max(total[-1], 1.0)
    return np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))[1][:, ::-1][:, :most]


def _shape(units: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """An interval in numbers: its box on the axes, centre, radius and weight."""
    at, centre = units @ axes, units.mean(axis=0)
    return np.concatenate((at.min(axis=0), at.max(axis=0), centre, [np.linalg.norm(units - centre, axis=1).max(), weights.sum()]))


def _union(shapes: np.ndarray, boxed: int) -> np.ndarray:
    """The shape of several intervals taken together."""
    centre = shapes[:, 2 * boxed : -2].mean(axis=0)
    radius = (np.linalg.norm(shapes[:, 2 * boxed : -2] - centre, axis=1) + shapes[:, -2]).max()
    return np.concatenate((shapes[:, :boxed].min(axis=0), shapes[:, boxed : 2 * boxed].max(axis=0), centre, [radius, shapes[:, -1].sum()]))


def _compare(a: np.ndarray, b: np.ndarray, boxed: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of shapes, whether all vectors of one are too far from those of
    the other, and whether all vectors of both are surely close to each other."""
    reach = np.sqrt(2 - 2 * cosine)
    gap = np.maximum(np.maximum(a[..., :boxed] - b[..., boxed : 2 * boxed], b[..., :boxed] - a[..., boxed : 2 * boxed]), 0)
    between = np.linalg.norm(a[..., 2 * boxed : -2] - b[..., 2 * boxed : -2], axis=-1) + a[..., -2] + b[..., -2]
    widest = np.maximum(between, 2 * np.maximum(a[..., -2], b[..., -2]))
    return np.linalg.norm(gap, axis=-1) > reach + _SLACK, widest < reach - _SLACK


class _Sequence:
    """The nodes in grid order, cut into chunks of ``per_chunk`` nodes and those
    into leaves. A node is known by its position in the sequence."""

    def __init__(self, values: np.dtype, axes: np.ndarray, cosine: float, per_chunk: int, leaf: int):
        self.values, self.axes, self.cosine, self.per_chunk, self.leaf = values, axes, cosine, per_chunk, leaf
        self.dimensions, self.boxed = axes.shape

    def cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes with their grid cells, as bytes that sort like the cells."""
        width = np.sqrt(2 - 2 * self.cosine) / 4 + _SLACK
        for batch in batches:
            at = _units(b"".join(batch.column("vector").to_pylist()), self.values, self.dimensions) @ self.axes
            cells = (np.clip(np.floor(at / width), -32768, 32767) + 32768).astype(">u2")
            yield batch.append_column("cells", pa.array([c.tobytes() for c in cells], pa.binary()))

    def leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per leaf; the first of a chunk has the shape of the chunk."""
        for chunk in key_groups(batches, ["chunk"]):
            weights, data = chunk.column("weight").to_numpy().astype(np.float64), chunk.column("vector").to_pylist()
            shape = _shape(_units(b"".join(data), self.values, self.dimensions), weights, self.axes).tobytes()
            cuts, number = range(0, len(data), self.leaf), chunk.column("chunk")[0].as_py()
            columns = [
                pa.array([number] * len(cuts), pa.int64()), pa.array([number * self.per_chunk + i for i in cuts], pa.int64()),
                pa.array([weights[i : i + self.leaf].tobytes() for i in cuts], pa.binary()),
                pa.array([b"".join(data[i : i + self.leaf]) for i in cuts], pa.binary()), pa.array([None if i else shape for i in cuts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "first", "weights", "vectors", "shape"])

    def judged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of intervals that are not apart, and whether all is linked."""
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist())).reshape(batch.num_rows, 2 * self.boxed + self.dimensions + 2) for c in ("shape_a", "shape_b"))
            apart, within = _compare(a, b, self.boxed, self.cosine)
            columns = [batch.column("a"), batch.column("b"), pa.array(within), pa.array(a[:, -1]), pa.array(b[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "within", "weight_a", "weight_b"]).filter(pa.array(~apart))

    def joined(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair of chunks, from their leaves: nodes with the weight of
        their links between the two, and a link to another node of the group
        that these links form."""
        for pair in key_groups(batches, ["a", "b"]):
            first, chunk = pair.column("first").to_numpy(), pair.column("chunk").to_numpy()
            weights = np.frombuffer(b"".join(pair.column("weights").to_pylist()))
            units = _units(b"".join(pair.column("vectors").to_pylist()), self.values, self.dimensions)
            sizes = [len(w) // 8 for w in pair.column("weights").to_pylist()]
            nodes = np.concatenate([np.arange(f, f + n) for f, n in zip(first, sizes)])
            weight, groups = self._links(units, weights, np.cumsum([0, *sizes]), chunk)
            found = np.flatnonzero(weight > 0)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(weight[found]), pa.array(nodes[groups[found]])], ["node", "weight", "other"])

    def _links(self, units: np.ndarray, weights: np.ndarray, ends: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short, part = units.astype(np.float32), [slice(i, j) for i, j in zip(ends, ends[1:])]
        shapes = np.array([_shape(units[p], weights[p], self.axes) for p in part])
        apart, within = (np.array(x) for x in zip(*[_compare(s[None], shapes, self.boxed, self.cosine) for s in shapes]))
        wanted = np.triu(~apart) & ((chunk[:, None] != chunk) | (chunk[0] == chunk[-1]))
        total, groups = np.zeros(len(units)), _Groups(len(units))
        for i, j in np.argwhere(wanted).tolist():
            p, q = part[i], part[j]
            if within[i, j]:
                linked = np.ones((1, 1), dtype=bool)
                groups.join(np.r_[p, q], np.full(p.stop - p.start + q.stop - q.start, p.start))
                total[p] += weights[q].sum()
                total[q] += weights[p].sum() if i != j else 0
                continue
            close = short[p] @ short[q].T
            linked = close >= self.cosine - _SLACK
            if linked.any():
                if (close[linked] < self.cosine + _SLACK).any():
                    linked = units[p] @ units[q].T >= self.cosine
                if i == j:
                    np.fill_diagonal(linked, True)
                total[p] += linked @ weights[q]
                total[q] += weights[p] @ linked if i != j else 0
                a, b = np.nonzero(linked & (groups.of[p][:, None] != groups.of[q]))
                groups.join(a + p.start, b + q.start)
        return total, groups.of


class _Groups:
    """Connected groups of items 0 to n - 1; ``of`` is the smallest of each."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while (self.of != (up := self.of[self.of])).any():
                self.of = up


def _interval_pairs(chunks: DataFrame, n_chunks: int, order: _Sequence) -> DataFrame:
    """Pairs of chunks (a, b), a <= b, that may have links between them, found by
    descending from the whole sequence through ever smaller intervals."""
    boxed = order.boxed

    def merged(key, rows):
        shape = _union(np.frombuffer(b"".join(rows["shape"])).reshape(len(rows), -1), boxed)
        return rows.head(1).assign(id=key[0], shape=[shape.tobytes()])

    levels = [chunks]
    while n_chunks > FANOUT:
        n_chunks = -(-n_chunks // FANOUT)
        levels.append(levels[-1].groupBy(F.floor(F.col("id") / FANOUT).alias("parent")).applyInPandas(merged, "id long, shape binary"))
    pairs = chunks.sparkSession.createDataFrame([(0, 0)], "parent_a long, parent_b long")
    for shapes in reversed(levels):
        side = lambda x: shapes.select(F.floor(F.col("id") / FANOUT).alias(f"parent_{x}"), F.col("id").alias(x), F.col("shape").alias(f"shape_{x}"))
        met = pairs.join(side("a"), "parent_a").join(side("b"), "parent_b").filter("a <= b").select("a", "b", "shape_a", "shape_b")
        met = met.mapInArrow(order.judged, "a long, b long, within boolean, weight_a double, weight_b double")
        pairs = met.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"))
    return met


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, chunk_values: int = CHUNK_VALUES, leaf: int = LEAF) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine``, in double precision.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest id reachable over links) and kept (whether it is its own), one row
    per input row. Ids must be integers. Vectors that are null or zero, or hold a
    null, infinite or undefined component, are linked with nothing, nor are
    those of another length than most, and rows without an id. Rows that repeat
    an id are compared like any others. Other columns are ignored.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "embeddings")
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    values = np.dtype("float32" if source.schema["vector"].dataType.elementType.typeName() == "float" else "float64")
    if values == np.float64:
        source = source.withColumn("vector", F.col("vector").cast("array<double>"))
    common = source.filter("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 1
    keyed = source.mapInArrow(_keyed(values, dimensions), "vec_id long, vector binary, key binary")
    usable = keyed.filter("key IS NOT NULL AND vec_id IS NOT NULL")
    usable.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    per_chunk = leaf * max(1, chunk_values // dimensions // leaf)
    order = _Sequence(values, principal_axes(nodes, values, dimensions), cosine, per_chunk, leaf)
    celled = nodes.mapInArrow(order.cells, "key binary, first_id long, weight long, vector binary, cells binary")
    placed = global_row_number(celled, ["cells", "key"], "place").withColumn("place", F.col("place") - 1)
    by_chunk = placed.select(F.floor(F.col("place") / per_chunk).alias("chunk"), "place", "weight", "vector").repartition("chunk").sortWithinPartitions("chunk", "place")
    by_chunk.mapInArrow(order.leaves, "chunk long, first long, weights binary, vectors binary, shape binary").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    chunks = leaves.filter("shape IS NOT NULL").select(F.col("chunk").alias("id"), "shape")
    _interval_pairs(chunks, chunks.count(), order).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    sides = pairs.filter("NOT within").select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("chunk"))
    met = sides.join(leaves.drop("shape"), "chunk").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a", "b").sortWithinPartitions("a", "b", "first")
    met.mapInArrow(order.joined, "node long, weight double, other long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    # Chunks whose vectors are all linked with each other are not compared.
    whole = pairs.filter("within")
    inside = whole.filter("a = b").select(F.col("a").alias("chunk"))
    gained = whole.select(F.col("a").alias("chunk"), F.col("weight_b").alias("gain")).unionByName(
        whole.filter("a < b").select(F.col("b").alias("chunk"), F.col("weight_a").alias("gain"))
    ).groupBy("chunk").agg(F.sum("gain").alias("gain"))
    members = placed.select("place", "key", "first_id", F.floor(F.col("place") / per_chunk).alias("chunk"))
    edges = links.filter("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b"))
    edges = edges.unionByName(whole.filter("a < b").select((F.col("a") * per_chunk).alias("a"), (F.col("b") * per_chunk).alias("b")))
    edges = edges.unionByName(members.join(inside, "chunk").select(F.col("place").alias("a"), (F.col("chunk") * per_chunk).alias("b")))
    groups = connected_components(edges).join(members.select(F.col("place").alias("node"), "first_id"), "node")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = groups.join(smallest, "component").select(F.col("node").alias("place"), "component_id")
    counts = links.groupBy(F.col("node").alias("place")).agg(F.sum("weight").alias("links"))
    result = members.join(counts, "place", "left").join(gained, "chunk", "left").join(of_node, "place", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.coalesce("gain", F.lit(0)) - 1).cast("long").alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    rows = keyed.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("key")).alias("key")).join(result, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )

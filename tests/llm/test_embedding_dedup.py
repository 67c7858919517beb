"""Near-duplicate embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from orchard.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<{}>, label int, key string, weight string"


def _vectors(dimensions: int = 12) -> dict[int, list | None]:
    """Random directions, groups of near and exact copies, a chain whose ends
    are far apart, and vectors without a direction."""
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=dimensions) for _ in range(120)]
    centre = rng.normal(size=dimensions)
    rows += [centre + 0.05 * rng.normal(size=dimensions) for _ in range(150)]
    rows += [rows[130] * 1.0] * 3 + [rows[5] * 1.0, rows[5] * 1e-30, -rows[5]]
    a, b = np.eye(dimensions)[:2]
    rows += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 1.5, 0.25)]
    plain = [row.astype(np.float32).astype(float).tolist() for row in rows]
    plain += [None, [], [0.0] * dimensions, [1.0] * (dimensions - 1), [None, *plain[0][1:]], [float("nan"), *plain[0][1:]], [float("inf"), *plain[0][1:]]]
    order = rng.permutation(len(plain))
    return {int(i) - 4: plain[k] for i, k in enumerate(order)}


def _all_pairs(vectors: dict[int, list | None], dimensions: int, cosine: float) -> dict[int, tuple[int, int, bool]]:
    usable = {i: np.array(v, dtype=float) for i, v in vectors.items() if v and len(v) == dimensions and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for i, v in usable.items()}
    near = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= cosine] for i in unit}
    result = {}
    for i in vectors:
        reached, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), ())) - reached
            reached |= new
            todo += new
        result[i] = len(near.get(i, ())), min(reached), min(reached) == i
    return result


@pytest.mark.parametrize("kind, sizes", [("float", {}), ("double", {"chunk_values": 12 * 16, "leaf": 4}), ("float", {"chunk_values": 12 * 8, "leaf": 8})])
def test_links_equal_comparing_all_pairs(spark, kind, sizes):
    vectors = _vectors()
    df = spark.createDataFrame([(i, v, 0, "clash", "clash") for i, v in vectors.items()], SCHEMA.format(kind))
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors(df, **sizes).collect()}
    assert got == _all_pairs(vectors, 12, 0.95)


def test_large_tight_groups_are_linked_whole(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (np.eye(6)[i % 2] + 0.001 * rng.normal(size=6)).tolist(), 0, "", "") for i in range(600)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA.format("double")), chunk_values=6 * 16, leaf=8)
    assert {(r.vec_id % 2, r.n_links, r.component_id) for r in got.collect()} == {(0, 299, 0), (1, 299, 1)}


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [0.0, 1.0]), (3, [0.0, 1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, got), key=key) == [(None, 0, None, True), (3, 1, 3, True), (4, 1, 3, False), (4, 1, 4, True), (4, 1, 4, True)]


def test_an_empty_table_gives_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA.format("float"))).count() == 0
    assert near_vectors(spark.createDataFrame([(1, None, 0, "", "")], SCHEMA.format("float"))).first()[1:] == (0, 1, True)

"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orchard.llm.merkle_manifest import FIELDS, build_manifest, folded_root, leaf_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], children: int) -> tuple[str, list[str]]:
    """The root, and every leaf's siblings on the way there, put together."""
    above, proofs, level = list(range(len(leaves))), [""] * len(leaves), leaves
    while len(level) > 1:
        for leaf, at in enumerate(above):
            first = at - at % children
            proofs[leaf] += "".join(level[k] for k in range(first, min(first + children, len(level))) if k != at)
            above[leaf] = at // children
        level = [_digest(*level[k : k + children]) for k in range(0, len(level), children)]
    return level[0], proofs


def _rows() -> list[tuple]:
    """Sources of many sizes, with null and empty fields and a long text."""
    rows = [(i, f"text\n{i}", "en", source, i, "x", "y") for i, source in enumerate("a" * 28 + "b" * 10 + "c" * 3 + "d" * 2 + "e")]
    return rows + [(100, None, None, None, None, "x", "y"), (101, "", "", "", 0, "x", "y"), (102, "é" * 100_000, "fr", "é", 5, "x", "y"), (-3, "z", "en", "Z", 1, "x", "y")]


@pytest.mark.parametrize("children", [2, 3, 4])
def test_proofs_equal_a_plain_tree(spark, children):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source: dict = {}
    for i, text, lang, source, n, *_ in sorted(_rows(), key=lambda r: r[0]):
        by_source.setdefault(source, []).append((i, _digest(*map(field, (i, source, lang, n, text)))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in by_source[s]], children) for s in sources}
    root, above = _tree([trees[s][0] for s in sources], children)
    expected = {
        i: (leaf, trees[s][0], root, proof + above[k]) for k, s in enumerate(sources) for (i, leaf), proof in zip(by_source[s], trees[s][1])
    }
    got = build_manifest(spark.createDataFrame(_rows(), SCHEMA).repartition(5), children=children).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in got} == expected
    assert len(got) == len(expected) and {r.folded for r in got} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    copy = F.when(F.col("doc_id") == 5, F.lit("changed")).otherwise(F.col("text"))
    rows = spark.createDataFrame(_rows(), SCHEMA).withColumn("copy", leaf_digest(*FIELDS[:-1], copy))
    found = build_manifest(rows, "copy").filter(folded_root(F.col("copy"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [5]


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", "s", 1, "", "")] * 3 + [(None, None, None, None, None, None, None)] * 2
    got = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({(r.doc_id, str(r.proof)) for r in got}) == 5 and len({r.root for r in got}) == 1


def test_an_empty_table_has_no_root(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0

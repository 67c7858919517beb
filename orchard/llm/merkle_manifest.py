"""A Merkle manifest: one digest for a whole data set, with a proof for each row.

Every row is a leaf. The leaves of a group, in order of their ids, form a tree,
and the roots of all groups form another one above. At every level each node is
joined with its siblings, whose places follow from its own: the other place of
the pair by XOR where nodes have two children, else the other slots of its run.
The node in slot zero then emits the parent.

A row's proof is its siblings on the way to the root. With it, a copy of the row
can be checked against the root alone, without reading any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.windows import global_row_number
from orchard.sources.workspace import work_dir

CHILDREN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields' values as text, each after its length in bytes, so
    that no two rows give the same input; null is ``-``."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _with_siblings(nodes: DataFrame, children: int) -> DataFrame:
    """Nodes (tree, size, place, digest) with the digests left and right of them
    in their run, each put together."""
    slot = F.col("place") % children
    met, others = nodes, []
    for shift in range(1, children):
        place = F.col("place").bitwiseXOR(F.lit(1)) if children == 2 else F.col("place") - slot + (slot + shift) % children
        sibling = nodes.select("tree", F.col("place").alias(f"place_{shift}"), F.col("digest").alias(f"digest_{shift}"))
        met = met.withColumn(f"place_{shift}", place).join(sibling, ["tree", f"place_{shift}"], "left")
        others.append(F.struct(F.col(f"place_{shift}").alias("place"), F.coalesce(f"digest_{shift}", F.lit("")).alias("digest")))
    ordered = F.array_sort(F.array(*others))
    side = lambda chosen: F.array_join(F.transform(F.filter(ordered, chosen), lambda s: s["digest"]), "")
    left, right = side(lambda s: s["place"] < F.col("place")), side(lambda s: s["place"] > F.col("place"))
    return met.select("tree", "size", "place", "digest", left.alias("left"), right.alias("right"))


def _levels(nodes: DataFrame, children: int, path: str) -> list[DataFrame]:
    """All levels of the trees from the leaves up, each written once. A tree
    ends at the level where its size is one."""
    spark = nodes.sparkSession
    longest, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while True:
        if longest > 1:
            nodes = _with_siblings(nodes.filter("size > 1"), children).unionByName(
                nodes.filter("size = 1").select("*", F.lit("").alias("left"), F.lit("").alias("right"))
            )
        else:
            nodes = nodes.select("*", F.lit("").alias("left"), F.lit("").alias("right"))
        nodes.write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        if longest == 1:
            return levels
        longest = -(-longest // children)
        nodes = levels[-1].filter((F.col("size") > 1) & (F.col("place") % children == 0)).select(
            "tree", F.ceil(F.col("size") / children).alias("size"), F.floor(F.col("place") / children).alias("place"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )


def _proofs(levels: list[DataFrame], tops: DataFrame, children: int) -> DataFrame:
    """tree, place and proof of every leaf, and the columns of ``tops``: one row
    for each tree with the proof of its root."""
    known = levels[-1].filter("size = 1").select("tree", "place").join(tops, "tree")
    for level in reversed(levels[:-1]):
        others = [c for c in tops.columns if c not in ("tree", "proof")]
        above = known.withColumnRenamed("place", "parent")
        step = F.array(F.struct("left", "right"))
        inner = level.filter("size > 1").withColumn("parent", F.floor(F.col("place") / children)).join(above, ["tree", "parent"])
        inner = inner.select("tree", "place", F.concat(step, "proof").alias("proof"), *others)
        ended = level.filter("size = 1").select("tree", "place").join(tops, "tree").select("tree", "place", "proof", *others)
        known = inner.unionByName(ended)
    return known


def _planted(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with tree, size and place: their group's number and number of rows,
    and their place within it."""
    numbered = global_row_number(rows, [group, *order], "number")
    trees = numbered.groupBy(group).agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")).withColumnRenamed(group, "_group")
    return numbered.join(trees, F.col(group).eqNullSafe(F.col("_group"))).withColumn("place", F.col("number") - F.col("tree")).drop("_group", "number")


def build_manifest(rows: DataFrame, *keep: str, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source", children: int = CHILDREN) -> DataFrame:
    """Digests of a whole table, for every row of it.

    Returns the id and the columns ``keep``, leaf, subroot (root of the row's
    group), root (the same for all) and proof: for each step to the root the
    digests to the left and to the right. Groups are ordered by name, null first;
    rows within them by id, null first, and repeated ids by their leaf. Rows that
    are equal are leaves of their own. An empty table has no rows and no root.
    """
    path = work_dir(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_source"), leaf_digest(*fields).alias("digest"), *[F.col(c).alias(f"_keep_{c}") for c in keep])
    _planted(leaves, "_source", ["_id", "digest"]).write.parquet(f"{path}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{path}/leaves")
    levels = _levels(leaves.select("tree", "size", "place", "digest"), children, f"{path}/rows")

    roots = levels[0].filter("size = 1")
    for level in levels[1:]:
        roots = roots.unionByName(level.filter("size = 1"))
    roots = roots.select("tree", F.col("digest").alias("subroot"))
    # Trees are numbered in the order of their groups.
    groups = _planted(roots.select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("subroot").alias("digest")), "all", ["of"])
    groups.write.parquet(f"{path}/groups")
    groups = rows.sparkSession.read.parquet(f"{path}/groups")
    above = _levels(groups.select("tree", "size", "place", "digest"), children, f"{path}/roots")
    top = above[-1].filter("size = 1").select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    tops = groups.join(_proofs(above, top, children), ["tree", "place"]).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    tops.write.parquet(f"{path}/tops")
    tops = rows.sparkSession.read.parquet(f"{path}/tops")

    found = leaves.join(_proofs(levels, tops, children), ["tree", "place"])
    return found.select(F.col("_id").alias(id_col), *[F.col(f"_keep_{c}").alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot", "root", "proof")

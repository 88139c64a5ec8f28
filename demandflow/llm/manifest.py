"""A hash tree over the documents of a dataset, with a proof for each document.

Documents are ranked inside their tree, one tree per language. Every node carries the
interval of leaf ranks that it covers. A node's ancestors are the nodes whose
intervals contain its own; they are joined level by level, within buckets as wide as
the level's nodes, so that no join has a hot key. A node's siblings are what its
parent's interval holds besides its own. Who has a document and its siblings can
recompute the root and so prove that the document is part of the dataset, unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.llm.tables import written

#: Nodes that are hashed into one parent.
FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values. Each is led by its length in bytes, and null is ``-``, so no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``low``, the rank from 0 inside ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted over the whole cluster; a tree that holds most of them spreads over many partitions.
    """
    by_range = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(by_range.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "ranked-leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    starts = parts.select(
        "tree", "part",
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("begin")).alias("shift"), F.sum("n").over(whole).alias("size"),
    )
    # One row for each partition and tree.
    return placed.join(written(starts, "tree-parts"), ["tree", "part"]).withColumn("low", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _bucket(width: int) -> Column:
    return F.floor(F.col("low") / F.lit(width)).cast("long").alias("bucket")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels above the leaves (tree, size, low, digest): nodes with their interval, digest and children."""
    levels: list[DataFrame] = []
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, width = leaves.select("tree", "size", "low", (F.col("low") + 1).alias("high"), "digest"), 1
    while width < most:
        child = F.struct("low", "high", "digest").alias("child")
        run = F.sort_array(F.collect_list("child"))
        # A tree that is down to one node is complete. At most FAN_OUT children share a bucket.
        nodes = (
            nodes.filter(F.col("size") > width).select("tree", "size", _bucket(width * FAN_OUT), child)
            .groupBy("tree", "size", "bucket").agg(run.alias("children"))
            .select(
                "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
                digest(F.array_join("children.digest", "")).alias("digest"), "children",
            )
        )
        nodes, width = written(nodes, "tree-level"), width * FAN_OUT
        levels.append(nodes)
    return levels


_NO_STEPS = "cast(array() as array<struct<before:string,after:string>>)"


def _with_steps(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Join each node to the parent that contains it, and add ``steps``: its siblings, then those of its ancestors."""
    low, high = F.col("n.low"), F.col("n.high")
    within = (F.col("n.tree") == F.col("p.tree")) & (F.col("n.bucket") == F.col("p.bucket")) & (F.col("p.low") <= low) & (high <= F.col("p.high"))
    before = F.filter("p.children", lambda c: c["high"] <= low)
    after = F.filter("p.children", lambda c: c["low"] >= high)
    step = F.struct(
        F.array_join(F.transform(before, lambda c: c["digest"]), "").alias("before"),
        F.array_join(F.transform(after, lambda c: c["digest"]), "").alias("after"),
    )
    steps = F.when(F.col("p.tree").isNull(), F.expr(_NO_STEPS)).otherwise(F.concat(F.array(step), "p.steps"))
    joined = nodes.select("*", _bucket(width)).alias("n").join(parents.select("*", _bucket(width)).alias("p"), within, "left")
    return joined.select(*[F.col(f"n.`{c}`") for c in nodes.columns], steps.alias("steps"))


def hash_trees(leaves: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, digest and any others) with their ``steps`` to the top of their tree, and each tree's top (tree, top)."""
    ranked = written(_ranked(leaves, *order), "leaf-ranks")
    levels = _levels(ranked)
    tops = ranked.filter("size = 1").select("tree", F.col("digest").alias("top"))
    for nodes in levels:
        tops = tops.unionByName(nodes.filter("low = 0 and high = size").select("tree", F.col("digest").alias("top")))
    nodes = ranked.withColumn("high", F.col("low") + 1)
    if not levels:
        return nodes.drop("low", "high", "size").withColumn("steps", F.expr(_NO_STEPS)), tops
    above = levels[-1].withColumn("steps", F.expr(_NO_STEPS))
    for depth in range(len(levels) - 1, 0, -1):
        above = _with_steps(levels[depth - 1], above, FAN_OUT ** (depth + 1))
    return _with_steps(nodes, above, FAN_OUT).drop("low", "high", "size"), tops


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its steps."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's own to those below the root."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def manifest(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, found_leaf, subroot (its language's), root (of all) and steps.

    ``steps`` holds, for each level up to the root, the digests before and after the
    node on the way. ``found_text`` is the text as it is met later, of which
    ``found_leaf`` is the leaf; by default the text itself.

    A null value differs from an empty one, and a null language is a tree of its own.
    Rows of a language follow doc_id, nulls first, then their digest, so repeated rows and ids
    always give the same root. Texts are hashed whole, of any length. Columns
    beyond the five hashed ones are ignored. An empty table gives no rows.
    """
    values = {c: F.col(c) for c in FIELDS}
    later = values | {"text": values["text"] if found_text is None else found_text}
    leaves = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        leaf_digest(list(values.values())).alias("digest"), leaf_digest(list(later.values())).alias("found_leaf"),
    )
    in_language, subroots = hash_trees(written(leaves, "leaves"), "doc_id", "digest")
    # The languages' tops are the leaves of one more tree.
    languages = written(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("top").alias("digest")), "subroots")
    to_root, roots = hash_trees(languages, "language")
    above = written(
        to_root.join(roots, "tree").select(
            F.col("language").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("steps").alias("more")
        ),
        "language-proofs",
    )
    return in_language.join(above, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "found_leaf", "subroot", "root", F.concat("steps", "more").alias("steps")
    )


def audit(docs: DataFrame, found_text: Column) -> DataFrame:
    """Check every document's text as found later against the manifest of the originals.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (from the
    leaf as found and the original siblings) and verified, which is false where the
    text has changed. Odd rows are treated as in ``manifest``.
    """
    proofs = manifest(docs, found_text).withColumn("folded_root", folded(F.col("found_leaf"), F.col("steps")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

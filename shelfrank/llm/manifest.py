"""A Merkle manifest of a dataset: prove any document against one root digest.

Every document is a leaf.  The leaves of a language form a tree in doc_id
order, and the roots of these trees form the tree of the dataset.  A node is
the digest of up to ``FANOUT`` consecutive nodes below it.

Trees are cut into superblocks of ``FANOUT ** LEVELS`` consecutive nodes.  Each
superblock is reduced in its own task to one node, and these nodes are cut and
reduced again until a tree has one node left.  On the way back a superblock
meets the nodes outside it that its proofs need: they are the same for all of
its leaves, so one row is exchanged for each superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.positions import numbered
from shelfrank.llm.scratch import Scratch

FANOUT = 8
#: Levels of a tree that one superblock holds.
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: A node's way to the root: the digests left and right of it on each level, in turns.
OUTER = "tree string, block bigint, path array<string>, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(**replaced: str) -> Column:
    """A document's digest over ``FIELDS``; ``replaced`` names other columns to take fields from.

    Each field stands as its length in bytes, a colon and its text, or as ``-``
    if it is null, so no two documents have the same input.
    """
    fields = [F.col(replaced.get(f, f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    ).cast("binary"), 256)


def reduced(nodes: list[str], size: int, most_levels: int) -> list[list[str]]:
    """The levels of a superblock from its ``nodes`` up to its single top.

    ``size`` is the number of nodes in the whole tree on the lowest level: a tree
    that ends within the superblock grows no further.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= most_levels:
        nodes = [digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        size = -(-size // FANOUT)
        levels.append(nodes)
    return levels


def neighbours(levels: list[list[str]], place: int) -> list[str]:
    """What stands left and right of a node, in turns, on each level below the top."""
    path = []
    for nodes in levels[:-1]:
        run = place // FANOUT * FANOUT
        path += ["".join(nodes[run:place]), "".join(nodes[place + 1:run + FANOUT])]
        place //= FANOUT
    return path


def folded(node: str, path: list[str]) -> str:
    """The root that a node leads to."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left + node + right)
    return node


def _top(rows: pd.DataFrame, most_levels: int) -> pd.DataFrame:
    rows = rows.sort_values("position")
    first = rows.iloc[0]
    top, = reduced(rows["digest"].tolist(), int(first["size"]), most_levels)[-1]
    return pd.DataFrame([(first["tree"], int(first["block"]), -(-int(first["size"]) // FANOUT ** most_levels), top)],
                        columns=["tree", "position", "size", "digest"])


def _outer(rows: pd.DataFrame, outer: pd.DataFrame, most_levels: int) -> pd.DataFrame:
    """The way to the root of each node in a superblock, for the superblock below it."""
    rows = rows.sort_values("position")
    levels = reduced(rows["digest"].tolist(), int(rows["size"].iloc[0]), most_levels)
    above = outer.iloc[0]
    found = [(tree, below, [*neighbours(levels, i), *above["path"]], above["subroot"] or own, above["root"])
             for i, (tree, below, own) in enumerate(zip(rows["below"], rows["block_below"], rows["digest"]))]
    return pd.DataFrame(found, columns=["tree", "block", "path", "subroot", "root"])


def _checked(rows: pd.DataFrame, outer: pd.DataFrame, most_levels: int) -> pd.DataFrame:
    """Proof and folded root of each leaf."""
    rows = rows.sort_values("position")
    levels = reduced(rows["digest"].tolist(), int(rows["size"].iloc[0]), most_levels)
    above = outer.iloc[0]
    path_above = list(above["path"])
    shared = "".join(path_above)
    roots, found = {}, []
    for i, received in enumerate(rows["received"]):
        path = neighbours(levels, i)
        top = folded(received, path)
        if top not in roots:
            roots[top] = folded(top, path_above)
        found.append((digest("".join(path) + shared), roots[top]))
    proofs, ends = zip(*found)
    return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"],
                         "subroot": above["subroot"], "root": above["root"],
                         "proof_sha256": proofs, "folded_root": ends})


class _Trees:
    """Trees of digests that are cut into superblocks."""

    def __init__(self, scratch: Scratch, most_levels: int):
        self.scratch, self.most_levels, self.width = scratch, most_levels, FANOUT ** most_levels

    def grouped(self, nodes: DataFrame):
        return nodes.withColumn("block", F.expr(f"position div {self.width}")).groupBy("tree", "block")

    def levels(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes (tree, position, size, digest)``, the tops of their superblocks, and so on up to the roots."""
        size = nodes.agg(F.max("size")).first()[0] or 0
        levels, most_levels = [nodes], self.most_levels
        while size > 1:
            tops = self.grouped(levels[-1].select("tree", "position", "size", "digest")).applyInPandas(
                lambda rows: _top(rows, most_levels), "tree string, position bigint, size bigint, digest string")
            levels.append(self.scratch.table(tops, "tops"))
            size = -(-size // self.width)
        return levels

    def meet(self, nodes: DataFrame, outer: DataFrame, run, schema: str) -> DataFrame:
        """Bring the nodes of each superblock together with the way from its top to the root."""
        most_levels = self.most_levels
        return (self.grouped(nodes).cogroup(outer.groupBy("tree", "block"))
                .applyInPandas(lambda rows, above: run(rows, above, most_levels), schema))

    def descend(self, levels: list[DataFrame], outer: DataFrame) -> DataFrame:
        """The way to the root of every superblock of the lowest level, given that of the roots."""
        for nodes in reversed(levels[1:-1]):
            own = nodes.select("*", F.col("tree").alias("below"), F.col("position").alias("block_below"))
            outer = self.scratch.table(self.meet(own, outer, _outer, OUTER), "outer")
        return outer


def manifest(docs: DataFrame, received: str = "text", most_levels: int = LEVELS) -> DataFrame:
    """Digests of every document, its proof, and whether it still leads to the root.

    docs has the columns ``FIELDS``; others are ignored, but for the one that
    ``received`` names: it holds the texts to check against the manifest, which
    is built from ``text``.  Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``.  ``subroot`` is the root of the document's language
    and ``proof_sha256`` the digest of all neighbours on the way to the root.

    Documents without a language form the first tree.  Those without a doc_id
    come first in theirs, and rows that repeat one stand in the order of their
    digests.  An empty table has no rows and no root.
    """
    scratch = Scratch(docs.sparkSession)
    # A mark before the name tells an empty one from none and keeps the order of bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = scratch.table(docs.select(
        F.col("doc_id").cast("bigint"), tree.alias("tree"), leaf_digest().alias("digest"),
        leaf_digest(text=received).alias("received")), "leaves")
    placed = numbered(leaves, [F.asc("doc_id"), F.asc("digest")], scratch, "tree")
    trees = _Trees(scratch, most_levels)
    languages = trees.levels(placed)
    tops = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("below"), "digest",
                                F.lit(0).cast("bigint").alias("block_below"))
    dataset = trees.levels(numbered(tops, [F.asc("below")], scratch))
    root = scratch.table(dataset[-1].select(
        "tree", F.lit(0).cast("bigint").alias("block"), F.array().cast("array<string>").alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")), "root")
    above = trees.descend(dataset, root).withColumn("subroot", F.lit(None).cast("string"))
    above = scratch.table(trees.meet(dataset[0], above, _outer, OUTER), "outer")
    checked = trees.meet(placed, trees.descend(languages, above), _checked,
                         "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, "
                         "folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

"""A Merkle manifest of a dataset, with a witness for every document.

Each part of the dataset (here: a language) is a tree of its own whose leaves
are appended in order.  ``RUN`` consecutive nodes make a node of the next level;
a last run can be shorter.  The roots of the parts, in order, are appended to
one more tree, whose root stands for the whole dataset.

A node's witness is what it takes to get from it to the root: its siblings on
every level.  Appending builds witnesses as it goes.  A new subtree takes the
earlier ones of its open run as the start of its witness; each sibling completed
later extends it.

Long trees are appended to in parallel.  Blocks of ``RUN ** LEVELS`` aligned
leaves are trees of their own, and their roots are appended to the tree above like any
other nodes, over as many tables as it takes.  Then the way goes down again:
each block's witness, the same for all its leaves, is joined to them, and only
digests of whole witnesses are kept.  A task holds one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

RUN = 8
#: Levels of a block that one task grows, 4096 leaves.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, position long, total long, node string"
#: What a block's nodes need to know: the rest of their witness, from the block's root on.
ABOVE = "tree string, block long, path array<struct<place: int, others: array<string>>>, subroot string, root string"
PATH = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))
ABOVE_TYPE = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", PATH), ("subroot", pa.string()), ("root", pa.string())])


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class Subtree:
    """A closed subtree: its place in its run, the others of that run so far, and the subtree above."""

    __slots__ = ("above", "node", "others", "place")

    def __init__(self, node: str):
        self.node, self.above = node, None

    def path(self) -> list[dict]:
        """The witness, from this subtree to the root."""
        steps, here = [], self
        while here.above:
            steps.append({"place": here.place, "others": here.others})
            here = here.above
        return steps


class Tree:
    """Nodes appended from left to right."""

    def __init__(self):
        self.open: list[list[Subtree]] = [[]]

    def append(self, subtree: Subtree, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        subtree.place, subtree.others = len(run), [x.node for x in run]
        for sibling in run:
            sibling.others.append(subtree.node)
        run.append(subtree)
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = Subtree(digest([x.node for x in run]))
        for x in run:
            x.above = above
        self.append(above, level + 1)

    def finish(self, levels: int) -> str:
        """Close the last runs up to a level with one node, and return that node."""
        for level in range(levels):
            if self.open[level]:
                self._close(level)
        return self.open[levels][0].node


def fold(node: str, path: list[dict]) -> str:
    """The root that a node and its witness lead to."""
    for step in path:
        others, place = step["others"], step["place"]
        node = digest([*others[:place], node, *others[place:]])
    return node


def _grown(nodes: list[str], total: int, most: int) -> tuple[list[Subtree], str]:
    """Append one block's nodes; the root is on the highest level that a block of the tree reaches."""
    tree, leaves = Tree(), [Subtree(x) for x in nodes]
    for x in leaves:
        tree.append(x)
    levels = 0
    while levels < most and RUN**levels < total:
        levels += 1
    return leaves, tree.finish(levels)


def _root(table: pa.Table, levels: int) -> pa.Table:
    """One block's root as a node of the table above."""
    table = table.sort_by("position")
    tree, position, total = (table[c][0].as_py() for c in ("tree", "position", "total"))
    _, root = _grown(table["node"].to_pylist(), total, levels)
    block = RUN**levels
    return pa.table({"tree": [tree], "position": [position // block], "total": [-(-total // block)], "node": [root]})


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("position") / RUN**levels)).groupBy("tree", "block")


def grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of all trees, then the roots of their blocks, and so on until each tree has one node left.

    ``nodes`` has ``tree, position`` (from 0), ``total`` (nodes of that tree) and ``node``.
    """
    tables = [nodes]
    while not tables[-1].where("total > 1").isEmpty():
        blocks = _blocks(tables[-1].select("tree", "position", "total", "node"), levels)
        tables.append(blocks.applyInArrow(lambda block: _root(block, levels), NODES).checkpoint())
    return tables


def _witnesses(block: pa.Table, above: dict, levels: int) -> Iterator[tuple[str, list[dict]]]:
    """Each node of a block, in order, with its whole witness."""
    leaves, _ = _grown(block["node"].to_pylist(), block["total"][0].as_py(), levels)
    for leaf in leaves:
        yield leaf.node, leaf.path() + above["path"]


def _lower(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """What the blocks under one block's nodes need to know."""
    block, up = block.sort_by("position"), above.to_pylist()[0]
    paths = [path for _, path in _witnesses(block, up, levels)]
    told = [{**up, "block": at, "path": path} for at, path in zip(block["position"].to_pylist(), paths, strict=True)]
    return pa.Table.from_pylist(told, ABOVE_TYPE)


def _lower_parts(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """What the tree under each part's root needs to know."""
    block, up = block.sort_by("position"), above.to_pylist()[0]
    told = [
        {"tree": name, "block": 0, "path": path, "subroot": node, "root": up["root"]}
        for name, (node, path) in zip(block["name"].to_pylist(), _witnesses(block, up, levels), strict=True)
    ]
    return pa.Table.from_pylist(told, ABOVE_TYPE)


def _prove(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The proof of each leaf of one block, and the root that its present content leads to."""
    block, up = block.sort_by("position"), above.to_pylist()[0]
    proofs, folded = [], []
    for now, (_, path) in zip(block["now"].to_pylist(), _witnesses(block, up, levels), strict=True):
        proofs.append(digest([x for step in path for x in step["others"]]))
        folded.append(fold(now, path))
    subroots, roots = ([up[x]] * len(proofs) for x in ("subroot", "root"))
    return pa.table([block["doc_id"], block["node"], subroots, roots, proofs, folded], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _down(tables: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Carry witnesses from the roots of all trees (``above``) down to the blocks of the first table."""
    for nodes in reversed(tables[1:-1]):
        both = _blocks(nodes, levels).cogroup(above.groupBy("tree", "block"))
        above = both.applyInArrow(lambda block, up: _lower(block, up, levels), ABOVE).checkpoint()
    return above


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in an order (``position``), and add how many it has (``total``).

    Ranges of rows are sorted and counted apart, so no tree is a single task's work.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = ranged.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()
    counts = placed.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))  # small: a row for each range and tree
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    counts = counts.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("total"))
    numbered = placed.join(counts, ["tree", "_range"]).withColumn("position", F.col("_at") + F.col("_shift"))
    return numbered.drop("_range", "_at", "_shift").checkpoint()


def row_digest(*columns: str) -> Column:
    """The digest of a row: each value with the number of its UTF-8 bytes before it, or ``-`` if missing."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def prove(docs: DataFrame, received: str = "text", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``received`` against it.

    Returns for each row ``doc_id``, its ``leaf``, the ``subroot`` of its language,
    the ``root``, ``proof_sha256`` (a digest of its witness; that of nothing for a
    lone document), ``folded_root`` (what the received text leads to by that
    witness) and ``verified``, whether that is the root.  Documents stand in order
    of their ids, languages in order of their names.  Missing ids and languages
    come first; rows with the same id stand in order of their digests.
    """
    shared_dir(docs.sparkSession)
    language = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(language.alias("tree"), "doc_id", row_digest(*FIELDS).alias("node"), row_digest(*FIELDS[:-1], received).alias("now"))
    tables = grow(in_order(leaves, "doc_id", "node", "now"), levels)
    parts = in_order(tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    upper = grow(parts, levels)
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    top = top.select(*(F.col(f.name).cast(f.dataType) for f in docs.sparkSession.createDataFrame([], ABOVE).schema))
    both = _blocks(parts, levels).cogroup(_down(upper, top, levels).groupBy("tree", "block"))
    above = both.applyInArrow(lambda block, up: _lower_parts(block, up, levels), ABOVE).checkpoint()
    kinds = leaves.select("doc_id", *(F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))).schema
    both = _blocks(tables[0], levels).cogroup(_down(tables, above, levels).groupBy("tree", "block"))
    proven = both.applyInArrow(lambda block, up: _prove(block, up, levels), kinds)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))

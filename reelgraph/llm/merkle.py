"""A manifest of a corpus that proves which documents belong to it, unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.common import staged

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(columns: Sequence[str] = COLUMNS) -> Column:
    """Digest of a row: each value in turn as its length in bytes, a colon and the value, or ``-`` for null."""
    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(framed, columns))


@dataclass
class Tree:
    """Hash trees, one for each value of ``tree``: the nodes of every ``stride``-th level, lowest first, and the roots.

    Nodes have ``tree``, ``place`` (from 0) and ``node``; roots have ``tree``
    and ``node``.  ``heights`` has the levels above the leaves of each tree.
    """

    fanout: int
    stride: int
    levels: list[DataFrame] = field(default_factory=list)
    heights: DataFrame | None = None
    roots: DataFrame | None = None


@dataclass
class Manifest:
    """The trees of all sources, and the tree over their roots."""

    sources: Tree
    top: Tree


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` written in the order of ``tree`` and ``order``, each with its ``place`` in its tree.

    Sorted ranges are counted one by one, so that no task sorts a whole tree.
    """
    ranged = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_part", F.spark_partition_id()).withColumn("_line", F.monotonically_increasing_id()), name)
    # One row per tree and range: a tree has no more of them than there are ranges.
    pieces = ranged.groupBy("_part", "tree").agg(F.count(F.lit(1)).alias("_n"), F.min("_line").alias("_first"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ranged.join(pieces, ["_part", "tree"]).withColumn("place", F.col("_line") - F.col("_first") + F.col("_before")).drop(
        "_part", "_line", "_n", "_first", "_before")


def height(leaves: Column, fanout: int) -> Column:
    """Levels above so many leaves until one node remains: the number of powers of ``fanout`` below it."""
    powers = (fanout ** k for k in range(64) if fanout ** k < 1 << 63)
    return sum((leaves > F.lit(power)).cast("int") for power in powers)


def levels_between(nodes: list[str], fanout: int, levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them, each made of the one below."""
    found = [nodes]
    for _ in range(levels):
        nodes = [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
        found.append(nodes)
    return found


def subtrees(level: DataFrame, tree: Tree, depth: int) -> DataFrame:
    """The nodes of one stored level, those below each node of the next stored level together, with the levels between them.

    A subtree has ``fanout ** stride`` nodes at most.
    """
    rest = [c for c in level.columns if c not in ("tree", "place")]
    above = F.floor(F.col("place") / tree.fanout ** tree.stride).alias("above")
    grouped = level.groupBy("tree", above).agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("nodes"))
    levels = F.greatest(F.lit(0), F.least(F.lit(tree.stride), F.col("height") - depth))
    return grouped.join(tree.heights, "tree").withColumn("levels", levels).drop("height")


def grow(leaves: DataFrame, fanout: int, stride: int, name: str) -> Tree:
    """Trees over numbered leaves (``tree``, ``place``, ``node``).

    Only every ``stride``-th level is written; those between exist for as long
    as a task works on a subtree.
    """
    tree = Tree(fanout, stride, [leaves])
    tree.heights = staged(leaves.groupBy("tree").agg(height(F.count(F.lit(1)), fanout).alias("height")), f"{name}-heights")
    highest = tree.heights.agg(F.max("height")).first()[0] or 0

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [levels_between([n["node"] for n in nodes], fanout, levels)[-1][0]
                    for nodes, levels in zip(batch.column("nodes").to_pylist(), batch.column("levels").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("above"), pa.array(tops, pa.string())], ["tree", "place", "node"])

    for depth in range(0, highest, stride):
        below = tree.levels[-1].select("tree", "place", "node")
        tree.levels.append(staged(subtrees(below, tree, depth).mapInArrow(climb, "tree string, place long, node string"), f"{name}-nodes"))
    tree.roots = tree.levels[-1].select("tree", "node")
    return tree


def build(documents: DataFrame, columns: Sequence[str] = COLUMNS, fanout: int = 16, stride: int = 2) -> Manifest:
    """The manifest of ``documents``.

    Each row is a leaf (:func:`leaf` over ``columns``).  The leaves of a source
    ascend by ``doc_id``; every ``fanout`` neighbours become one node until one
    remains, the source's root.  The roots, ordered by source, make up the top
    tree in the same way.

    Nulls in any column are allowed and differ from empty values; a null
    source is a source of its own, first in order.  Rows with one id are
    ordered by their digests, and equal rows have a leaf each.  An empty table
    has no root.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = documents.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf(columns).alias("node"))
    sources = grow(numbered(rows, ["doc_id", "node"], "leaves"), fanout, stride, "sources")
    roots = sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    return Manifest(sources, grow(numbered(roots, ["source"], "source-roots"), fanout, stride, "top"))


def prove_down(tree: Tree, leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """``leaves`` (the lowest level, perhaps with more columns) with their ``steps`` to the top, the lowest first.

    ``roots`` has the steps from each tree's root on, which every leaf of the
    tree ends with.  From the highest stored level down, each subtree's missing
    nodes are made again from the stored ones below them, give their siblings
    and are dropped.
    """
    ends = roots.withColumn("place", F.lit(0).cast("long"))
    for depth in reversed(range(len(tree.levels) - 1)):
        level = leaves if depth == 0 else tree.levels[depth]
        rest = [c for c in level.columns if c not in ("tree", "place")]
        schema = ", ".join(["tree string", "place long", *(f"`{c}` {level.schema[c].dataType.simpleString()}" for c in rest), f"steps {STEPS}"])
        groups = subtrees(level, tree, depth * tree.stride).join(ends.withColumnRenamed("place", "above"), ["tree", "above"])
        ends = groups.mapInArrow(siblings(tree.fanout), schema)
    return ends if len(tree.levels) > 1 else leaves.join(roots, "tree")


def siblings(fanout: int):
    """A task that gives each node of its subtrees the steps from there to the top."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in range(batch.num_rows):
                row = batch.slice(group, 1)
                nodes, above = row.column("nodes").flatten(), row.column("steps")[0].as_py()
                between = levels_between(nodes.field("node").to_pylist(), fanout, row.column("levels")[0].as_py())
                steps = [[{"before": "".join(level[i - i % fanout:i]), "after": "".join(level[i + 1:i - i % fanout + fanout])}
                          for i in range(len(level))] for level in between[:-1]]
                paths = [[step[i // fanout ** k] for k, step in enumerate(steps)] + above for i in range(len(nodes))]
                kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
                names = [nodes.type.field(i).name for i in range(nodes.type.num_fields)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.column("tree")[0].as_py()] * len(nodes), pa.string()), *(nodes.field(n) for n in names), pa.array(paths, kind)],
                    ["tree", *names, "steps"])

    return extract


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Every document's proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``steps``.

    A step has the siblings ``before`` and ``after`` the node at its level; the
    first is the leaf's.  ``leaves`` may hold the manifest's leaves with more
    columns, which are then kept.
    """
    leaves = manifest.sources.levels[0] if leaves is None else leaves
    none = F.array().cast(STEPS)
    root = manifest.top.roots.select("tree", F.col("node").alias("root"), none.alias("steps"))
    tops = manifest.top.levels[0].select("tree", "place", F.col("source"), "node")
    upper = prove_down(manifest.top, tops, root.drop("root")).join(root.drop("steps"), "tree").select(
        F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", "steps")
    # One row per source: the siblings above its root.
    upper = staged(upper, "source-proofs")
    extra = [c for c in leaves.columns if c not in ("tree", "place", "doc_id", "node")]
    return prove_down(manifest.sources, leaves, upper.select("tree", "steps")).join(upper.drop("steps"), "tree").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "steps", *extra)


def fold(node: Column | str, steps: Column | str) -> Column:
    """The root that a leaf's digest and the siblings of its proof give."""
    return F.aggregate(steps, F.col(node) if isinstance(node, str) else node, lambda below, step: digest(step["before"], below, step["after"]))


def verify(manifest: Manifest, received: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Every proof of the manifest, with what the ``received`` documents give for it.

    Adds ``folded_root``, made from the received document's digest and the
    stored siblings, and ``verified``, whether it is the manifest's root.

    Documents are matched by id.  If several were received with one id, an
    unchanged one counts, or else the one with the smallest digest.  A document
    that is missing has a null ``folded_root`` and isn't verified; documents
    that the manifest lacks are ignored.
    """
    got = staged(received.select(F.col("doc_id").cast("long").alias("doc_id"), leaf(columns).alias("node")).groupBy("doc_id", "node").agg(
        F.lit(True).alias("same")), "received")
    first = got.groupBy(F.col("doc_id").alias("_id")).agg(F.min("node").alias("other"))
    leaves = manifest.sources.levels[0]
    same = got.select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"), "same")
    leaves = leaves.join(same, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("node") == F.col("_node")), "left").drop("_id", "_node")
    leaves = leaves.join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        *manifest.sources.levels[0].columns, F.when(F.col("same"), F.col("node")).otherwise(F.col("other")).alias("received"))
    return prove(manifest, leaves).withColumn("folded_root", fold("received", "steps")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("received")


def proof_digest(steps: str) -> Column:
    """Digest of all siblings of a proof, from the leaf's to the root's, each level left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))

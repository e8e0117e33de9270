"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

Every row is a leaf, the SHA-256 of its columns.  The leaves of a group stand in
the order of their ids; pairs of digests are hashed together, level by level,
until one is left, the group's subroot.  The subroots form a tree of the same
kind, whose top is the root.  A changed, lost or added row changes the root, and
a row's proof (the digests beside its path) shows that it belongs to the dataset
without any other row.

A tree is cut into aligned blocks of ``BLOCK`` nodes.  A block keeps each level
as one string of digests of fixed width, so that the digests of a run, and those
beside a path, are substrings of it.  The tops of the blocks are the nodes of the
next, far smaller tree.  No task holds more than a block, however large a group.

Null columns, null ids (first) and null groups (first) are values like any
other; an empty table gives no rows; rows with one id stand by their digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.operators.materialize import stored
from masquerade.operators.numbering import number_rows

#: Nodes that are hashed together.
RUN = 2
#: Levels that a block climbs, and the nodes of its lowest level.
STEPS = 10
BLOCK = RUN**STEPS
#: Characters of a digest.
WIDTH = 64


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as ``<bytes>:<value>``, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    fields = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to; another one than the dataset's if either is wrong."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    return F.substring(level, first * WIDTH + 1, count * F.lit(WIDTH))


def _parents(level: Column) -> Column:
    """The level above: the digest of each run of ``level``, the last of which may be short."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (RUN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_digests(level, i * RUN, RUN), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, position, node, item), with all levels and the top of each."""
    sizes = nodes.groupBy("tree").agg((F.count(F.lit(1)) > BLOCK).alias("goes_on"))
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "node", "item"))).alias("members"))
    lowest = F.array_join(F.col("members.node"), "").cast("binary")

    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        more = F.col("goes_on") | (F.octet_length(last) > WIDTH)
        return F.when(more, F.concat(levels, F.array(_parents(last)))).otherwise(levels)

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.array(lowest), climb)
    return blocks.join(sizes, "tree").select("tree", "block", "goes_on", F.col("members.item").alias("items"),
                                             levels.alias("levels"))


def _top(levels: Column) -> Column:
    return F.element_at(levels, -1).cast("string")


def _beside(levels: Column, index: Column) -> Column:
    """The digests left and right of a node's path in its block, a step for each level below the top."""

    def step(level: Column, height: Column) -> Column:
        own = F.floor(index / F.pow(F.lit(RUN), height)).cast("int")
        first = own - own % RUN
        return F.struct(_digests(level, first, own - first).cast("string").alias("left"),
                        _digests(level, own + 1, first + RUN - 1 - own).cast("string").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _proven(nodes: DataFrame) -> DataFrame:
    """tree, node, item, top and proof of each of ``nodes``, up to the top of its tree."""
    layers = [stored(_blocks(nodes), "blocks")]
    while not layers[-1].where("goes_on").isEmpty():
        tops = layers[-1].select("tree", F.col("block").alias("position"), _top(F.col("levels")).alias("node"),
                                 F.col("block").alias("item"))
        layers.append(stored(_blocks(tops), "blocks"))
    above = None
    for blocks in reversed(layers):
        if above is None:
            blocks = blocks.select("*", _top(F.col("levels")).alias("top"), F.slice(_beside(F.col("levels"), F.lit(0)), 1, 0).alias("rest"))
        else:
            blocks = blocks.join(above.select("tree", F.col("item").alias("block"), "top", F.col("proof").alias("rest")), ["tree", "block"])
        levels = F.col("levels")
        members = F.transform("items", lambda item, i: F.struct(
            _digests(levels[0], i, 1).cast("string").alias("node"), item.alias("item"),
            F.concat(_beside(levels, i), F.col("rest")).alias("proof")))
        above = blocks.select("tree", "top", F.inline(members))
    return above


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their position in their tree, from 0; cut into even ranges of ``order`` for that."""
    ranges = nodes.repartitionByRange(*(F.col(c).asc_nulls_first() for c in order))
    parts = stored(ranges.withColumn("part", F.spark_partition_id()), "ranges")
    numbered = number_rows(parts, ["tree"], order, "position", "long", split=F.col("part"))
    return numbered.withColumn("position", F.col("position") - 1)


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, received: Column | None = None) -> DataFrame:
    """``key``, leaf, subroot, root and proof of each row; the trees are those of each ``group``.

    ``leaf`` is the row's digest.  ``received`` may give the digest of a copy of
    the row, which is returned beside it, to be folded along the same proof.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))  # null first
    other = F.lit(None).cast("string") if received is None else received
    leaves = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"), other.alias("received")), "leaves")
    placed = _placed(leaves, ["key", "node"])
    low = _proven(placed.select("tree", "position", "node", F.struct("key", "received").alias("item")))

    subroots = low.groupBy("tree").agg(F.first("top").alias("node"))
    trees = _placed(stored(subroots.withColumnRenamed("tree", "name").withColumn("tree", F.lit("")), "subroots"), ["name"])
    high = _proven(trees.select("tree", "position", "node", F.col("name").alias("item")))
    high = high.select(F.col("item").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return low.join(high, "tree").select(
        F.col("item.key").alias(key), F.col("node").alias("leaf"), F.col("item.received").alias("received"),
        F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))

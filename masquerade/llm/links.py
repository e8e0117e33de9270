"""Candidate links between rows that share a key, without making pairs of all of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.operators.clusters import connected_components
from masquerade.operators.materialize import stored

#: Vertices of one key that a task compares, in each of two blocks.
BLOCK = 1024


def leader_links(placed: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of vertices from ``placed`` (vertex, key).

    Each key links its vertices to the one that comes first in an order drawn for
    that key, so a key with n vertices gives n - 1 pairs.
    """
    drawn = F.struct(F.xxhash64("vertex", "key").alias("draw"), F.col("vertex").alias("leader"))
    first = placed.groupBy("key").agg(F.min(drawn)["leader"].alias("leader"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"), "leaders")  # so that a very common key can be split in the join
    return placed.join(first, "key").where("vertex <> leader").select(
        F.least("vertex", "leader").alias("a"), F.greatest("vertex", "leader").alias("b")).distinct()


def connected_by_keys(placed: DataFrame, links: DataFrame, content: DataFrame,
                      near: Callable[[list], Callable[[int], np.ndarray]]) -> DataFrame:
    """(record_id, label) of the parts that are connected by near pairs that share a key.

    ``links`` (a, b) has near pairs found already, such as those with a leader.
    They settle most keys.  Where a key of ``placed`` (vertex, key) still holds
    several parts, all its pairs across parts are compared, in blocks, so no pair
    depends on what a leader is like.  ``near`` takes values of ``content``
    (vertex, content) and returns a function that tells which of them are near
    the i-th.  Vertices without a near pair are left out.
    """
    def edges(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("record_id"), F.col("a").alias("key")).distinct()

    parts = connected_components(edges(links))
    held = stored(placed.join(parts.toDF("vertex", "part"), "vertex", "left").withColumn(
        "part", F.coalesce("part", "vertex")), "held")
    mixed = held.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                    F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    mixed = stored(mixed.where("low <> high").select("key", "blocks"), "mixed")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    rows = held.join(mixed, "key").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.join(content.toDF("vertex", "content"), "vertex").select(
        "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "part", "content")

    def compare(table: pa.Table) -> pa.Table:
        names, part = np.unique(table.column("part").to_numpy(), return_inverse=True)
        found = []
        if len(names) > 1:
            near_to = near(table.column("content").to_pylist())
            # Of two vertices in different parts, one at least is outside the largest.
            for i in np.flatnonzero(part != np.bincount(part).argmax()):
                if (part == part[i]).all():
                    break
                for other in np.unique(part[near_to(i) & (part != part[i])]):
                    found.append((names[part[i]], names[other]))
                    part[part == other] = part[i]
        return pa.table({c: pa.array([f[k] for f in found], pa.int64()) for k, c in enumerate("ab")})

    joined = rows.groupBy("key", "one", "two").applyInArrow(compare, "a bigint, b bigint")
    whole = connected_components(edges(joined))
    alone = whole.join(parts, "record_id", "left_anti").select("record_id", "label")
    return parts.join(whole.toDF("label", "whole"), "label", "left").select(
        "record_id", F.coalesce("whole", "label").alias("label")).unionByName(alone)

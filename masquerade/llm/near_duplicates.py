"""Join documents whose word n-grams overlap, by a MinHash LSH forest.

Texts are compared by their sets of five-word shingles.  Texts with one set are
one vertex, so copies cost nothing further.

1. Each tree of the forest sorts the vertices by a sequence of minimal hashes, a
   prefix trie.  At the full depth, every shared prefix links its vertices to the
   one that comes first in an order drawn for that tree, if their signatures agree.
2. Prefixes are then shortened to the depth at which the trees together find a
   pair at the threshold with the recall asked for.  Where vertices that share
   one are not yet in one group, the signatures of all pairs across groups are
   compared, so no pair depends on what a leader is like.
3. Inside a group all pairs are verified on the full shingle sets, in blocks, so
   the links of each text are counted exactly and a large group spreads over
   many tasks.  Classes are the connected parts of the verified links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.links import connected_by_keys, leader_links
from masquerade.llm.textarrays import (
    code_points, folded_letters, mix, runs, slices, unique_per_text, window_hashes, word_hashes,
)
from masquerade.operators.clusters import connected_components
from masquerade.operators.materialize import stored

WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 20, 6
RECALL = 0.999
#: Vertices whose pairs one task verifies, in each of two blocks.
BLOCK = 512


def prefix_depths(threshold: float, recall: float) -> list[int]:
    """The full depth, and the longest prefix at which all trees together reach ``recall``."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold ** depth) ** TREES >= recall:
            return [DEPTH, depth]
    return [DEPTH, 1]


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``words`` words, and each text's offset among them.

    A text with fewer words has one shingle of all of them.
    """
    points, starts = code_points(texts)
    points = folded_letters()[points]
    begins, ends, offsets = runs(points > 0, starts)
    hashes = word_hashes(points, begins, ends)
    found, first = window_hashes(hashes, offsets, words)
    owner = np.searchsorted(offsets, first, "right") - 1
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([mix(np.array([int(np.bitwise_xor.reduce(mix(hashes[offsets[i]:offsets[i + 1]] + np.arange(
        1, counts[i] + 1, dtype=np.uint64))))], dtype=np.uint64))[0] for i in short], dtype=np.uint64)
    owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    values, _, own = unique_per_text(np.concatenate([found, whole])[order], np.searchsorted(owner[order], np.arange(len(starts))))
    return values, own


def _vertices(docs: DataFrame, words: int, depths: list[int]) -> DataFrame:
    """doc_id, vertex (null without words), keys, signature and set of each row."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, own = shingles(part.column("text"), words)
                some = np.flatnonzero(np.diff(own))
                least = np.zeros((part.num_rows, len(factors)), dtype=np.uint64)
                same = np.zeros(part.num_rows, dtype=np.uint64)
                if len(some):
                    for i, factor in enumerate(factors):
                        least[some, i] = np.minimum.reduceat(values * factor, own[some])
                    same[some] = mix(np.add.reduceat(mix(values), own[some]))
                keys = []
                for depth in depths:
                    for tree in range(TREES):
                        key = np.full(part.num_rows, tree * 100 + depth, dtype=np.uint64)
                        for i in range(tree * DEPTH, tree * DEPTH + depth):
                            key = mix(key ^ least[:, i])
                        keys.append(key.view(np.int64))
                width = len(keys)
                signature = (mix(least.ravel()) >> np.uint64(48)).astype(np.uint16).reshape(least.shape)
                sets = (values >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(same.view(np.int64), mask=np.diff(own) == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * width, pa.int32()),
                                             pa.array(np.stack(keys, axis=1).ravel())),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                    pa.array([sets[a:b].tobytes() for a, b in zip(own[:-1], own[1:])], pa.binary()),
                ], names=["doc_id", "vertex", "keys", "signature", "set"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, vertex bigint, keys array<bigint>, signature binary, set binary")


def _near_signatures(signatures: list[bytes], least: float) -> Callable[[int], np.ndarray]:
    """A function that tells which signatures agree with the i-th in a share of ``least`` or more."""
    matrix = np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, TREES * DEPTH)
    return lambda i: np.count_nonzero(matrix == matrix[i], axis=1) >= least * TREES * DEPTH


def _candidates(vertices: DataFrame, threshold: float) -> DataFrame:
    """record_id and label: groups connected by vertices that share a prefix and have signatures alike."""
    full, short = (vertices.select("vertex", F.explode(F.slice("keys", start, TREES)).alias("key")) for start in (1, TREES + 1))
    signs = vertices.select("vertex", "signature")
    both = leader_links(full).join(signs.toDF("a", "left"), "a").join(signs.toDF("b", "right"), "b")
    # Three standard deviations below the threshold.
    least = threshold - 3 * math.sqrt(threshold * (1 - threshold) / (TREES * DEPTH))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, TREES * DEPTH)
                           for c in ("left", "right"))
            near = pa.array((left == right).mean(axis=1) >= least)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in ("a", "b")], names=["a", "b"])

    kept = both.select("a", "b", "left", "right").mapInArrow(alike, "a bigint, b bigint")
    return connected_by_keys(short, kept, signs, lambda found: _near_signatures(found, least))


def _verified(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """vertex, hub and links: exact links inside each group, and a vertex that each connected part shares."""
    sizes = stored(groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "groups")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    rows = groups.join(sizes, "label").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.join(sets, "vertex").select(
        "vertex", "label", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set")

    def count(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        vertex, block = (table.column(c).to_numpy() for c in ("vertex", "own"))
        found = [np.frombuffer(x, dtype=np.uint32) for x in table.column("set").to_pylist()]
        size = np.array([len(x) for x in found])
        names, at = np.unique(np.concatenate(found), return_inverse=True)
        begins = np.append(0, np.cumsum(size))
        linked = np.zeros((len(vertex), len(vertex)), dtype=bool)
        for i in range(len(vertex)):
            held = np.zeros(len(names), dtype=np.int32)
            held[at[begins[i]:begins[i + 1]]] = 1
            common = np.add.reduceat(held[at], begins[:-1])
            linked[i] = common >= threshold * (size + size[i] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if low != high:  # pairs inside a block belong to the task of that block alone
            linked &= block[:, None] != block[None, :]
        hub = np.arange(len(vertex))
        while True:
            reached = np.minimum(hub, np.where(linked, hub[None, :], len(vertex)).min(axis=1))
            if (reached == hub).all():
                break
            hub = reached
        return pa.table({"vertex": vertex, "hub": vertex[hub], "links": linked.sum(axis=1).astype(np.int64)})

    return rows.groupBy("label", "low", "high").applyInArrow(count, "vertex bigint, hub bigint, links bigint")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of each row of ``docs``.

    ``class_id`` is the smallest doc_id of the row's class: the texts connected
    by links, and all copies of them.  A link joins two different shingle sets
    with a Jaccard similarity of ``threshold`` or more; ``n_links`` counts those
    of the row's text.  Case and signs between words don't matter.  A row whose
    text is null or has no word is a class of its own, without links, and its
    class is its own id.  Other columns are ignored.
    """
    sketched = stored(_vertices(docs, words, prefix_depths(threshold, recall)), "sketches")
    known = sketched.where(F.col("vertex").isNotNull())
    one = stored(known.groupBy("vertex").agg(
        F.min("doc_id").alias("first"), F.first("keys").alias("keys"), F.first("signature").alias("signature")), "vertices")
    groups = stored(_candidates(one, threshold), "candidates").withColumnRenamed("record_id", "vertex")
    sets = known.join(groups.select("vertex"), "vertex", "left_semi").groupBy("vertex").agg(F.first("set").alias("set"))
    checked = stored(_verified(groups, sets, threshold), "checked")
    parts = connected_components(checked.select(F.col("vertex").alias("record_id"), F.col("hub").alias("key")))
    links = checked.groupBy("vertex").agg(F.sum("links").alias("n_links"))
    named = one.select("vertex", "first").join(parts.toDF("vertex", "part"), "vertex", "left").join(links, "vertex", "left")
    named = named.withColumn("part", F.coalesce("part", "vertex"))
    firsts = stored(named.groupBy("part").agg(F.min("first").alias("class_id")), "firsts")
    classes = stored(named.join(firsts, "part").select("vertex", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return sketched.select("doc_id", "vertex").join(classes, "vertex", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))

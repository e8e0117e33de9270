"""The prefix trie of conversations, with what each shared beginning saves.

A node stands for a sequence of first turns; the conversations that begin with
it are its members.  Tokens of a shared turn need to be computed once instead of
once a member, so a subtree's savings tell which beginnings are worth caching.

What a subtree holds comes from an Euler tour.  Each node has an arc that enters
it and one that leaves it, and each arc knows the next.  ``_ranked`` turns this
linked list into positions by joins.  Along them, running totals of
leaves and savings are taken; their rise between a node's two arcs is what its
subtree holds.  No step walks the trie or gathers a node's members, so neither a
very long conversation nor an opening that most conversations share is a problem.

A null role or text is an empty one.  Turns without a number come first; turns
with one number stand by role and text.  Turns without a conversation are left
out.  No conversations, no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.functions.keyed import encode_fields
from masquerade.llm.mixing import word_count
from masquerade.llm.totals import running_totals
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import id_range, number_rows

#: Rows of a group that a task sorts, about: turns of a conversation, arcs of the tour.
PART_ROWS = 4096
#: Parts that a node's children are dealt into, by a hash.
CHILD_PARTS = 1 << 12
#: Ids that are written into one string before a node's digest is taken.
CHUNK_IDS = 1 << 10
#: Links of a list that are left to a single task.
LAST_LINKS = 1 << 13
_LANES = ("a", "b", "c", "d")
_LOW = 0xFFFFFFFF


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn_no (from 1), role and text of each turn, in order."""
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return number_rows(known, ["conv_id"], ["turn", "role", "text"], "turn_no", "bigint",
                       split=id_range("turn", PART_ROWS)).select("conv_id", "turn_no", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, key and parent's key of every beginning of every conversation, the empty one too.

    A key is four sums over the beginning's turns, each of 32 bits of the hashes
    of a turn and its place: 128 bits that need no conversation in one piece.
    """
    said = F.unhex(F.sha2(encode_fields(F.col("role"), F.col("text")), 256))
    hashes = [F.xxhash64(F.lit(seed), F.col("turn_no"), F.col("said")) for seed in ("one", "two")]
    bits = [half for h in hashes for half in (h.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(h, 32))]
    rows = stored(turns.select("conv_id", "turn_no", said.alias("said"), word_count(F.col("text")).alias("words")).select(
        "conv_id", F.col("turn_no").alias("depth"), "words", *(b.alias(f"own_{n}") for b, n in zip(bits, _LANES))), "turns")
    summed = running_totals(rows, ["conv_id"], F.floor(F.col("depth") / PART_ROWS), ["depth"],
                            {n: F.col(f"own_{n}") for n in _LANES})
    key = F.concat_ws(".", *_LANES)
    parent = F.concat_ws(".", *(F.col(n) - F.col(f"own_{n}") for n in _LANES))
    root = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    empty = F.lit(".".join("0" * len(_LANES)))
    return summed.select("conv_id", "depth", "words", key.alias("key"), parent.alias("parent")).union(
        root.select("conv_id", F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), empty, F.lit(None).cast("string")))


def _digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """key and SHA-256 of the joined strings of each key; the rows of a key follow one another."""
    key, digest = None, None
    for rows in parts:
        done = []
        for k, ids in zip(rows["key"], rows["ids"]):
            if k != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends"])
    if digest is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """key and a digest of the ids of the conversations that end at each node, in order.

    The ids are sorted and written in chunks by many tasks; only the hashing of a
    node's chunks, which has to follow their order, is left to one.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key"))["key"].alias("key"))
    chunks = last.groupBy("key", id_range("conv_id", CHUNK_IDS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids").mapInPandas(
        _digests, "key string, ends string")


def _arc(conv: Column | str, depth: Column | str, side: str) -> Column:
    """The name of an arc that enters or leaves the node of these values."""
    return F.concat_ws(".", F.lit(side), conv, depth)


def _tour(nodes: DataFrame) -> DataFrame:
    """id and after: each arc and the next; a node's children are visited in the order of a hash."""
    visit = F.struct(F.xxhash64("conv").alias("place"), F.col("conv").alias("conv"))
    children = nodes.where("depth > 0").select("parent", "depth", "conv", "parent_conv", visit.alias("visit"))
    children = children.withColumn("part", F.floor(F.col("visit.place") / ((1 << 64) // CHILD_PARTS)))
    firsts = children.groupBy("parent", "part").agg(F.min("visit").alias("first"))
    by_part = Window.partitionBy("parent").orderBy("part")
    following = stored(firsts.select("parent", "part", F.lead("first").over(by_part).alias("following")), "parts")
    within = Window.partitionBy("parent", "part").orderBy("visit")
    sibling = F.coalesce(F.lead("visit").over(within), "following")["conv"]
    leaving = children.join(following, ["parent", "part"]).withColumn("sibling", sibling).select(
        _arc("conv", "depth", "leave").alias("id"),
        F.when(F.col("sibling").isNull(), _arc("parent_conv", F.col("depth") - 1, "leave")).otherwise(
            _arc("sibling", "depth", "enter")).alias("after"))
    first_child = firsts.groupBy(F.col("parent").alias("key")).agg(F.min("first")["conv"].alias("first"))
    entering = nodes.join(first_child, "key", "left").select(
        _arc("conv", "depth", "enter").alias("id"),
        F.when(F.col("first").isNull(), _arc("conv", "depth", "leave")).otherwise(
            _arc("first", F.col("depth") + 1, "enter")).alias("after"))
    return entering.union(leaving)


def _walked(links: pd.DataFrame) -> pd.DataFrame:
    """Rank the links of a short list, from its end back."""
    row = {name: i for i, name in enumerate(links["id"])}
    rank, at, total = [0] * len(row), next((row[i] for i, after in zip(links["id"], links["after"]) if after is None), None), 0
    while at is not None:
        total += links["length"].iat[at]
        rank[at] = total
        at = row.get(links["before"].iat[at])
    return pd.DataFrame({"id": links["id"], "rank": rank})


def _ranked(links: DataFrame) -> DataFrame:
    """id and rank of each link of a list that ``links`` gives as id and after: how many there are from it to the end.

    In each round a link whose hash exceeds those of both neighbours drops out,
    about a third of them and never two in a row.  A short rest is ranked
    directly.  Then each round's links take their rank from the link that
    followed them, the last round first.
    """
    none = F.lit(None).cast("string")
    told = links.select("id", none.alias("before"), "after", F.lit(1).cast("bigint").alias("length")).union(
        links.where("after IS NOT NULL").select("after", "id", none, F.lit(0)))
    left = stored(told.groupBy("id").agg(F.max("before").alias("before"), F.max("after").alias("after"),
                                         F.lit(1).cast("bigint").alias("length")), "links")
    rounds = []
    while left.count() > LAST_LINKS:
        own, before, after = (F.xxhash64(F.lit(len(rounds)), c) for c in ("id", "before", "after"))
        drops = F.col("before").isNotNull() & F.col("after").isNotNull() & (own > before) & (own > after)
        marked = left.withColumn("drops", drops)
        dropped = marked.where("drops").drop("drops")
        rounds.append(dropped)
        news = dropped.select("before", none, "after", "length", F.lit(True)).union(
            dropped.select("after", "before", none, F.lit(0), F.lit(True)))
        kept = marked.where("NOT drops").withColumn("drops", F.lit(False)).withColumnRenamed("drops", "new").union(news)
        newest = [F.max_by(c, F.struct(F.col(c).isNotNull(), "new")).alias(c) for c in ("before", "after")]
        left = stored(kept.groupBy("id").agg(*newest, F.sum("length").alias("length")), "links")
    known = stored(left.groupBy(F.lit("all")).applyInPandas(_walked, "id string, rank bigint"), "ranks")
    for dropped in reversed(rounds):
        following = known.select(F.col("id").alias("after"), "rank")
        known = known.union(stored(dropped.join(following, "after").select("id", F.col("rank") + F.col("length")), "ranks"))
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: who shares it, what it leads to and what caching its subtree saves.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` may name more
    conv_ids, which have no turns; they are members of the root.  ``conv_id`` is
    a node's smallest member and, with ``depth``, its name; ``ends_sha256``
    tells which conversations end at it.
    """
    everyone = turns.select("conv_id") if conversations is None else conversations
    prefixes = stored(_prefixes(numbered_turns(turns), everyone), "prefixes")
    found = stored(prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")), "found")
    parents = found.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    nodes = stored(found.join(parents, "parent", "left"), "nodes")

    ranks = _ranked(_tour(nodes))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    shown = stored(nodes.join(children, "key", "left").join(_ends(prefixes), "key", "left").select(
        "conv", "depth", "parent_conv", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saves"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends")), "shown")
    arcs = shown.select("conv", "depth", F.explode(F.array(
        F.struct(_arc("conv", "depth", "enter").alias("id"), (F.col("n_children") == 0).cast("bigint").alias("leaf"), "saves"),
        F.struct(_arc("conv", "depth", "leave").alias("id"), F.lit(0).cast("bigint").alias("leaf"), F.lit(0).cast("bigint").alias("saves")),
    )).alias("arc")).select("conv", "depth", "arc.*")
    placed = stored(arcs.join(ranks, "id").withColumn("position", -F.col("rank")).drop("id", "rank"), "tour")
    totals = running_totals(placed, [], F.floor(F.col("position") / PART_ROWS), ["position"],
                            {"leaves_so_far": F.col("leaf"), "saved_so_far": F.col("saves")})
    # From the total before a node is entered to the one when it is left.
    held = totals.groupBy("conv", "depth").agg(
        (F.max("leaves_so_far") - F.min(F.col("leaves_so_far") - F.col("leaf"))).alias("n_leaves"),
        (F.max("saved_so_far") - F.min(F.col("saved_so_far") - F.col("saves"))).alias("saved_tokens"))
    return shown.join(held, ["conv", "depth"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))

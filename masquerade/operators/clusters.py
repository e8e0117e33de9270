"""Person clusters: records linked through a shared identity, e-mail or phone.

Records are linked to *keys* (their exact identity, their normalized e-mail,
their phone digits) rather than to each other: a key shared by a million
records is a million edges, not a trillion pairs.  Clusters are the connected
components of that graph.

First the keys are done away with.  Each key stands for its *hub*, the smallest
of its records, and each record joins the smallest hub among those of its keys.
That alone settles the records whose keys agree.  What remains are links between
hubs, where a record's keys have different ones: far fewer rows, of two ids each.

The components of those links are found by min-label propagation:

1. each key takes the smallest label among its records (a partial aggregate,
   so a hot key is folded map-side);
2. each record takes the smallest label among its keys;
3. each record then takes the label of the record that its label names, and
   passes its own new label to the record that its old label named.  The two
   together settle a chain in a number of rounds that grows with the logarithm
   of its length, whatever the order of the ids.

Each round's labels are written as a table in the session's checkpoint
folder, cutting the lineage so that a lost executor costs one round, and the
loop stops when no label changes.  Keys are SHA-256 digests cut to 16 bytes, so
long addresses do not travel through the shuffles.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.fakes import Vocabulary, fake_address, fake_first_name, fake_last_name
from masquerade.functions.keyed import encode_fields, hmac_hex
from masquerade.functions.normalize import email_key, phone_key
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import id_range, number_rows
from masquerade.operators.pseudonymize import IDENTITY, drop_null_identities

log = logging.getLogger("masquerade.clusters")

WHOLE = 10_000
"""Records of a cluster whose rows one task numbers."""


def _digest(kind: str, value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat(F.lit(kind + "|"), value), 256), 1, 32))


def link_keys(records: DataFrame) -> DataFrame:
    """(record_id, key) edges: exact identity, e-mail and phone keys.  Repeated rows repeat their edges."""
    f, l, a = (F.col(c) for c in IDENTITY)
    complete = f.isNotNull() & l.isNotNull() & a.isNotNull()
    keys = F.array(
        F.when(complete, _digest("identity", encode_fields(f, l, a))),
        F.when(F.col("email").isNotNull(), _digest("email", email_key(F.col("email")))),
        F.when(F.col("phone").isNotNull(), _digest("phone", phone_key(F.col("phone")))),
    )
    return records.select("record_id", F.explode(F.array_compact(keys)).alias("key"))


def connected_components(edges: DataFrame, store: bool = True) -> DataFrame:
    """(record_id, label): the smallest record_id of each record's component.

    ``edges`` (record_id, key) are read twice.  They are stored for that, unless
    ``store`` is false, which is better where they cost little to derive.  What a
    join reads besides the records is stored too: adaptive execution can then
    split the rows of a hot key.
    """
    if store:
        edges = stored(edges, "edges")
    shared = edges.groupBy("key").agg(F.min("record_id").alias("hub"), F.max("record_id").alias("last"))
    hubs = stored(shared.where("hub < last").select("key", "hub"), "hubs")
    near = stored(edges.join(hubs, "key", "left").select("record_id", "hub"), "near")
    joined = stored(near.groupBy("record_id").agg(
        F.coalesce(F.min("hub"), "record_id").alias("label"), F.max("hub").alias("last")), "joined")
    torn = joined.where("label < last").select("record_id", "label")
    links = stored(near.join(torn, "record_id").where("label < hub").select("hub", "label").distinct(), "links")
    if links.isEmpty():
        return joined.select("record_id", "label")
    merged = merged_hubs(links).toDF("label", "merged")
    return joined.select("record_id", "label").join(merged, "label", "left").select(
        "record_id", F.coalesce("merged", "label").alias("label"))


def merged_hubs(links: DataFrame) -> DataFrame:
    """(record_id, label): the smallest id of each component of ``links``, distinct pairs (hub, label)."""
    ends = links.select(F.col("hub").alias("record_id"), F.col("label").alias("key"))
    return _propagated(ends.union(links.select("label", "label").distinct()))


def _propagated(edges: DataFrame) -> DataFrame:
    """(record_id, label) as of :func:`connected_components`, by passing labels on until none changes.

    Edges carry their record's current label, so a round needs no join with the
    previous labels.
    """
    edges = stored(edges, "links")
    tagged = edges.withColumn("label", F.col("record_id"))
    round_no = 0
    while True:
        round_no += 1
        key_min = stored(tagged.groupBy("key").agg(F.min("label").alias("kl")), "keys")
        per_record = stored(tagged.join(key_min, "key").groupBy("record_id").agg(
            F.min("kl").alias("rl"), F.min("label").alias("old")
        ), "records")
        told = per_record.where("rl < old").groupBy(F.col("old").alias("record_id")).agg(F.min("rl").alias("told"))
        met = per_record.join(told, "record_id", "left").withColumn("rl", F.least("rl", F.coalesce("told", "rl")))
        jumps = per_record.select(F.col("record_id").alias("via"), F.col("rl").alias("jump"))
        hop = met.join(jumps, F.col("rl") == F.col("via"), "left")
        label = F.least("rl", F.coalesce("jump", "rl"))
        labels = stored(hop.select("record_id", label.alias("label"), (label < F.col("old")).alias("_moved")), "labels")
        log.info("component round %d done", round_no)
        if labels.where("_moved").isEmpty():
            return labels.select("record_id", "label")
        tagged = edges.join(labels.select("record_id", "label"), "record_id")


def identity_clusters(records: DataFrame) -> DataFrame:
    """One row per record_id: cluster_id (smallest record_id of its component) and cluster_size."""
    ids = records.select("record_id").distinct()
    labels = connected_components(link_keys(records), store=False)
    clustered = stored(ids.join(labels, "record_id", "left").select(
        "record_id", F.coalesce("label", "record_id").alias("cluster_id")
    ), "clusters")
    sizes = stored(clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "sizes")
    return clustered.join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")


def cluster_pseudonymize(records: DataFrame, clusters: DataFrame, vocab: Vocabulary,
                         key: bytes | str) -> DataFrame:
    """Release where every record of a person cluster carries the cluster's one fake triple.

    Rows with a NULL identity part are dropped; rowNumber runs 1..k over a
    cluster's remaining rows, ordered by record id and birth date.  Only a
    cluster of more than ``WHOLE`` records is numbered in parts.
    """
    rows = drop_null_identities(records).select("record_id", "dateOfBirth")
    joined = rows.join(clusters.select("record_id", "cluster_id", "cluster_size"), "record_id")
    part = F.when(F.col("cluster_size") > WHOLE, id_range("record_id"))
    numbered = number_rows(stored(joined, "clustered"), ("cluster_id",), ("record_id", "dateOfBirth"), split=part)
    digest = hmac_hex(key, F.concat(F.lit("cluster|"), F.col("cluster_id").cast("string")))
    faked = numbered.withColumn("_h", digest)
    h = F.col("_h")
    return faked.select(
        "record_id", "cluster_id", "rowNumber",
        fake_first_name(vocab, h).alias("firstName"),
        fake_last_name(vocab, h).alias("lastName"),
        fake_address(vocab, h).alias("address"),
        "dateOfBirth",
    )

"""Person clusters kept up to date as records arrive.

A batch never recomputes the clusters of earlier records.  It looks up the
clusters that its records and their identities, e-mails and phones belong to.
Each key stands for its *hub*: that cluster, or the smallest of its records if
it is new.  A record whose hubs differ links them, and the connected components
of these few links say which clusters became part of which.  Three logs hold the state,
each with a partition for every batch:

* ``records``: each record id when it is new, with the cluster it joined;
* ``keys``: each identity, e-mail and phone when it is new, likewise;
* ``merges``: clusters that were joined to one with a smaller id, and where
  they and the clusters joined to them before now belong.

A batch that is replayed reads the logs of earlier batches only and overwrites
its own partitions, so restarts and batch sizes do not show in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from masquerade.operators.clusters import link_keys, merged_hubs
from masquerade.operators.materialize import stored
from masquerade.streaming.sinks import earlier, read_table, run_until_caught_up, write_batch

_RECORDS = StructType().add("record_id", LongType()).add("cluster", LongType())
_KEYS = StructType().add("key", BinaryType()).add("cluster", LongType())
_MERGES = StructType().add("cluster", LongType()).add("became", LongType()).add("at", LongType())


def _newest(merges: DataFrame) -> DataFrame:
    """cluster and became: where each cluster that was joined to another now belongs."""
    return merges.groupBy("cluster").agg(F.max_by("became", "at").alias("became"))


def _current(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the cluster that theirs now belongs to."""
    return rows.join(merged, "cluster", "left").withColumn("cluster", F.coalesce("became", "cluster")).drop("became")


def update_clusters(batch: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of records to the clusters at ``path``.

    Keys and records are looked up by grouping the batch together with the logs,
    so that each travels once.  The batch's links are derived twice from its
    records, which costs less than keeping them.
    """
    spark = batch.sparkSession
    merged = stored(_newest(earlier(spark, f"{path}/merges", _MERGES, batch_id)), "merged")
    edges, nothing = link_keys(batch), F.lit(None).cast("long")

    # Each key of the batch: the smallest and largest of its new records, and the cluster that it had before.
    logged = earlier(spark, f"{path}/keys", _KEYS, batch_id).select("key", nothing.alias("record_id"), "cluster")
    keys = stored(edges.select("key", "record_id", nothing.alias("cluster")).union(logged).groupBy("key").agg(
        F.min("record_id").alias("first"), F.max("record_id").alias("last"), F.min("cluster").alias("cluster"),
    ).where(F.col("first").isNotNull()), "batch-keys")
    shared = _current(keys.where("cluster IS NOT NULL OR first < last"), merged)
    hubs = stored(shared.select("key", F.coalesce("cluster", "first").alias("hub")), "hubs")
    near = stored(edges.join(hubs, "key").select("record_id", "hub").distinct(), "near")

    # Each record of the batch: the smallest and largest of its hubs, and the cluster that it had before.
    columns = "record_id", "hub", "cluster", "arrived"
    arrived = batch.select("record_id", nothing, nothing, F.lit(True)).toDF(*columns)
    linked = near.select("record_id", "hub", nothing, F.lit(True)).toDF(*columns)
    logged = earlier(spark, f"{path}/records", _RECORDS, batch_id).select("record_id", nothing, "cluster", F.lit(False))
    records = stored(arrived.union(linked).union(logged.toDF(*columns)).groupBy("record_id").agg(
        F.min("hub").alias("least"), F.max("hub").alias("last"), F.min("cluster").alias("cluster"), F.max("arrived").alias("arrived"),
    ).where("arrived").drop("arrived"), "batch-records")
    known = stored(_current(records.where("cluster IS NOT NULL"), merged), "known-records")
    placed = known.select("record_id", F.least("least", "cluster").alias("label"), F.greatest("last", "cluster").alias("last"),
                          "cluster").union(records.where("cluster IS NULL").select(
                              "record_id", F.least("least", "record_id"), "last", "cluster"))

    # What remains are links between hubs and clusters, where those of one record differ.
    torn = stored(placed.where("label < last"), "torn")
    links = near.join(torn, "record_id").where("label < hub").select("hub", "label").union(
        torn.where("label < cluster").select("cluster", "label"))
    links = stored(links.distinct(), "links")
    moved = stored(merged_hubs(links).where("label < record_id").toDF("cluster", "became"), "moved")

    new = placed.where("cluster IS NULL").select("record_id", F.col("label").alias("cluster"))
    write_batch(_current(new, moved), f"{path}/records", batch_id)
    placed = placed.select(F.col("record_id").alias("first"), F.col("label").alias("cluster"))
    new = keys.where("cluster IS NULL").select("key", "first").join(placed, "first").select("key", "cluster")
    write_batch(_current(new, moved).select("key", "cluster"), f"{path}/keys", batch_id)

    followers = merged.withColumnRenamed("became", "via").join(moved.withColumnRenamed("cluster", "via"), "via")
    write_batch(moved.union(followers.select("cluster", "became")).withColumn("at", F.lit(batch_id).cast("long")),
                f"{path}/merges", batch_id)


def clusters_stream(stream: DataFrame, path: str, checkpoint: str):
    """Keep the clusters at ``path`` current with an arriving stream of records."""
    return run_until_caught_up(
        stream.writeStream.foreachBatch(lambda batch, batch_id: update_clusters(batch, path, batch_id)), checkpoint)


def current_clusters(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record id so far: cluster_id, its cluster's smallest record id, and cluster_size."""
    merged = _newest(read_table(spark, f"{path}/merges", _MERGES))
    records = _current(read_table(spark, f"{path}/records", _RECORDS).select("record_id", "cluster"), merged)
    records = stored(records.withColumnRenamed("cluster", "cluster_id"), "clusters")
    sizes = stored(records.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "sizes")
    return records.join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")

"""Exactly-once batch outputs for ``foreachBatch`` jobs.

A micro-batch that is replayed after a failure gets the same batch id.  Every
output of batch N goes to the partition ``batch_id=N`` of its table and
overwrites it, so a replay replaces what the failed attempt left instead of
adding to it.  Jobs that must not repeat an earlier
output (a record id, an identity, a file) compare against partitions below N
only, so a replay decides exactly as the first attempt did.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``.

    The rows go straight into the partition's folder, so they are computed once
    and never cached.  An empty batch leaves a file without rows there.

    ``partition_by`` adds leading partition columns, so readers can prune by
    them as well as by batch.  Such a ``df`` must have rows: a partitioned write
    of none would leave a file at the table's root, outside every partition.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")
        return
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written so far (with ``batch_id``), or an empty table before the first."""
    return read_or_empty(spark, path, StructType(
        [f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, LongType())]))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def earlier(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows written by a stream's batches before ``batch_id``."""
    table = read_table(spark, path, schema)
    return table.where((F.col(BATCH) >= 0) & (F.col(BATCH) < F.lit(int(batch_id)))).drop(BATCH)


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, in as many batches as the source allows, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

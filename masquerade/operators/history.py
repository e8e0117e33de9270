"""A history of every record: each set of values it has had, and from when to when.

The history is a folder of Parquet partitions, one for each day merged.  A day's
partition holds the versions that began on it and new copies of those that ended
on it; the earlier copy, without an end, stays where it is.  Merging a day reads
only what earlier days wrote and replaces only its own partition.  So a day can
be merged again, after a stop or by mistake, without a change.  Of the earlier
history, only the records that arrived again are shuffled.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from masquerade.functions.dates import utc_date
from masquerade.operators.lookup import likely_among
from masquerade.operators.materialize import stored
from masquerade.streaming.sinks import read_or_empty

VALUES = ("firstName", "lastName", "address", "dateOfBirth", "etl_date", "email", "phone", "retailer_id")
"""The columns whose change starts a new version."""


def _schema(records: DataFrame) -> StructType:
    fields = {f.name: f for f in records.schema.fields}
    return StructType([
        fields["record_id"], StructField("version", IntegerType()), *(fields[c] for c in VALUES),
        StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()), StructField("day", DateType())])


def arrival_days(records: DataFrame) -> list[dt.date]:
    """The UTC days on which records arrived, oldest first."""
    days = records.select(utc_date(F.col("loaded_at")).alias("day")).distinct()
    return sorted(row.day for row in days.collect() if row.day is not None)


def _deciding(records: DataFrame) -> list[str]:
    """The columns that decide which of several rows is the lowest: later ones change none of its values."""
    columns = [c for c in records.columns if c not in ("record_id", "loaded_at")]
    return columns[:max(columns.index(c) for c in VALUES) + 1]


def _merged(records: DataFrame, path: str) -> DataFrame:
    return read_or_empty(records.sparkSession, path, _schema(records))


def _arrived(records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    start, end = (F.lit(f"{d}T00:00:00Z").cast("timestamp") for d in (first, last + dt.timedelta(days=1)))
    return records.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))


def merge_days(records: DataFrame, path: str, days: list[dt.date]) -> None:
    """Merge the records of several days into the history at ``path``, one day after another, oldest first.

    The records and the earlier history are read once for a group of days.  Its
    merges share what was found there and read the days merged since.
    """
    # Longer groups read the tables less often, but their own days more often: the square root balances the two.
    size = max(1, math.isqrt(len(days)))
    for group in (days[i:i + size] for i in range(0, len(days), size)):
        first, day = F.lit(group[0]), F.col("day")
        needed = records.select("record_id", *_deciding(records), "loaded_at")
        arrived = stored(_arrived(needed, group[0], group[-1]), "arrived")
        found = stored(likely_among(_merged(records, path).where(day < first), arrived, "record_id"), "found")
        for each in group:
            since = _merged(records, path).where((day >= first) & (day < F.lit(each)))
            merge_day(arrived, path, each, found.unionByName(since))


def merge_day(records: DataFrame, path: str, day: dt.date, before: DataFrame | None = None) -> None:
    """Merge the records that arrived on one UTC day into the history at ``path``; merge days in order.

    ``before`` has the earlier versions of these records where they have been
    looked up; without it, all earlier days of the history are read.  Rows that
    agree in record_id and loaded_at count as one, the lowest.  The deliveries
    that one record had on one day are compared in one task.
    """
    arrived = _arrived(records, day, day)
    lowest = F.min(F.struct(*(F.struct(F.col(c).isNotNull(), F.col(c).alias(c)).alias(c) for c in _deciding(records))))
    # Dealt by record once: grouping, joining and comparing all need it so.
    rows = arrived.repartition("record_id").groupBy("record_id", F.col("loaded_at").alias("valid_from")).agg(
        lowest.alias("low")).select("record_id", F.struct(*(F.col(f"low.{c}.{c}") for c in VALUES)).alias("values"), "valid_from")
    if before is None:
        before = _merged(records, path).where(F.col("day") < F.lit(day))
    latest = likely_among(before, arrived, "record_id").groupBy("record_id").agg(
        F.max(F.struct("version", F.struct(*VALUES).alias("values"), "valid_from")).alias("known"))

    in_time = Window.partitionBy("record_id").orderBy("valid_from")
    is_first = F.row_number().over(in_time) == 1
    previous = F.when(is_first, F.col("known.values")).otherwise(F.lag("values").over(in_time))
    changed = (is_first & F.col("known").isNull()) | ~F.col("values").eqNullSafe(previous)
    starts = rows.join(latest, "record_id", "left").withColumn("changed", changed).where("changed")
    versions = starts.withColumns({
        "nth": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    begun = F.struct((F.coalesce("known.version", F.lit(0)) + F.col("nth")).alias("version"), "values", "valid_from", "valid_to")
    ended = F.struct("known.version", "known.values", "known.valid_from", F.col("valid_from").alias("valid_to"))
    copies = F.array_compact(F.array(begun, F.when((F.col("nth") == 1) & F.col("known").isNotNull(), ended)))
    news = versions.select("record_id", F.inline(copies)).select(
        "record_id", "version", "values.*", "valid_from", "valid_to")
    news.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day.isoformat()}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row for each version; ``valid_to`` is null for a record's last one."""
    copies = spark.read.parquet(path)
    kept = [c for c in copies.columns if c not in ("valid_to", "day")]
    return copies.groupBy(*kept).agg(F.max("valid_to").alias("valid_to"))

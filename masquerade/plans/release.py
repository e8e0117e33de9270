"""Release jobs: pseudonymized extracts of the customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.operators import pseudonymize as ps
from masquerade.operators.mapping import newest_versions
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import id_range, number_rows
from masquerade.operators.records import merge_current, pick_delivery
from masquerade.plans import job
from masquerade.plans.common import job_key, read_table, vocabulary, work_folder

RECORD_ORDER = ("dateOfBirth", "etl_date", "loaded_at", "record_id",
                "email", "phone", "retailer_id", "source_file")
"""Order of an identity's records when numbering them; later columns only break ties."""

FREQUENT = 1 << 20
"""Records of one identity and birth date that a task numbers at most, before they are split further."""


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_records")


def pseudonymize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with a complete identity, its person replaced consistently and numbered."""
    return ps.pseudonymize(records(spark, folder), vocabulary(spark, folder), key=job_key(spark))


def pseudonymize_keep_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The release carrying record id and load date, for joins back to other tables."""
    out = ps.pseudonymize(
        records(spark, folder), vocabulary(spark, folder), key=job_key(spark),
        keep=("record_id", "dateOfBirth", "etl_date"), split=id_range("record_id"),
    )
    return out.select("record_id", "rowNumber", *ps.IDENTITY, "dateOfBirth", "etl_date")


def number_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """All records, numbered 1..k within each exact identity (NULL counts as a value).

    An identity's records are numbered by birth date.  Only where very many share
    one, as a placeholder's do, are they split by load date and hour of arrival too.
    """
    recs = records(spark, folder)
    # A clash of hashes only splits records that need not be.  Stored, so that the join knows how few there are.
    place = F.xxhash64(*ps.IDENTITY, "dateOfBirth")
    counts = recs.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    frequent = stored(counts.where(F.col("_n") > FREQUENT).select("_place", F.lit(True).alias("_frequent")), "frequent")
    marked = recs.withColumn("_place", place).join(frequent, "_place", "left").select(*recs.columns, "_frequent")
    finer = F.when(F.col("_frequent"), F.struct("etl_date", F.date_trunc("hour", "loaded_at")))
    return number_rows(marked, ps.IDENTITY, RECORD_ORDER, split=F.struct("dateOfBirth", finer)).select(*recs.columns, "rowNumber")


def distinct_identities(spark: SparkSession, folder: str) -> DataFrame:
    return ps.distinct_identities(records(spark, folder))


def _fake_part(spark: SparkSession, folder: str, fake: str) -> DataFrame:
    mapping = ps.build_mapping(records(spark, folder), vocabulary(spark, folder), job_key(spark))
    return mapping.select(*ps.IDENTITY, fake)


def fake_first_name(spark: SparkSession, folder: str) -> DataFrame:
    return _fake_part(spark, folder, "fakeFirstName")


def fake_last_name(spark: SparkSession, folder: str) -> DataFrame:
    return _fake_part(spark, folder, "fakeLastName")


def fake_address(spark: SparkSession, folder: str) -> DataFrame:
    return _fake_part(spark, folder, "fakeAddress")


def release_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The saved mapping reduced to its fakes under the real column names, plus key version."""
    mapping = read_table(spark, folder, "pseudonym_map")
    return ps.release_projection(mapping, keep=("key_version",))


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each record joined to the newest saved replacement of its identity."""
    # Stored first, so that adaptive execution can split a hot identity's records in the join.
    newest = stored(newest_versions(read_table(spark, folder, "pseudonym_map")), "mapping")
    joined = ps.apply_mapping(records(spark, folder), newest)
    return joined.select("record_id", "map_id", "key_version", *ps.FAKES, "dateOfBirth")


def daily_load_pseudonymize(spark: SparkSession, folder: str) -> DataFrame:
    """Release table partitioned by load date, every date processed, NULL-key drops reported."""
    out = work_folder(spark, "daily")
    release, report = job.daily_release(records(spark, folder), vocabulary(spark, folder), job_key(spark))
    job.write_daily_release(release, f"{out}/release")
    report.write.mode("overwrite").parquet(f"{out}/null_key_drops")
    table = spark.read.parquet(f"{out}/release")
    return table.select(
        F.col("load_date").cast("date").alias("load_date"), "record_id", "rowNumber",
        *ps.IDENTITY, "dateOfBirth",
    )


def upsert_current(spark: SparkSession, arriving: DataFrame, new_path: str, current_path: str | None = None) -> DataFrame:
    """Merge arriving deliveries into the table at ``current_path``, writing the result to ``new_path``.

    Per record id the latest delivery wins.  Without a current table the
    arriving deliveries start one.
    """
    if current_path is None:
        merged = pick_delivery(arriving, latest=True)
    else:
        merged = merge_current(spark.read.parquet(current_path), arriving)
    merged.write.parquet(new_path)
    return spark.read.parquet(new_path)


def latest_record_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current-records table that starts with the latest delivery of each record id."""
    return upsert_current(spark, records(spark, folder), work_folder(spark, "current"))

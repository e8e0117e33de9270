"""Landing jobs: validate landed files, quarantine bad ones, load the merchant list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.operators import profiles
from masquerade.operators.materialize import checkpointed
from masquerade.plans import landing_release
from masquerade.plans.common import job_key, read_table, vocabulary, work_folder
from masquerade.sources import landing


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def validate_landed_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Parse every landed file once and write its three outputs under ``out``.

    ``out/accepted`` holds the records of well-formed files with their file id,
    ``out/quarantine`` every bad record or rejected file with its reason, and
    ``out/report`` one row per file.  The parse is checkpointed so the three
    writes share it.  Returns the report as written.
    """
    parsed = checkpointed(landing.parse_files(files))
    report = checkpointed(landing.validation_report(files, parsed))
    landing.accepted_records(parsed, report).write.mode("overwrite").parquet(f"{out}/accepted")
    parsed.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/quarantine")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def landing_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_landed_files(spark, _files(spark, folder), work_folder(spark, "landing"))


def csv_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record or rejected file, good records kept and bad ones with a reason.

    Good and quarantined rows are written to separate folders; the result is
    both, read back.
    """
    out = work_folder(spark, "records")
    parsed = checkpointed(landing.parse_files(_files(spark, folder)))
    parsed.where("reason IS NULL").write.mode("overwrite").parquet(f"{out}/good")
    parsed.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/good").unionByName(spark.read.parquet(f"{out}/quarantine"))


def declared_count_check(spark: SparkSession, folder: str) -> DataFrame:
    files = _files(spark, folder)
    report = landing.validation_report(files, landing.parse_files(files))
    return landing.declared_count_check(report)


def merchant_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed merchant table; rows with invalid ids go to a quarantine folder beside it.

    The row count check (typed plus quarantined equals input) runs before the
    result is returned and fails the job when it does not hold.
    """
    retailers = read_table(spark, folder, "retailers")
    out = work_folder(spark, "merchants")
    good, bad = profiles.split_merchants(retailers)
    good.write.mode("overwrite").parquet(f"{out}/merchants")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = spark.read.parquet(f"{out}/merchants")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = retailers.count()
    if typed.count() + quarantined.count() != total:
        raise RuntimeError("merchant load lost rows: typed plus quarantined differs from input")
    return typed


def landing_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record under its person's saved or new fakes, by the day its file was received."""
    out, mapping = work_folder(spark, "landing-release"), read_table(spark, folder, "pseudonym_map")
    version = mapping.agg(F.coalesce(F.max("key_version"), F.lit(1))).first()[0]
    landing_release.release_landed_days(_files(spark, folder), mapping, vocabulary(spark, folder), job_key(spark), version, out)
    return spark.read.parquet(f"{out}/release").select(
        "received_day", "file_id", "record_no", "saved", "firstName", "lastName", "address", "dateOfBirth")

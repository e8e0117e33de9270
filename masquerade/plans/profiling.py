"""Profiling and data-quality jobs over the landed customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.operators import profiles, records as rec
from masquerade.operators.checks import row_count_check as check_count
from masquerade.sources.views import sql_view as name_sql
from masquerade.plans.common import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_records")


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_key_report(_records(spark, folder))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return rec.duplicate_rows(_records(spark, folder))


def etl_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    return rec.load_dates(_records(spark, folder))


def dob_validation(spark: SparkSession, folder: str) -> DataFrame:
    return rec.validate_birth_dates(_records(spark, folder))


def address_parse(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.address_parts(_records(spark, folder))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return rec.late_records(_records(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.redelivered(_records(spark, folder))


def load_date_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.load_date_summary(_records(spark, folder))


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.load_change_summary(_records(spark, folder))


def identity_size_top(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.identity_size_top(_records(spark, folder), k=20)


def identity_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.identity_variant_groups(_records(spark, folder))


def k_anonymity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.k_anonymity_profile(_records(spark, folder))


def unique_quasi_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.unique_quasi_identifiers(_records(spark, folder))


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.age_band_distribution(_records(spark, folder))


def records_per_retailer(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.records_per_retailer(_records(spark, folder), read_table(spark, folder, "retailers"))


def retailer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.retailer_duplicates(read_table(spark, folder, "retailers"))


def stamp_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every record re-stamped with the load day 2024-05-01."""
    return rec.stamp_load_date(_records(spark, folder), "2024-05-01")


def cluster_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    return rec.cluster_by_load_date(_records(spark, folder))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder)


def sample_release(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% sample of the records, seed 7, the same on any cluster."""
    return rec.sample_rows(_records(spark, folder), 0.01, seed=7)


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Two chained SQL steps over a view: counts per load date, then the busier-than-average dates."""
    _records(spark, folder).createOrReplaceTempView("customers")
    name_sql(spark, "SELECT etl_date, count(*) AS n FROM customers GROUP BY etl_date", "per_date")
    name_sql(spark, "SELECT * FROM per_date WHERE n >= (SELECT avg(n) FROM per_date)", "busy")
    return spark.table("busy")


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records counted against the count of their distinct record ids (they differ on re-delivery)."""
    recs = _records(spark, folder)
    expected = recs.select(F.countDistinct("record_id")).first()[0]
    return check_count(recs, expected)


def release_reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date, the share of released rows whose birth date and ZIP single out a person."""
    return profiles.reidentification_risk(_records(spark, folder))

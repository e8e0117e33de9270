"""Jobs that make fake customers: plain, landed as CSV, or fitted to the real records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.address import parse_address
from masquerade.operators.profiles import with_age
from masquerade.plans.common import read_table, vocabulary, work_folder
from masquerade.sources import synthetic

SAMPLE_SEED = 20240301
SAMPLE_AS_OF = "2024-05-01"


def synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many fake customers as there are customer records (seed 20240301, as of 2024-05-01)."""
    n = read_table(spark, folder, "customer_records").count()
    return synthetic.synth_customers(spark, vocabulary(spark, folder), n, SAMPLE_SEED, SAMPLE_AS_OF)


def generate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One fake customer per customer record, landed as CSV with load date 01/05/2024, read back."""
    n = read_table(spark, folder, "customer_records").count()
    return synthetic.generate_dataset(
        spark, vocabulary(spark, folder), work_folder(spark, "generated"),
        n=n, seed=SAMPLE_SEED, as_of=SAMPLE_AS_OF, etl_date="01/05/2024",
    )


def fitted_profile(records: DataFrame) -> DataFrame:
    """State and birth year of each record with a valid birth date and a parseable state."""
    aged = with_age(records)
    return aged.select(
        parse_address(F.col("address"))["state"].alias("state"), F.year("_dob").alias("birth_year")
    ).where(F.col("state").isNotNull())


def fitted_synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """100,000 fake customers following the records' state and birth-year shares."""
    records = read_table(spark, folder, "customer_records")
    return synthetic.fitted_synth_customers(
        spark, vocabulary(spark, folder), fitted_profile(records),
        records.dropna(subset=["firstName", "lastName", "address"]),
        n=100_000, seed=SAMPLE_SEED,
    )

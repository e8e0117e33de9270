"""Profiles of the customer records: load dates, identities, risk and merchants.

Every report aggregates with Spark's partial (map-side) aggregation, so a hot
identity or date is folded inside each task before any shuffle.  Distinct
counts per group are computed as a distinct followed by a count, two cheap
shuffles that never gather a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.functions.address import parse_address
from masquerade.functions.dates import (
    age_band,
    parse_load_date,
    valid_birth_date,
    whole_years,
)
from masquerade.functions.normalize import loose_text
from masquerade.operators.pseudonymize import IDENTITY, drop_null_identities
from masquerade.operators.records import is_late


def _complete(df: DataFrame) -> Column:
    return F.col(IDENTITY[0]).isNotNull() & F.col(IDENTITY[1]).isNotNull() & F.col(IDENTITY[2]).isNotNull()


def null_key_report(df: DataFrame) -> DataFrame:
    """Per etl_date string: rows, NULL counts per identity part, rows dropped, rows with an empty part."""
    f, l, a = (F.col(c) for c in IDENTITY)

    def n(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    empty = (f == "") | (l == "") | (a == "")
    return df.groupBy("etl_date").agg(
        F.count(F.lit(1)).alias("rows"),
        n(f.isNull()).alias("null_first"),
        n(l.isNull()).alias("null_last"),
        n(a.isNull()).alias("null_address"),
        n(~_complete(df)).alias("dropped"),
        n(_complete(df) & empty).alias("empty_key"),
    )


def load_date_summary(df: DataFrame) -> DataFrame:
    """Per load date: rows, distinct records and identities, arrival range, late rows."""
    dated = df.withColumn("load_date", parse_load_date(F.col("etl_date")))
    return dated.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("record_id").alias("records"),
        F.countDistinct(*IDENTITY).alias("identities"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.sum(is_late(F.col("loaded_at"), F.col("load_date")).cast("long")).alias("late_rows"),
    )


def identity_dates(df: DataFrame) -> DataFrame:
    """One row per complete identity with the sorted set of load dates it appears on.

    A set of dates per identity is bounded by the number of load dates, so even
    a placeholder identity stays a small row.
    """
    dated = drop_null_identities(df).select(*IDENTITY, parse_load_date(F.col("etl_date")).alias("d"))
    return dated.groupBy(*IDENTITY).agg(F.array_sort(F.collect_set("d")).alias("dates"))


def load_change_summary(df: DataFrame) -> DataFrame:
    """Per load date: identities seen, new ones, returning ones, and those never seen again."""
    per = identity_dates(df).select(
        F.explode("dates").alias("load_date"),
        F.array_min("dates").alias("first"),
        F.array_max("dates").alias("last"),
    )
    return per.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("identities"),
        F.sum((F.col("load_date") == F.col("first")).cast("long")).alias("new"),
        F.sum((F.col("load_date") != F.col("first")).cast("long")).alias("returning"),
        F.sum((F.col("load_date") == F.col("last")).cast("long")).alias("last_seen"),
    )


def identity_counts(df: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL birth dates per complete identity."""
    return drop_null_identities(df).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("dateOfBirth").alias("distinct_birth_dates"),
    )


def identity_size_top(df: DataFrame, k: int = 20) -> DataFrame:
    """The k identities with most rows, ranked; ties by identity in code-point order."""
    counts = identity_counts(df)
    total = drop_null_identities(df).select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("rows"), *[F.asc(c) for c in IDENTITY]).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), *[F.asc(c) for c in IDENTITY]))
    return top.select(
        rank.cast("int").alias("rank"), *IDENTITY, "rows", "distinct_birth_dates",
        (F.col("rows") / total).alias("share"),
    )


def identity_variant_groups(df: DataFrame) -> DataFrame:
    """Normal forms shared by two or more exact identities, with variant and row counts.

    Rows are first folded to one per exact identity, so the normalization
    (which needs a Python Unicode routine) runs once per identity, not per row.
    """
    exact = drop_null_identities(df).groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    normal = exact.select(
        loose_text(F.col("firstName")).alias("norm_first"),
        loose_text(F.col("lastName")).alias("norm_last"),
        loose_text(F.col("address")).alias("norm_address"),
        "n",
    )
    grouped = normal.groupBy("norm_first", "norm_last", "norm_address").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return grouped.where(F.col("variants") >= 2)


def with_address_parts(df: DataFrame, column: str = "address") -> DataFrame:
    return df.withColumn("_addr", parse_address(F.col(column)))


def address_parts(df: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses split into street, unit, city, state and ZIP."""
    addresses = df.select("address").where(F.col("address").isNotNull()).distinct()
    return with_address_parts(addresses).select("address", "_addr.*")


def k_anonymity_profile(df: DataFrame) -> DataFrame:
    """Class sizes of (birth date, state, ZIP) counted in distinct identities.

    Rows are first reduced to distinct (birth date, identity) pairs, so each
    address is parsed once per pair rather than once per record.
    """
    pairs = drop_null_identities(df).select("dateOfBirth", *IDENTITY).distinct()
    parsed = with_address_parts(pairs)
    classes = parsed.groupBy("dateOfBirth", F.col("_addr.state").alias("state"),
                             F.col("_addr.zip").alias("zip")).agg(F.count(F.lit(1)).alias("s"))
    sizes = classes.groupBy(F.col("s").alias("class_size")).agg(F.count(F.lit(1)).alias("classes"))
    # one row per distinct class size: small enough to sort in a single partition
    return sizes.select(
        "class_size", "classes", (F.col("class_size") * F.col("classes")).alias("identities")
    ).coalesce(1).sortWithinPartitions("class_size")


def unique_quasi_identifiers(df: DataFrame) -> DataFrame:
    """Records whose (birth date, ZIP) belongs to exactly one identity across the table."""
    rows = drop_null_identities(df).where(F.col("dateOfBirth").isNotNull()).select(
        "record_id", "dateOfBirth", *IDENTITY
    ).distinct()
    rows = with_address_parts(rows).select(
        "record_id", "dateOfBirth", F.col("_addr.zip").alias("zip"), *IDENTITY
    ).where(F.col("zip").isNotNull())
    people = rows.select("dateOfBirth", "zip", *IDENTITY).distinct()
    unique = people.groupBy("dateOfBirth", "zip").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    return (
        rows.select("record_id", "dateOfBirth", "zip")
        .distinct()
        .join(unique.select("dateOfBirth", "zip"), on=["dateOfBirth", "zip"], how="left_semi")
        .select("record_id", "dateOfBirth", "zip")
    )


def with_age(df: DataFrame) -> DataFrame:
    """Rows with a valid birth date, plus ``age`` in whole years on the load date."""
    load = parse_load_date(F.col("etl_date"))
    dob = valid_birth_date(F.col("dateOfBirth"), load)
    return df.withColumn("_dob", dob).withColumn("_load", load).where(
        F.col("_dob").isNotNull()
    ).withColumn("age", whole_years(F.col("_dob"), F.col("_load")))


def age_band_distribution(df: DataFrame) -> DataFrame:
    aged = with_age(drop_null_identities(df)).withColumn("band", age_band(F.col("age")))
    return aged.groupBy("band").agg(
        F.countDistinct(*IDENTITY).alias("identities"), F.count(F.lit(1)).alias("rows")
    )


def strip(value: Column) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def merchant_names(retailers: DataFrame) -> DataFrame:
    """One row per trimmed merchant id: the smallest non-NULL name."""
    return retailers.groupBy(strip(F.col("RetailerID")).alias("retailer_id")).agg(
        F.min("RetailerName").alias("RetailerName")
    )


def records_per_retailer(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Rows and identities per merchant id of the records, NULL and unknown ids included.

    Records are aggregated first, so the join meets one row per merchant id on
    each side instead of every record.
    """
    per = df.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(*IDENTITY).alias("identities")
    )
    names = merchant_names(retailers).withColumn("known", F.lit(True))
    joined = per.join(names, on="retailer_id", how="left")
    return joined.select(
        "retailer_id", "RetailerName", "rows", "identities",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def retailer_duplicates(retailers: DataFrame) -> DataFrame:
    grouped = retailers.groupBy(strip(F.col("RetailerID")).alias("RetailerID")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("RetailerName")).alias("names"),
    )
    return grouped.where(F.col("rows") >= 2)


MERCHANT_ID = r"^[0-9]{11}$"


def split_merchants(retailers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed merchants, quarantined rows): ids trimmed, valid when exactly 11 ASCII digits."""
    trimmed = strip(F.col("RetailerID"))
    valid = F.coalesce(trimmed.rlike(MERCHANT_ID), F.lit(False))
    good = retailers.where(valid).select(
        trimmed.cast("bigint").alias("RetailerID"), F.col("RetailerName")
    )
    bad = retailers.where(~valid).withColumn("reason", F.lit("invalid_id"))
    return good, bad


def reidentification_risk(df: DataFrame) -> DataFrame:
    """Per load date: released rows and how many carry a (birth date, ZIP) held by one identity.

    Those rows single a person out even after pseudonymization, so their share
    per load date tracks the re-identification risk of each day's release.
    Uniqueness is judged over the whole table.
    """
    released = drop_null_identities(df).select(
        parse_load_date(F.col("etl_date")).alias("load_date"), "dateOfBirth", *IDENTITY
    )
    pairs = released.where(F.col("dateOfBirth").isNotNull()).select("dateOfBirth", *IDENTITY).distinct()
    zips = with_address_parts(pairs).select("dateOfBirth", F.col("_addr.zip").alias("zip"), *IDENTITY)
    unique = (
        zips.where(F.col("zip").isNotNull())
        .groupBy("dateOfBirth", "zip").agg(F.count(F.lit(1)).alias("n"))
        .where("n = 1").select("dateOfBirth", "zip", F.lit(True).alias("_unique"))
    )
    flagged_pairs = zips.join(unique, ["dateOfBirth", "zip"], "left").select(
        "dateOfBirth", *IDENTITY, F.coalesce("_unique", F.lit(False)).alias("_unique")
    )
    rows = released.join(flagged_pairs, ["dateOfBirth", *IDENTITY], "left")
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("_unique"), F.lit(False)).cast("long")).alias("unique_rows"),
    ).withColumn("unique_share", F.col("unique_rows") / F.col("rows"))

"""Checks on released data: counts, diffs, consistency, leaks and fake collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.functions.keyed import row_digest
from masquerade.operators.materialize import stored
from masquerade.operators.pseudonymize import FAKES, IDENTITY, drop_null_identities


def row_count_check(df: DataFrame, expected: int) -> DataFrame:
    """One row: expected, actual (all rows, duplicates and NULLs included) and whether they agree."""
    return df.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(int(expected)).cast("bigint").alias("expected"),
        "actual",
        (F.col("actual") == F.lit(int(expected))).alias("ok"),
    )


def occurrence_profile(release: DataFrame, cols: Sequence[str] = (*IDENTITY, "dateOfBirth")) -> DataFrame:
    """Highest rowNumber per (identity, birth date) of a release, ascending."""
    grouped = release.groupBy(*cols).agg(F.max("rowNumber").alias("max_row_number"))
    return grouped.orderBy("max_row_number")


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiset difference both ways: (side, row, copies) for rows whose counts differ.

    One union and one aggregation: each side adds +1 or -1 per row, and
    grouping treats NULL as equal to NULL.
    """
    cols = left.columns
    signed = left.withColumn("_s", F.lit(1)).unionByName(
        right.select(*cols).withColumn("_s", F.lit(-1))
    )
    net = signed.groupBy(*cols).agg(F.sum("_s").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        *cols,
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
    )


def release_consistency(records: DataFrame, audited: DataFrame) -> DataFrame:
    """One row judging a release that still carries the real identity next to its fakes.

    ``audited`` has the identity columns, the fake columns and rowNumber.  Real
    and fake people are told apart by 16-byte digests, so that grouping holds no
    names and addresses in memory.
    """
    input_rows = drop_null_identities(records).select(F.count(F.lit(1))).scalar()
    given = F.lit(True)
    for c in FAKES:
        given &= F.col(c).isNotNull()
    people = audited.select(
        row_digest(*(F.col(c) for c in IDENTITY)).alias("person"),
        F.when(given, row_digest(*(F.col(c) for c in FAKES))).alias("fake"), "rowNumber")
    per_identity = people.groupBy("person").agg(
        F.count(F.lit(1)).alias("k"),
        F.countDistinct("fake").alias("fakes"),
        F.min("rowNumber").alias("lo"),
        F.max("rowNumber").alias("hi"),
        F.countDistinct("rowNumber").alias("distinct_numbers"),
    )
    summary = per_identity.agg(
        F.sum("k").alias("output_rows"),
        F.count(F.lit(1)).alias("identities"),
        F.max("fakes").alias("fakes_per_identity_max"),
        F.min(
            ((F.col("lo") == 1) & (F.col("hi") == F.col("k")) & (F.col("distinct_numbers") == F.col("k")))
            .cast("int")
        ).alias("_numbers_ok"),
    )
    return summary.select(
        input_rows.alias("input_rows"),
        F.coalesce(F.col("output_rows"), F.lit(0)).cast("bigint").alias("output_rows"),
        "identities",
        F.coalesce(F.col("fakes_per_identity_max"), F.lit(0)).cast("bigint").alias("fakes_per_identity_max"),
        F.coalesce(F.col("_numbers_ok") == 1, F.lit(True)).alias("rownumber_ok"),
    ).withColumn(
        "ok",
        (F.col("input_rows") == F.col("output_rows"))
        & (F.col("fakes_per_identity_max") == 1)
        & F.col("rownumber_ok"),
    )


def release_leaks(records: DataFrame, release: DataFrame) -> DataFrame:
    """Rows of a release that carry real values: identity, address or contact, one row per kind.

    Rows that differ only in their number are folded to one with a count, which
    is stored, so that the release is built once for all three checks.
    """
    real_ids = drop_null_identities(records.select(*IDENTITY)).distinct()
    real_addr = records.select("address").where(F.col("address").isNotNull()).distinct()
    contacts = (
        records.select(F.col("email").alias("v"))
        .union(records.select(F.col("phone").alias("v")))
        .where(F.col("v").isNotNull())
        .distinct()
    )
    values = [c for c in release.columns if c != "rowNumber"]
    folded = stored(release.groupBy(*values).agg(F.count(F.lit(1)).alias("_rows")), "released")
    identity = folded.join(real_ids, on=list(IDENTITY), how="left_semi").select(F.lit("identity").alias("kind"), "_rows")
    address = folded.join(real_addr, on="address", how="left_semi").select(F.lit("address").alias("kind"), "_rows")
    cells = folded.select(
        F.monotonically_increasing_id().alias("_row"), "_rows",
        F.explode(F.array_distinct(F.array(*[F.col(c).cast("string") for c in values]))).alias("v"),
    )
    contact = (
        cells.join(contacts, on="v", how="left_semi")
        .select("_row", "_rows").distinct()
        .select(F.lit("contact").alias("kind"), "_rows")
    )
    found = identity.unionByName(address).unionByName(contact).groupBy("kind").agg(F.sum("_rows").alias("_found"))
    kinds = release.sparkSession.createDataFrame([("identity",), ("address",), ("contact",)], "kind string")
    return kinds.join(found, on="kind", how="left").select(
        "kind", F.coalesce(F.col("_found"), F.lit(0)).cast("bigint").alias("rows")
    )


def fake_collisions(mapping: DataFrame) -> DataFrame:
    """Fake triples given to two or more distinct identities."""
    return (
        mapping.select(*IDENTITY, *FAKES).distinct()
        .groupBy(*FAKES).agg(F.count(F.lit(1)).alias("identities"))
        .where(F.col("identities") >= 2)
    )


def cluster_release_consistency(release: DataFrame) -> DataFrame:
    """One row judging a cluster release: one fake triple per cluster and rowNumbers 1..k."""
    per = release.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.countDistinct("firstName", "lastName", "address").alias("fakes"),
        F.min("rowNumber").alias("lo"),
        F.max("rowNumber").alias("hi"),
        F.countDistinct("rowNumber").alias("numbers"),
    )
    summary = per.agg(
        F.count(F.lit(1)).alias("clusters"),
        F.sum("k").alias("rows"),
        F.max("fakes").alias("fakes_per_cluster_max"),
        F.min(((F.col("lo") == 1) & (F.col("hi") == F.col("k")) & (F.col("numbers") == F.col("k")))
              .cast("int")).alias("_ok"),
    )
    return summary.select(
        "clusters",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("fakes_per_cluster_max", F.lit(0)).cast("bigint").alias("fakes_per_cluster_max"),
        F.coalesce(F.col("_ok") == 1, F.lit(True)).alias("rownumber_ok"),
    ).withColumn("ok", (F.col("fakes_per_cluster_max") <= 1) & F.col("rownumber_ok"))

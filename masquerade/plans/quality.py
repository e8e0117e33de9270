"""Checks of releases and mappings built from the customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.operators import checks, mapping as mp
from masquerade.operators import pseudonymize as ps
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import id_range, number_rows
from masquerade.plans.common import job_key, next_key, read_table, vocabulary, work_folder
from masquerade.sources import landing


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_records")


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records of load date 01/03/2024 against those of 02/03/2024, as multisets."""
    cols = ["firstName", "lastName", "address", "dateOfBirth"]
    recs = _records(spark, folder)
    left = recs.where(F.col("etl_date") == "01/03/2024").select(*cols)
    right = recs.where(F.col("etl_date") == "02/03/2024").select(*cols)
    return checks.table_diff(left, right)


def occurrence_profile(spark: SparkSession, folder: str) -> DataFrame:
    release = ps.pseudonymize(_records(spark, folder), vocabulary(spark, folder), key=job_key(spark))
    return checks.occurrence_profile(release)


def release_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder)
    release = ps.pseudonymize(recs, vocabulary(spark, folder), key=job_key(spark))
    return checks.release_leaks(recs, release)


def fake_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    mapping = ps.build_mapping(_records(spark, folder), vocabulary(spark, folder), job_key(spark))
    return checks.fake_collisions(mapping)


def audited_release(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Records with a complete identity, numbered per identity and joined to their fakes.

    Keeps the real identity beside the fakes, for checks; a release drops it.
    """
    rows = ps.drop_null_identities(records.select("record_id", *ps.IDENTITY, "dateOfBirth"))
    numbered = number_rows(rows, ps.IDENTITY, ("dateOfBirth", "record_id"),
                           split=F.struct("dateOfBirth", id_range("record_id", 1 << 20)))
    return ps.apply_mapping(numbered, mapping.select(*ps.IDENTITY, *ps.FAKES))


def shared_mapping_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mapping once, write it, apply it to the records and write the release."""
    recs = _records(spark, folder)
    out = work_folder(spark, "shared")
    ps.build_mapping(recs, vocabulary(spark, folder), job_key(spark)).write.mode("overwrite").parquet(
        f"{out}/mapping"
    )
    audited = audited_release(recs, spark.read.parquet(f"{out}/mapping"))
    release = audited.select(
        "record_id", "rowNumber", *[F.col(f).alias(n) for f, n in zip(ps.FAKES, ps.IDENTITY)], "dateOfBirth"
    )
    release.write.mode("overwrite").parquet(f"{out}/release")
    return spark.read.parquet(f"{out}/release")


def release_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder)
    # Stored first, so that adaptive execution can split a hot identity's records in the join.
    mapping = stored(ps.build_mapping(recs, vocabulary(spark, folder), job_key(spark)), "mapping")
    return checks.release_consistency(recs, audited_release(recs, mapping))


def cross_source_consistency(spark: SparkSession, file_records: DataFrame, records: DataFrame,
                             vocab, key) -> DataFrame:
    """Per identity found in both sources: rows in each and whether all carry one fake triple."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        rows = ps.drop_null_identities(df.select(*ps.IDENTITY))
        return ps.with_fakes(rows, vocab, key).withColumn("_src", F.lit(tag))

    both = side(file_records, "file").unionByName(side(records, "table"))
    per = both.groupBy(*ps.IDENTITY).agg(
        F.count(F.when(F.col("_src") == "file", 1)).alias("file_rows"),
        F.count(F.when(F.col("_src") == "table", 1)).alias("table_rows"),
        F.countDistinct(*ps.FAKES).alias("_fakes"),
    )
    return per.where((F.col("file_rows") > 0) & (F.col("table_rows") > 0)).select(
        *ps.IDENTITY, "file_rows", "table_rows", (F.col("_fakes") == 1).alias("same_fakes")
    )


def cross_source_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "landed_files")
    parsed = stored(landing.parse_files(files), "parsed")  # read twice below
    accepted = landing.accepted_records(parsed, landing.validation_report(files, parsed))
    return cross_source_consistency(
        spark, accepted, _records(spark, folder), vocabulary(spark, folder), job_key(spark)
    )


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return mp.unmapped_identities(_records(spark, folder), read_table(spark, folder, "pseudonym_map"))


def mapping_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return mp.orphan_rows(read_table(spark, folder, "pseudonym_map"), _records(spark, folder))


def reidentify(spark: SparkSession, folder: str) -> DataFrame:
    """Real identities behind every distinct version-2 fake triple of the saved mapping."""
    mapping = read_table(spark, folder, "pseudonym_map")
    queries = mapping.where(F.col("key_version") == 2).select(*ps.FAKES).distinct()
    return mp.reidentify(mapping, queries)


def _mapping_table(spark: SparkSession, folder: str) -> str:
    """A writable mapping folder seeded with the saved mapping."""
    path = work_folder(spark, "mapping")
    read_table(spark, folder, "pseudonym_map").select(*mp.MAPPING_COLUMNS).write.parquet(path)
    return path


def mapping_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The saved mapping with new identities of the records appended under a new key version."""
    path = _mapping_table(spark, folder)
    mapping = spark.read.parquet(path)
    version = (mapping.agg(F.max("key_version")).first()[0] or 0) + 1
    mp.append_to_mapping(
        mp.mapping_additions(mapping, _records(spark, folder), vocabulary(spark, folder),
                             job_key(spark), version),
        path,
    )
    return spark.read.parquet(path)


def mapping_key_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Every mapped identity re-keyed under a new version, old versions kept."""
    path = _mapping_table(spark, folder)
    mapping = spark.read.parquet(path)
    version = (mapping.agg(F.max("key_version")).first()[0] or 0) + 1
    mp.append_to_mapping(mp.rotation_additions(mapping, vocabulary(spark, folder), next_key(spark), version), path)
    return spark.read.parquet(path)

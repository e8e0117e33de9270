"""Erase people from several tables at once, however their names were spelled, with a receipt for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.keyed import encode_fields
from masquerade.functions.normalize import loose_text
from masquerade.operators.materialize import stored
from masquerade.operators.pseudonymize import IDENTITY, drop_null_identities

NORMAL = ("norm_first", "norm_last", "norm_address")


def _exact() -> Column:
    return F.unhex(F.sha2(encode_fields(*(F.col(c) for c in IDENTITY)), 256))


def normal_identities(people: DataFrame) -> DataFrame:
    """The distinct identities of ``people`` in normal form.

    Case, Unicode composition, white space and, in addresses, commas make no
    difference.  Rows with a null part name nobody.
    """
    return _normalized(people).select(*NORMAL).distinct()


def _normalized(table: DataFrame) -> DataFrame:
    """``exact`` (a digest) and normal form of each exact identity, which is normalized once."""
    first, last, address = (loose_text(F.col(c)) for c in IDENTITY)
    address = F.trim(F.regexp_replace(address, r"[\s,]+", " "))
    return drop_null_identities(table.select(*IDENTITY)).distinct().select(
        _exact().alias("exact"), *(c.alias(n) for c, n in zip((first, last, address), NORMAL)))


def spellings(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The exact identities in ``table`` that match a request: ``exact``, a digest, and the request's normal form."""
    return _normalized(table).join(requests, list(NORMAL))


def requested(table: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``table`` with one of the :func:`spellings` in ``asked``, and the request's normal form."""
    return drop_null_identities(table).withColumn("exact", _exact()).join(asked, "exact").drop("exact")


def without_requested(table: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``table`` with none of the :func:`spellings` in ``asked``, unchanged."""
    complete = F.lit(True)
    for c in IDENTITY:
        complete &= F.col(c).isNotNull()
    gone = asked.select(F.col("exact").alias("_exact"))
    return table.withColumn("_exact", F.when(complete, _exact())).join(gone, "_exact", "left_anti").drop("_exact")


def erase(requests: DataFrame, records: DataFrame, file_records: DataFrame, mapping: DataFrame, out: str) -> DataFrame:
    """Write the three tables without the requested people under ``out``; returns the receipts.

    ``requests`` holds normal forms.  A record id goes with all its rows if any
    of them matches.  The written tables are searched again, and a match that is
    left fails the job.  A receipt counts record ids, file records and mapping rows.
    """
    spark = records.sparkSession
    requests = stored(requests.select(*NORMAL).distinct(), "requests")
    # Searched once for each table.  Stored, so that adaptive execution can split the rows of a frequent identity.
    in_records, in_files, in_mapping = (stored(spellings(t, requests), "asked") for t in (records, file_records, mapping))
    matches = stored(requested(records, in_records).select("record_id", *NORMAL).distinct(), "matches")
    # A null record id stands for its own row only.
    kept = without_requested(records, in_records).join(matches.select("record_id").distinct(), "record_id", "left_anti")
    kept.select(*records.columns).write.parquet(f"{out}/records")
    without_requested(file_records, in_files).write.parquet(f"{out}/file_records")
    without_requested(mapping, in_mapping).write.parquet(f"{out}/mapping")
    for name in ("records", "file_records", "mapping"):
        if not spellings(spark.read.parquet(f"{out}/{name}"), requests).isEmpty():
            raise RuntimeError(f"{name} still hold people who asked to be erased")

    counts = {"records": matches, "file_records": requested(file_records, in_files), "map_rows": requested(mapping, in_mapping)}
    receipts = requests
    for name, rows in counts.items():
        found = rows.groupBy(*NORMAL).agg(F.count(F.lit(1)).alias(name))
        receipts = receipts.join(found, list(NORMAL), "left").withColumn(name, F.coalesce(name, F.lit(0)))
    receipts.write.parquet(f"{out}/receipts")
    return spark.read.parquet(f"{out}/receipts")

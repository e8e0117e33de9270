"""Approximate profiles with bounded memory, from Spark's built-in sketches.

* distinct identities per load date: HyperLogLog sketches (``hll_sketch_agg``),
  which merge across dates and partitions;
* heavy identities: a frequent-items sketch (``approx_top_k``) whose memory is
  fixed by the number of tracked items, never by the data;
* age quartiles: ``percentile_approx`` (a Greenwald-Khanna summary) with a
  rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.functions.address import parse_address
from masquerade.functions.dates import parse_load_date
from masquerade.functions.keyed import encode_fields
from masquerade.operators.profiles import identity_dates, with_age
from masquerade.operators.pseudonymize import IDENTITY, drop_null_identities

HLL_LG_K = 14
"""HyperLogLog size 2^14 registers: relative standard error about 0.8%."""
TRACKED_ITEMS = 10_000
"""Items a frequent-items sketch tracks; its count error is at most 3.5 N / TRACKED_ITEMS."""


def identity_sketches(records: DataFrame) -> DataFrame:
    """Per load date, a mergeable HyperLogLog sketch of its complete identities."""
    rows = drop_null_identities(records).select(
        parse_load_date(F.col("etl_date")).alias("load_date"),
        encode_fields(*[F.col(c) for c in IDENTITY]).alias("_id"),
    )
    return rows.groupBy("load_date").agg(F.hll_sketch_agg("_id", HLL_LG_K).alias("sketch"))


def approx_distinct_identities(records: DataFrame) -> DataFrame:
    sketches = identity_sketches(records)
    return sketches.select(
        "load_date", F.hll_sketch_estimate("sketch").cast("double").alias("approx_identities")
    )


def approx_heavy_identities(records: DataFrame, share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Identities holding at least ``share`` of the rows with a complete identity.

    One pass: a row count and a frequent-items sketch of the identities.  An
    identity is reported when its estimate reaches ``share - slack``; the
    sketch's error (3.5 N / 10,000) is far inside the slack, so every identity
    at ``share`` is found and none below ``share - 2 * slack`` is.
    """
    k = int(2 / share) + 1
    item = F.to_json(F.array(*[F.col(c) for c in IDENTITY]))
    summary = drop_null_identities(records).select(item.alias("_item")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(_item, {k}, {TRACKED_ITEMS})").alias("top"),
    )
    heavy = summary.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.lit(share - slack) * F.col("n")
    )
    parts = F.from_json(F.col("t.item"), "array<string>")
    return heavy.select(
        *[F.element_at(parts, i + 1).alias(c) for i, c in enumerate(IDENTITY)],
        F.col("t.count").cast("double").alias("approx_rows"),
    )


def approx_age_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state, the approximate 25th, 50th and 75th percentile of age at load time."""
    aged = with_age(records).withColumn("state", parse_address(F.col("address"))["state"])
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    per = aged.where(F.col("state").isNotNull()).groupBy("state").agg(q.alias("q"))
    return per.select(
        "state", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    )


def returning_identities(records: DataFrame) -> DataFrame:
    """Per load date: distinct identities and how many were seen on an earlier date.

    Each identity carries the set of its load dates (bounded by the number of
    dates), so one shuffle by identity answers every date at once, exactly.
    """
    per = identity_dates(records).select(
        F.explode("dates").alias("load_date"), F.array_min("dates").alias("first")
    )
    return per.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("identities"),
        F.sum((F.col("load_date") > F.col("first")).cast("long")).cast("double").alias("approx_returning"),
    )

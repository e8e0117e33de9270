"""Record-level operators: load dates, re-deliveries, duplicates, lateness, sampling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.dates import (
    birth_date_reason,
    format_load_date,
    parse_birth_date,
    parse_load_date,
    utc_date,
)

LATE_AFTER_DAYS = 2


def stamp_load_date(df: DataFrame, day: dt.date | str) -> DataFrame:
    """Set ``etl_date`` to ``day`` as ``dd/MM/yyyy`` on every row.

    An existing ``etl_date`` keeps its position; otherwise the column is
    appended.
    """
    stamp = format_load_date(F.lit(day).cast("date"))
    if "etl_date" in df.columns:
        return df.select(*[stamp.alias(c) if c == "etl_date" else F.col(c) for c in df.columns])
    return df.withColumn("etl_date", stamp)


def cluster_by_load_date(df: DataFrame, column: str = "etl_date") -> DataFrame:
    """Bring rows of one load date together before a write, rows unchanged.

    ``repartition(etl_date)`` would send a whole date to one task.  The
    ``rebalance`` hint clusters by the date as well, but lets adaptive
    execution split a date that exceeds the advisory partition size.
    """
    if column not in df.columns:
        raise ValueError(f"cannot cluster by {column!r}: no such column")
    return df.hint("rebalance", column)


def with_load_date(df: DataFrame, name: str = "load_date") -> DataFrame:
    return df.withColumn(name, parse_load_date(F.col("etl_date")))


def load_dates(df: DataFrame) -> DataFrame:
    """Each distinct ``etl_date`` string with the DATE it names."""
    return df.select("etl_date").distinct().withColumn("load_date", parse_load_date(F.col("etl_date")))


def validate_birth_dates(df: DataFrame) -> DataFrame:
    """record_id, dateOfBirth, dob (DATE or NULL) and the reason it was set aside."""
    load = parse_load_date(F.col("etl_date"))
    reason = birth_date_reason(F.col("dateOfBirth"), load)
    return df.select(
        "record_id",
        "dateOfBirth",
        F.when(reason.isNull(), parse_birth_date(F.col("dateOfBirth"))).alias("dob"),
        reason.alias("reason"),
    )


def is_late(loaded_at: Column, load_date: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Arrived at or after midnight UTC ``days`` days after the load date."""
    return utc_date(loaded_at) >= F.date_add(load_date, days)


def late_records(df: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    load = parse_load_date(F.col("etl_date"))
    return (
        df.select("record_id", load.alias("load_date"), "loaded_at")
        .where(is_late(F.col("loaded_at"), F.col("load_date"), days))
        .distinct()
        .withColumn("days_late", F.datediff(utc_date(F.col("loaded_at")), F.col("load_date")))
    )


def _lowest_first(df: DataFrame, key: str, ts: str, latest: bool) -> Column:
    """Struct whose minimum picks the wanted delivery: by time, then lowest values, NULLs first."""
    micros = F.unix_micros(F.col(ts))
    rank = -micros if latest else micros
    rest = [F.col(c) for c in df.columns if c not in (key, ts)]
    return F.struct(rank.alias("_rank"), *rest, F.col(ts))


def pick_delivery(df: DataFrame, key: str = "record_id", ts: str = "loaded_at",
                  latest: bool = True) -> DataFrame:
    """One row per key: the latest (or earliest) delivery, ties to the lowest values.

    ``min`` over a struct is a partial aggregate, so re-deliveries are folded
    map-side before the shuffle, and no group is ever materialized.
    """
    cols = df.columns
    best = F.min(_lowest_first(df, key, ts, latest)).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_best.{c}") for c in cols])


def merge_current(current: DataFrame, arriving: DataFrame, key: str = "record_id",
                  ts: str = "loaded_at") -> DataFrame:
    """Upsert ``arriving`` into ``current``: per key, the latest delivery wins."""
    return pick_delivery(current.unionByName(arriving), key, ts, latest=True)


def redelivered(df: DataFrame, key: str = "record_id", ts: str = "loaded_at") -> DataFrame:
    """Keys delivered as two or more distinct rows, with the columns that changed."""
    others = [c for c in df.columns if c not in (key, ts)]
    rows = df.distinct()

    def differs(c: str) -> Column:
        # min, max and counts are partial aggregates: no per-column distinct, no row expansion
        spread = F.coalesce(F.min(c) != F.max(c), F.lit(False))
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return spread | some_null

    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(ts).alias("first_loaded"),
        F.max(ts).alias("last_loaded"),
        *[differs(c).alias(f"_d_{c}") for c in others],
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]),
            lambda x: x.isNotNull(),
        )
    )
    return agg.where(F.col("deliveries") >= 2).select(
        key, "deliveries", "first_loaded", "last_loaded", changed.alias("changed")
    )


def duplicate_rows(df: DataFrame, show: Sequence[str] = ("record_id", "etl_date", "loaded_at")) -> DataFrame:
    """Distinct rows occurring at least twice (NULL equal to NULL), with their copy count."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*show, "copies")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by (seed, content, copy number).

    ``DataFrame.sample`` depends on how rows fall into partitions; here the
    decision is a hash, so the same seed gives the same sample on any
    cluster.  Identical rows are counted first, and each copy is then decided
    by its number, so a row repeated millions of times travels once.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols], F.col("_copy"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return copies.where(u < F.lit(fraction)).select(*cols)

"""Synthetic customers made on the executors from (seed, row id).

Every value is a hash of (seed, id), so a run is reproducible on any cluster
size, ids 0..m-1 do not depend on n, and no row passes through the driver.
The hash is a plain SHA-256 under its own message prefix, so generated people
are unrelated to replacements made by pseudonymization under any key.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.fakes import Vocabulary, fake_address, fake_first_name, fake_last_name
from masquerade.functions.keyed import draw
from masquerade.operators.materialize import checkpointed, stored
from masquerade.operators.pseudonymize import IDENTITY
from masquerade.sources.files import CUSTOMER_COLUMNS, MAX_RECORDS_PER_FILE, read_csv, write_csv

MAX_AGE_YEARS = 115
MAX_FITTED_CATEGORIES = 10_000
"""Upper bound on the states or birth years of a fitted profile read to the driver."""


def _digest(purpose: str, seed: int, attempt: int = 0) -> Column:
    message = F.concat_ws(
        "|", F.lit(purpose), F.lit(str(int(seed))), F.col("id").cast("string"), F.lit(str(int(attempt)))
    )
    return F.sha2(message, 256)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def birth_span_days(as_of, years: int = MAX_AGE_YEARS) -> int:
    """Number of possible birth dates from ``years`` years before ``as_of`` up to ``as_of``."""
    as_of = _as_date(as_of)
    day = 28 if (as_of.month, as_of.day) == (2, 29) else as_of.day
    return (as_of - as_of.replace(year=as_of.year - years, day=day)).days + 1


def _birth_date(digest: Column, as_of: dt.date, years: int = MAX_AGE_YEARS) -> Column:
    span = birth_span_days(as_of, years)
    return F.date_sub(F.lit(as_of), F.pmod(draw(digest, 0), F.lit(span)).cast("int"))


def synth_customers(spark: SparkSession, vocab: Vocabulary, n: int, seed: int, as_of) -> DataFrame:
    """Rows id 0..n-1: fake first name, last name, address and a birth date within 115 years of ``as_of``."""
    as_of = _as_date(as_of)
    people = spark.range(int(n)).withColumn("_h", _digest("synth-person", seed))
    born = _digest("synth-birth", seed)
    return people.select(
        "id",
        fake_first_name(vocab, F.col("_h")).alias("firstName"),
        fake_last_name(vocab, F.col("_h")).alias("lastName"),
        fake_address(vocab, F.col("_h")).alias("address"),
        _birth_date(born, as_of).alias("dateOfBirth"),
    )


def generate_dataset(
    spark: SparkSession,
    vocab: Vocabulary,
    path: str,
    *,
    n: int = 100,
    seed: int,
    as_of,
    etl_date: str,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> DataFrame:
    """Replace ``path`` with n fake customers as CSV stamped with ``etl_date``; returns them read back."""
    rows = synth_customers(spark, vocab, n, seed, as_of).select(
        *IDENTITY,
        F.date_format("dateOfBirth", "yyyy-MM-dd").alias("dateOfBirth"),
        F.lit(etl_date).alias("etl_date"),
    )
    write_csv(rows.select(*CUSTOMER_COLUMNS), path, max_records_per_file)
    return read_csv(spark, path)


def _bounded_profile(df: DataFrame, column: str) -> list[tuple[object, int]]:
    """(value, rows) pairs of a small categorical profile, checked for size before collecting."""
    counts = df.groupBy(column).agg(F.sum("rows")).orderBy(column)
    rows = counts.limit(MAX_FITTED_CATEGORIES + 1).collect()
    if len(rows) > MAX_FITTED_CATEGORIES:
        raise ValueError(f"{column} has more than {MAX_FITTED_CATEGORIES} categories")
    return [(r[0], r[1]) for r in rows]


def _inverse_cdf(values: list, counts: list[int], digest: Column, word: int) -> Column:
    """Pick a value with probability proportional to its count, from 60 bits of the digest."""
    cum, total = [], 0
    for c in counts:
        total += c
        cum.append(total)
    r = F.pmod(F.conv(F.substring(digest, 16 * word + 1, 15), 16, 10).cast("bigint"), F.lit(total))
    idx = F.size(F.filter(F.array(*[F.lit(c) for c in cum]), lambda x: x <= r)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def fitted_synth_customers(
    spark: SparkSession,
    vocab: Vocabulary,
    profile: DataFrame,
    real_identities: DataFrame,
    *,
    n: int,
    seed: int,
) -> DataFrame:
    """Fake customers whose state and birth-year shares follow a fitted profile.

    ``profile`` has one row per real record with ``state`` and ``birth_year``.
    It is read once, for the counts of their pairs.  Both marginals are added up
    from these (small tables, size-checked) and sampled by inverse CDF from a
    hash of (seed, id); the day within the year is uniform.  A generated identity
    that equals a real one is drawn again under the next attempt number, so no
    output names a real person.  Real records are first sifted by a hash of the
    identities drawn, so those of other people are not shuffled.
    """
    pairs = stored(profile.groupBy("state", "birth_year").agg(F.count(F.lit(1)).alias("rows")), "profile")
    states = _bounded_profile(pairs.where(F.col("state").isNotNull()), "state")
    years = _bounded_profile(pairs.where(F.col("birth_year").isNotNull()), "birth_year")
    if not states or not years:
        raise ValueError("the profile has no rows to fit")

    def draw_rows(ids: DataFrame, attempt: int) -> DataFrame:
        h = _digest("fitted-person", seed, attempt)
        g = _digest("fitted-traits", seed, attempt)
        state = _inverse_cdf([s for s, _ in states], [c for _, c in states], F.col("_g"), 0)
        year = _inverse_cdf([int(y) for y, _ in years], [c for _, c in years], F.col("_g"), 1)
        start = F.make_date(F.col("_year"), F.lit(1), F.lit(1))
        days = F.datediff(F.make_date(F.col("_year") + 1, F.lit(1), F.lit(1)), start)
        dob = F.date_add(start, F.pmod(draw(F.col("_g"), 7), days).cast("int"))
        address = fake_address(vocab, F.col("_h"), state=F.col("_state"))
        return (
            ids.withColumn("_h", h).withColumn("_g", g)
            .withColumn("_state", state).withColumn("_year", year)
            .select(
                "id",
                fake_first_name(vocab, F.col("_h")).alias("firstName"),
                fake_last_name(vocab, F.col("_h")).alias("lastName"),
                address.alias("address"),
                F.date_format(dob, "yyyy-MM-dd").alias("dateOfBirth"),
            )
        )

    real = real_identities.select(*IDENTITY)
    hashed = F.xxhash64(*(F.col(c) for c in IDENTITY)).alias("_hash")
    pending = spark.range(int(n))
    done = None
    for attempt in itertools.count():
        rows = checkpointed(draw_rows(pending, attempt))
        drawn = stored(rows.select(hashed), "drawn")
        alike = real.withColumn("_hash", hashed).join(drawn, "_hash", "left_semi").select(*IDENTITY).distinct()
        clash = checkpointed(rows.join(alike, on=list(IDENTITY), how="left_semi").select("id"))
        ok = rows.join(clash, on="id", how="left_anti")
        done = ok if done is None else done.unionByName(ok)
        if clash.isEmpty():
            return done
        pending = clash

"""The daily landing job: newly landed files become that day's release, under a mapping that only grows.

Everything a day writes lies in its own ``received_day`` partition and depends
on that day's files, the starting mapping and what earlier days added to it.  A
day that is run again, or a run that goes on after a stop, therefore changes
nothing.  Several waiting days may be released in one run; the tables are the
same as after one run for each day.

* ``release``: the records with their fakes;
* ``mapping``: identities that first appeared on the day, with their fakes;
* ``report``: each file, accepted or rejected, with the reason;
* ``quarantine``: the bad records and files;
* ``drops``: records read and dropped for a missing identity part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from masquerade.functions.dates import utc_date
from masquerade.functions.fakes import Vocabulary
from masquerade.operators import pseudonymize as ps
from masquerade.operators.mapping import MAPPING_COLUMNS
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import PARTS, number_rows
from masquerade.sources import landing
from masquerade.streaming.sinks import read_or_empty

DAY = "received_day"


def _write(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def saved_fakes(mapping: DataFrame) -> DataFrame:
    """One row for each mapped identity: the fakes of its highest key version, ties to the lowest map_id."""
    first = F.min(F.struct(-F.col("key_version"), F.col("map_id"), *(F.col(f).alias(f"saved_{f}") for f in ps.FAKES)))
    return mapping.groupBy(*ps.IDENTITY).agg(first.alias("first")).select(*ps.IDENTITY, *(f"first.saved_{f}" for f in ps.FAKES))


def additions(out: str, mapping: DataFrame) -> DataFrame:
    """What the job has added to ``mapping`` so far, with the day of each row."""
    schema = StructType([*mapping.select(*MAPPING_COLUMNS).schema.fields]).add(DAY, DateType())
    return read_or_empty(mapping.sparkSession, f"{out}/mapping", schema)


def release_landed_days(files: DataFrame, mapping: DataFrame, vocab: Vocabulary, key: bytes | str, version: int, out: str,
                        first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Release the files received from ``first`` to ``last`` (UTC days, both included; default: all) to ``out``.

    Days are released in order.  ``mapping`` is the starting mapping, which is
    never written to; new rows get key version ``version``.
    """
    dated = files.withColumn(DAY, utc_date(F.col("received_at")))
    if first is not None:
        dated = dated.where(F.col(DAY) >= F.lit(first))
    if last is not None:
        dated = dated.where(F.col(DAY) <= F.lit(last))
    days = dated.select("file_id", DAY)
    parsed = stored(landing.parse_files(dated), "parsed")
    report = stored(landing.validation_report(dated, parsed), "report")
    _write(report.join(days, "file_id"), f"{out}/report")
    _write(parsed.where("reason IS NOT NULL").join(days, "file_id"), f"{out}/quarantine")

    accepted = stored(landing.accepted_records(parsed, report).join(days, "file_id"), "accepted")
    complete = ps.drop_null_identities(accepted)
    missing = F.count_if(F.col("firstName").isNull() | F.col("lastName").isNull() | F.col("address").isNull())
    _write(accepted.groupBy(DAY).agg(F.count(F.lit(1)).alias("records"), missing.alias("dropped")), f"{out}/drops")

    saved = stored(saved_fakes(mapping), "saved")
    rows = ps.with_fakes(complete, vocab, key).join(saved, list(ps.IDENTITY), "left")
    known = F.col(f"saved_{ps.FAKES[0]}").isNotNull()
    fakes = {name: F.when(known, F.col(f"saved_{f}")).otherwise(F.col(f)) for f, name in zip(ps.FAKES, ps.IDENTITY)}
    _write(rows.select(DAY, "file_id", "record_no", known.alias("saved"), *(f.alias(n) for n, f in fakes.items()),
                       "dateOfBirth"), f"{out}/release")

    before = additions(out, mapping)
    if first is None:
        before = before.limit(0)
    else:
        before = before.where(F.col(DAY) < F.lit(first))
    before = stored(before, "before")
    seen = complete.groupBy(*ps.IDENTITY).agg(F.min(DAY).alias(DAY))
    new = seen.join(saved, list(ps.IDENTITY), "left_anti").join(before, list(ps.IDENTITY), "left_anti")
    # Ids go up by day and then by a hash, so they don't depend on how many days a run takes.
    hashed = stored(new.withColumn("_hash", F.pmod(F.xxhash64(*ps.IDENTITY), F.lit(PARTS))), "new")
    numbered = number_rows(hashed, (), (DAY, "_hash", *ps.IDENTITY), "_n", "bigint", split=F.struct(DAY, "_hash"))
    base = mapping.select("map_id").union(before.select("map_id")).agg(F.coalesce(F.max("map_id"), F.lit(0))).first()[0]
    rows = ps.with_fakes(numbered, vocab, key).withColumns({
        "map_id": F.lit(base) + F.col("_n"), "key_version": F.lit(int(version)),
        "created_at": F.timestamp_seconds(F.unix_date(DAY) * 86_400)})
    _write(rows.select(*MAPPING_COLUMNS, DAY), f"{out}/mapping")

"""The pseudonymization job and its daily, partitioned variant.

Command line::

    python -m masquerade.plans.job --input LANDING_FOLDER --output RELEASE_FOLDER \\
        --vocab FAKE_VOCAB_PARQUET [--key-file FILE] [--generate N --seed S]

``--generate N`` first fills the input folder with N synthetic customers
stamped with today's load date, for trying the job without real data; it
refuses a folder that already exists, so real input is never replaced.

The key is read from ``--key-file`` or the ``MASQUERADE_KEY`` environment
variable; the job refuses to run without one.  The key pads are hidden from
plan text through ``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
import posixpath
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.dates import parse_load_date
from masquerade.functions.fakes import Vocabulary
from masquerade.operators import pseudonymize as ps
from masquerade.operators.materialize import checkpointed
from masquerade.operators.numbering import id_range, number_rows
from masquerade.plans.common import KEY_ENV
from masquerade.sources.files import RELEASE_COLUMNS, read_parquet, write_csv
from masquerade.sources.landing import read_landed_csv
from masquerade.sources.synthetic import generate_dataset

log = logging.getLogger("masquerade.job")

KEY_REDACTION = r"(?i)(0x|X')[0-9a-f]{16,}"
"""Pattern hiding long binary literals (the HMAC key pads) in plan text and column names."""


def _located(spark: SparkSession, path: str) -> tuple[str, str]:
    """The store and the absolute folder that Hadoop reads ``path`` as."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    where = hadoop.Path(path)
    # Only a relative path needs the working folder of the default store.
    base = hadoop.Path("/") if where.isAbsolute() else hadoop.FileSystem.get(conf).getWorkingDirectory()
    uri = where.makeQualified(hadoop.FileSystem.getDefaultUri(conf), base).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", posixpath.normpath("/" + uri.getPath().lstrip("/"))


def check_paths(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Refuse equal or nested input and output folders: overwriting would destroy the input."""
    (store, a), (other, b) = _located(spark, input_path), _located(spark, output_path)
    if store == other and (a == b or a.startswith(b.rstrip("/") + "/") or b.startswith(a.rstrip("/") + "/")):
        raise ValueError(f"input {input_path!r} and output {output_path!r} must not overlap")


def null_key_drops(records: DataFrame) -> DataFrame:
    """Rows per load date that a default pseudonymization drops for a NULL identity part."""
    incomplete = ~(F.col("firstName").isNotNull() & F.col("lastName").isNotNull() & F.col("address").isNotNull())
    return records.groupBy("etl_date").agg(F.sum(incomplete.cast("long")).alias("dropped"))


def run_pseudonymize_job(
    spark: SparkSession, input_path: str, output_path: str, vocab: Vocabulary, key: bytes | str
) -> int:
    """Read landed CSV, pseudonymize, overwrite ``output_path`` with the release as CSV; returns 0.

    The input is parsed and checked in full before anything is written, so a
    malformed file fails the run with the output folder untouched.
    """
    check_paths(spark, input_path, output_path)
    records = checkpointed(read_landed_csv(spark, input_path))
    dropped = sum(r["dropped"] for r in null_key_drops(records).collect())
    log.info("dropped %d rows with a NULL identity part", dropped)
    release = ps.pseudonymize(records, vocab, key=key)
    write_csv(release.select(*RELEASE_COLUMNS), output_path)
    return 0


def _as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def daily_release(records: DataFrame, vocab: Vocabulary, key: bytes | str,
                  dates: Sequence[dt.date | str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(release rows with load_date, released rows and NULL-key drops per load date) for the chosen dates."""
    if dates is not None:  # on the column as it is stored, so that the filter reaches the scan
        records = records.where(F.col("etl_date").isin(sorted({
            f"{day}/{month}/{d.year:04d}" for d in map(_as_date, dates)
            for day in (d.day, f"{d.day:02d}") for month in (d.month, f"{d.month:02d}")})))
    dated = records.withColumn("load_date", parse_load_date(F.col("etl_date")))
    complete = F.col("firstName").isNotNull() & F.col("lastName").isNotNull() & F.col("address").isNotNull()
    report = dated.groupBy("load_date").agg(
        F.sum(complete.cast("long")).alias("released"), F.sum((~complete).cast("long")).alias("dropped"))
    rows = dated.where(complete).select("load_date", "record_id", *ps.IDENTITY, "dateOfBirth")
    numbered = number_rows(rows, ("load_date", *ps.IDENTITY), ("record_id", "dateOfBirth"),
                           split=id_range("record_id"))
    faked = ps.with_fakes(numbered, vocab, key)
    release = faked.select(
        "load_date", "record_id", "rowNumber",
        *[F.col(f).alias(n) for f, n in zip(ps.FAKES, ps.IDENTITY)], "dateOfBirth",
    )
    return release, report


def write_daily_release(release: DataFrame, path: str, report: DataFrame | None = None,
                        dates: Sequence[dt.date | str] = ()) -> None:
    """Overwrite only the load-date partitions present in ``release``; other dates stay.

    With the report and the chosen ``dates`` of a rerun, those that it released
    nothing for are emptied as well.

    Each run commits its partitions atomically at the end, so a rerun after a
    stop rewrites the same dates and leaves the same table.
    """
    (
        release.hint("rebalance", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(path)
    )
    if report is not None and dates:
        empty_dates(release, report, path, dates)


def empty_dates(release: DataFrame, report: DataFrame, path: str, dates: Sequence[dt.date | str]) -> None:
    """Overwrite with no rows the partitions of those ``dates`` that a rerun released nothing for.

    :func:`write_daily_release` leaves them as they were, with the rows of the earlier run.
    """
    released = {row["load_date"] for row in report.where("released > 0").select("load_date").collect()}
    nothing = release.sparkSession.createDataFrame([], release.drop("load_date").schema).coalesce(1)
    for day in {_as_date(d) for d in dates} - released:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/load_date={day.isoformat()}")


def _key_from(args: argparse.Namespace) -> bytes:
    if args.key_file:
        with open(args.key_file, "rb") as fh:
            key = fh.read().strip()
    else:
        key = os.environ.get(KEY_ENV, "").encode("utf-8")
    if not key:
        raise SystemExit(f"no key: pass --key-file or set {KEY_ENV}")
    return key


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="masquerade", description="Pseudonymize landed customer CSV files")
    parser.add_argument("--input", "-c", required=True, help="folder of landed customer CSV files")
    parser.add_argument("--output", "-o", required=True, help="release folder, overwritten")
    parser.add_argument("--vocab", required=True, help="Parquet table of fake words (kind, pos, word)")
    parser.add_argument("--key-file", help="file holding the secret key")
    parser.add_argument("--generate", type=int, help="first write this many synthetic customers as input")
    parser.add_argument("--seed", type=int, default=0, help="seed of the synthetic customers")
    args = parser.parse_args(argv)
    key = _key_from(args)
    spark = (
        SparkSession.builder.appName("masquerade-pseudonymize")
        .config("spark.sql.redaction.string.regex", KEY_REDACTION)
        .getOrCreate()
    )
    vocab = Vocabulary.from_table(read_parquet(spark, args.vocab))
    if args.generate:
        check_paths(spark, args.input, args.output)
        generate_input(spark, vocab, args.input, args.generate, args.seed)
    return run_pseudonymize_job(spark, args.input, args.output, vocab, key)


def generate_input(spark: SparkSession, vocab: Vocabulary, path: str, n: int, seed: int) -> None:
    """Write ``n`` synthetic customers stamped with today's load date into a new folder ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        raise SystemExit(f"{path} exists; --generate only fills a new folder")
    today = dt.date.today()
    generate_dataset(spark, vocab, path, n=n, seed=seed, as_of=today, etl_date=today.strftime("%d/%m/%Y"))


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    sys.exit(main())

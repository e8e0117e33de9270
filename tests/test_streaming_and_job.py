"""Streaming restarts, exactly-once outputs and the command-line job, on rows built here.

All records below are made up for the tests.
"""

import collections
import datetime as dt
import os

import pytest

from masquerade.functions.fakes import Vocabulary
from masquerade.plans.job import daily_release, run_pseudonymize_job, write_daily_release
from masquerade.sources import landing
from masquerade.sources.files import read_csv

SCHEMA = ("record_id long, firstName string, lastName string, address string, dateOfBirth string, "
          "etl_date string, email string, phone string, retailer_id string, source_file string, "
          "loaded_at timestamp")


def rec(rid, first, day, hour=0, address="1 Elm St"):
    return (rid, first, "L", address, "1990-01-01", "01/03/2024", None, None, None, "f",
            dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc))


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_job_fails_before_writing_and_succeeds_on_good_files(spark, scratch, sf001):
    vocab = Vocabulary.from_table(spark.read.parquet(f"{sf001}/fake_vocab.parquet"))
    good = landing.HEADER + "\nA,B,\"1 Elm St\nTown, ST 00001\",1990-01-01,01/03/2024\nA,B,\"1 Elm St\nTown, ST 00001\",,01/03/2024\n,B,C,D,E\n"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(good)
    out = f"{scratch}/out"
    assert run_pseudonymize_job(spark, f"{scratch}/in", out, vocab, "k") == 0
    release = read_csv(spark, out, schema="rowNumber int, firstName string, lastName string, address string, "
                                          "dateOfBirth string").collect()
    assert sorted(r.rowNumber for r in release) == [1, 2]
    assert len({(r.firstName, r.lastName, r.address) for r in release}) == 1
    before = sorted(os.listdir(out))
    for broken in ("A,B,C\n", "A,B,C,D,\"cut off", "A,B,\"C\" ,D,E\n"):
        with open(f"{scratch}/in/b.csv", "w", encoding="utf-8") as fh:
            fh.write(f"{landing.HEADER}\n{broken}")
        with pytest.raises(Exception):
            run_pseudonymize_job(spark, f"{scratch}/in", out, vocab, "k")
        assert sorted(os.listdir(out)) == before
    with pytest.raises(ValueError):
        run_pseudonymize_job(spark, f"{scratch}/in", f"{scratch}/in/release", vocab, "k")


def test_daily_release_overwrites_only_the_dates_it_processes(spark, scratch, sf001):
    vocab = Vocabulary.from_table(spark.read.parquet(f"{sf001}/fake_vocab.parquet"))
    rows = [rec(1, "A", 2), rec(2, "A", 2), rec(3, None, 2),
            (4, "B", "L", "2 Oak", "1980-01-01", "02/03/2024", None, None, None, "f",
             dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc))]
    records = spark.createDataFrame(rows, SCHEMA)
    table = f"{scratch}/daily"
    release, report = daily_release(records, vocab, "k")
    write_daily_release(release, table)
    first = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert {r.load_date: r.dropped for r in report.collect()} == {dt.date(2024, 3, 1): 1, dt.date(2024, 3, 2): 0}
    # rerun one date only, with a changed record: the other date's rows stay as they were
    changed = records.where("record_id != 2")
    again, _ = daily_release(changed, vocab, "k", dates=["2024-03-01"])
    write_daily_release(again, table)
    second = spark.read.parquet(table).collect()
    by_date = collections.Counter(str(r.load_date) for r in second)
    assert by_date == {"2024-03-01": 1, "2024-03-02": 1}
    # a rerun that releases nothing for a date leaves no old rows there
    day = ["2024-03-01"]
    again, report = daily_release(records.where("record_id = 3"), vocab, "k", dates=day)
    write_daily_release(again, table, report, day)
    assert [str(r.load_date) for r in spark.read.parquet(table).collect()] == ["2024-03-02"]
    write_daily_release(daily_release(records, vocab, "k")[0], table)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == first

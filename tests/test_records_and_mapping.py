"""Record operators and mapping maintenance on small tables built here (all values made up)."""

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from masquerade.functions.dates import birth_date_reason, parse_load_date, whole_years
from masquerade.functions.fakes import Vocabulary
from masquerade.operators import checks, mapping, records
from masquerade.plans import quality
from masquerade.sources import landing

SCHEMA = ("record_id long, firstName string, lastName string, address string, dateOfBirth string, "
          "etl_date string, email string, phone string, retailer_id string, source_file string, "
          "loaded_at timestamp")


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_load_dates_parse_day_first(spark):
    df = spark.createDataFrame([(s,) for s in ["01/03/2024", "1/3/2024", "31/02/2024", "2024-03-01",
                                               "001/03/2024", None]], "etl_date string")
    got = [r[0] for r in df.select(parse_load_date(F.col("etl_date"))).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]


def test_birth_date_reasons(spark):
    cases = [("1990-01-01", None), (None, "missing"), ("1990-02-30", "format"), (" 1990-01-01", "format"),
             ("01/02/1990", "format"), ("2024-03-02", "future"), ("1904-02-29", None), ("1904-02-28", "too_old")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "dob string")
    got = [r[0] for r in df.select(birth_date_reason(F.col("dob"), F.lit(dt.date(2024, 2, 29)))).collect()]
    assert got == [r for _, r in cases]


def test_whole_years_counts_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2018, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2018, 3, 1)),
                                (dt.date(2000, 5, 1), dt.date(2024, 5, 1))], "b date, o date")
    assert [r[0] for r in df.select(whole_years(F.col("b"), F.col("o"))).collect()] == [17, 18, 24]


def test_latest_and_earliest_delivery_with_ties(spark):
    rows = [
        (1, "A", "B", "C", None, "01/03/2024", None, None, None, "f1", ts(2)),
        (1, "A", "B", "C2", None, "01/03/2024", None, None, None, "f2", ts(5)),
        (1, "A", "B", "C1", None, "01/03/2024", None, None, None, "f3", ts(5)),
        (2, None, "B", "C", None, "01/03/2024", None, None, None, "f1", ts(2)),
        (2, "Z", "B", "C", None, "01/03/2024", None, None, None, "f1", ts(2)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r.record_id: r for r in records.pick_delivery(df, latest=True).collect()}
    earliest = {r.record_id: r for r in records.pick_delivery(df, latest=False).collect()}
    assert latest[1].address == "C1" and latest[1].source_file == "f3"
    assert earliest[1].address == "C"
    assert latest[2].firstName is None and earliest[2].firstName is None
    changed = {r.record_id: r.changed for r in records.redelivered(df).collect()}
    assert changed == {1: ["address", "source_file"], 2: ["firstName"]}


def test_table_diff_counts_multiplicity(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("c",), (None,), (None,)], "x string")
    got = collections.Counter(tuple(r) for r in checks.table_diff(left, right).collect())
    assert got == collections.Counter([("left", "a", 1), ("left", "b", 1), ("right", "c", 1), ("right", None, 1)])


def test_sample_is_deterministic_and_near_the_rate(spark):
    df = spark.range(50_000).select((F.col("id") % 1000).alias("v"))
    a = collections.Counter(r.v for r in records.sample_rows(df, 0.01, seed=3).collect())
    b = collections.Counter(r.v for r in records.sample_rows(df.repartition(7), 0.01, seed=3).collect())
    assert a == b
    n = sum(a.values())
    assert abs(n - 500) <= 4 * (50_000 * 0.01 * 0.99) ** 0.5 + 1


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return Vocabulary.from_table(spark.read.parquet(f"{sf001}/fake_vocab.parquet"))


def test_mapping_upsert_and_rotation_are_idempotent(spark, vocab, scratch):
    start = spark.createDataFrame(
        [(10, "A", "B", "C", "fa", "fb", "fc", 1, ts(1))],
        "map_id long, firstName string, lastName string, address string, fakeFirstName string, "
        "fakeLastName string, fakeAddress string, key_version int, created_at timestamp",
    )
    path = f"{scratch}/map"
    start.write.parquet(path)
    recs = spark.createDataFrame(
        [(1, "A", "B", "C", None, "01/03/2024", None, None, None, "f", ts(2)),
         (2, "D", "E", "F", None, "01/03/2024", None, None, None, "f", ts(2)),
         (3, "G", None, "H", None, "01/03/2024", None, None, None, "f", ts(2))], SCHEMA)
    added = mapping.append_to_mapping(mapping.mapping_additions(spark.read.parquet(path), recs, vocab, "k", 2), path)
    assert added == 1
    again = mapping.append_to_mapping(mapping.mapping_additions(spark.read.parquet(path), recs, vocab, "k", 2), path)
    assert again == 0
    rotated = mapping.append_to_mapping(mapping.rotation_additions(spark.read.parquet(path), vocab, "k2", 3), path)
    assert rotated == 2
    assert mapping.append_to_mapping(mapping.rotation_additions(spark.read.parquet(path), vocab, "k2", 3), path) == 0
    final = spark.read.parquet(path).collect()
    assert len(final) == 4
    assert len({r.map_id for r in final}) == 4
    assert [r for r in final if r.map_id == 10][0].fakeFirstName == "fa"


def test_cross_source_check_counts_both_sources(spark, sf001):
    out = {tuple(r[:3]): (r.file_rows, r.table_rows, r.same_fakes)
           for r in quality.cross_source_consistency_check(spark, sf001).collect()}
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    parsed = landing.parse_files(files)
    accepted = landing.accepted_records(parsed, landing.validation_report(files, parsed)).toPandas()
    table = pd.read_parquet(f"{sf001}/customer_records.parquet")
    key = ["firstName", "lastName", "address"]
    a = accepted.dropna(subset=key).groupby(key).size()
    b = table.dropna(subset=key).groupby(key).size()
    both = a.index.intersection(b.index)
    assert set(out) == set(both)
    assert all(out[k] == (a[k], b[k], True) for k in both)

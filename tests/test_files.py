"""CSV and Parquet folders, views and the command-line job, on files written here.

Names and addresses below are made up for the tests.
"""

import csv
import glob
import io
import os

import pytest

from masquerade.operators.checks import table_diff
from masquerade.plans.common import job_key, next_key
from masquerade.plans.job import check_paths
from masquerade.sources.files import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    export_parquet,
    land_records,
    read_csv,
    write_csv,
)

AWKWARD = [
    ("comma, inside", 'quote "here"', "back\\slash", "1990-01-01", "01/03/2024"),
    ("line\nfeed", "crlf\r\nvalue", "  padded  ", "1990-01-02", "01/03/2024"),
    ("Zoë", "Ñandú", "東京", None, "1/3/2024"),
    ('"', '""', ",", "x" * 3000, "01/03/2024"),
]


def test_awkward_values_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, CUSTOMER_SCHEMA)
    write_csv(df, f"{scratch}/out")
    assert table_diff(df, read_csv(spark, f"{scratch}/out")).count() == 0


def test_empty_string_reads_as_null_unless_a_token_is_set(spark, scratch):
    df = spark.createDataFrame([("", None, "a", "b", "c")], CUSTOMER_SCHEMA)
    write_csv(df, f"{scratch}/plain")
    assert read_csv(spark, f"{scratch}/plain").first()[:2] == (None, None)
    write_csv(df, f"{scratch}/token", null_token="\\N")
    assert read_csv(spark, f"{scratch}/token", null_token="\\N").first()[:2] == ("", None)


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.mark.parametrize(
    "body",
    [
        "firstName,lastName,address,dateOfBirth,etl_date\na,b,c,d\n",
        "firstName,lastName,address,dateOfBirth,etl_date\na,b,c,d,e,f\n",
        "lastName,firstName,address,dateOfBirth,etl_date\na,b,c,d,e\n",
    ],
)
def test_malformed_csv_fails_the_read(spark, scratch, body):
    write_text(f"{scratch}/bad/part.csv", body)
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad").collect()


def test_record_cap_and_header_in_every_file(spark, scratch):
    rows = [(f"n{i}", "l", "a", "d", "e") for i in range(250)]
    write_csv(spark.createDataFrame(rows, CUSTOMER_SCHEMA).coalesce(1), f"{scratch}/cap", 100)
    files = sorted(glob.glob(f"{scratch}/cap/*.csv"))
    assert len(files) == 3
    for name in files:
        with open(name, encoding="utf-8") as fh:
            assert fh.readline().strip() == ",".join(CUSTOMER_COLUMNS)
    assert read_csv(spark, f"{scratch}/cap").count() == 250


def test_second_write_replaces_the_folder(spark, scratch):
    write_csv(spark.createDataFrame([("old", "l", "a", "d", "e")], CUSTOMER_SCHEMA), f"{scratch}/o")
    write_csv(spark.createDataFrame([("new", "l", "a", "d", "e")], CUSTOMER_SCHEMA), f"{scratch}/o")
    assert [r.firstName for r in read_csv(spark, f"{scratch}/o").collect()] == ["new"]


def test_land_records_orders_columns_and_stamps_the_day(spark, scratch):
    rows = [{"dateOfBirth": "2000-01-01", "address": "A", "lastName": "L", "firstName": "F"},
            {"firstName": None, "lastName": "L2", "address": "A2", "dateOfBirth": None}]
    out = land_records(spark, rows, f"{scratch}/landed", "2024-03-05")
    assert out.columns == list(CUSTOMER_COLUMNS)
    assert sorted(out.collect(), key=lambda r: r.lastName) == [
        ("F", "L", "A", "2000-01-01", "05/03/2024"),
        (None, "L2", "A2", None, "05/03/2024"),
    ]


def test_parquet_export_is_flat_capped_and_needs_etl_date(spark, scratch):
    rows = [(f"n{i}", "l", "a", "d", f"0{1 + i % 3}/03/2024") for i in range(30)]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    assert export_parquet(df, f"{scratch}/pq", max_records_per_file=4) == 0
    assert not [d for d in os.listdir(f"{scratch}/pq") if os.path.isdir(f"{scratch}/pq/{d}")]
    assert table_diff(df, spark.read.parquet(f"{scratch}/pq")).count() == 0
    for name in glob.glob(f"{scratch}/pq/*.parquet"):
        assert spark.read.parquet(name).count() <= 4
    with pytest.raises(ValueError):
        export_parquet(df.drop("etl_date"), f"{scratch}/pq2")
    assert not os.path.exists(f"{scratch}/pq2")


def test_job_refuses_overlapping_paths(spark):
    for one, other in (("/data/in", "/data/in/"), ("file:/data/in", "/data/in/out"), ("/data", "/data/in"),
                       ("/data/in", "/data/out/../in"), (f"{os.getcwd()}/in", "in")):
        with pytest.raises(ValueError):
            check_paths(spark, one, other)
    check_paths(spark, "/data/in", "/data/out")
    check_paths(spark, "hdfs://one/in", "hdfs://two/in")
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://one")
    try:
        with pytest.raises(ValueError):
            check_paths(spark, "hdfs://one/in", "/in")
    finally:
        conf.set("fs.defaultFS", before)


def test_jobs_refuse_to_run_without_a_key(spark, monkeypatch):
    monkeypatch.delenv("MASQUERADE_KEY")
    with pytest.raises(RuntimeError, match="no key"):
        job_key(spark)
    monkeypatch.setenv("MASQUERADE_KEY", "one")
    monkeypatch.setenv("MASQUERADE_NEXT_KEY", "one")
    with pytest.raises(RuntimeError, match="equals"):
        next_key(spark)


def test_python_csv_reads_what_the_writer_wrote(spark, scratch):
    df = spark.createDataFrame(AWKWARD, CUSTOMER_SCHEMA)
    write_csv(df.coalesce(1), f"{scratch}/py")
    (name,) = glob.glob(f"{scratch}/py/*.csv")
    with open(name, encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(io.StringIO(fh.read())))
    assert rows[0] == list(CUSTOMER_COLUMNS)
    assert [tuple(v or None for v in r) for r in rows[1:]] == [tuple(v for v in r) for r in AWKWARD]

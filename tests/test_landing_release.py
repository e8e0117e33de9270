"""The daily landing release: one run a day, one run for all days, and runs repeated after a stop."""

import datetime as dt
import os

import pytest

from masquerade.functions.fakes import Vocabulary
from masquerade.plans import landing_release as lr

HEADER = "firstName,lastName,address,dateOfBirth,etl_date\n"
FILES = [  # made-up files: (file_id, received_at, body)
    (1, dt.datetime(2024, 3, 1, 9), HEADER + "Ann,Lee,1 A St,1990-01-01,01/03/2024\nNew,Comer,2 B St,,01/03/2024\n,Gone,3 C St,,01/03/2024\n"),
    (2, dt.datetime(2024, 3, 1, 23, 59), HEADER + "Two,Versions,4 D St,,01/03/2024\n"),
    (3, dt.datetime(2024, 3, 2), HEADER + "New,Comer,2 B St,1980-05-05,02/03/2024\nLater,One,5 E St,,02/03/2024\nNew,Comer,2 B St,,02/03/2024\n"),
    (4, dt.datetime(2024, 3, 2, 5), HEADER + "Bad,Quote,\"6 F St,,02/03/2024\n"),
    (5, dt.datetime(2024, 3, 4), HEADER + "Later,One,5 E St,,04/03/2024\nLast,One,7 G St,,04/03/2024\n"),
]
MAPPING = [  # made-up saved rows
    (7, "Ann", "Lee", "1 A St", "Fay", "Kew", "9 Z St", 1), (9, "Two", "Versions", "4 D St", "Old", "Old", "Old", 1),
    (12, "Two", "Versions", "4 D St", "High", "Higher", "Late", 2), (11, "Two", "Versions", "4 D St", "Eva", "Won", "8 Y St", 2),
]


@pytest.fixture()
def inputs(spark):
    files = spark.createDataFrame([(i, f"f{i}.csv", None, at, body) for i, at, body in FILES],
                                  "file_id long, file_name string, declared_rows int, received_at timestamp, body string")
    mapping = spark.createDataFrame([(*m, dt.datetime(2024, 1, 1)) for m in MAPPING],
                                    "map_id long, firstName string, lastName string, address string, fakeFirstName string, "
                                    "fakeLastName string, fakeAddress string, key_version int, created_at timestamp")
    vocab = Vocabulary.from_table(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/fake_vocab.parquet"))
    return files, mapping, vocab, "made-up key", 2


def tables(spark, out):
    return {name: sorted((str(r) for r in spark.read.parquet(f"{out}/{name}").collect()))
            for name in ("release", "mapping", "report", "quarantine", "drops")}


def test_days_keep_everybodys_fakes_however_they_are_run(spark, scratch, inputs):
    lr.release_landed_days(*inputs, f"{scratch}/all")
    for day in (1, 2, 4, 1):  # one again, as after a stop
        at = dt.date(2024, 3, day)
        lr.release_landed_days(*inputs, f"{scratch}/daily", at, at)
    assert tables(spark, f"{scratch}/all") == tables(spark, f"{scratch}/daily")

    rows = {(r.file_id, r.record_no): r for r in spark.read.parquet(f"{scratch}/all/release").collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (5, 1), (5, 2)]
    assert [rows[k].saved for k in sorted(rows)] == [True, False, True] + [False] * 5
    fakes = {k: (r.firstName, r.lastName, r.address) for k, r in rows.items()}
    assert fakes[1, 1] == ("Fay", "Kew", "9 Z St") and fakes[2, 1] == ("Eva", "Won", "8 Y St")
    assert fakes[1, 2] == fakes[3, 1] == fakes[3, 3] and fakes[3, 2] == fakes[5, 1] and len(set(fakes.values())) == 5

    added = spark.read.parquet(f"{scratch}/all/mapping").orderBy("map_id").collect()
    assert [(r.map_id, r.lastName, r.received_day.day) for r in added] == [(13, "Comer", 1), (14, "One", 2), (15, "One", 4)]
    assert {(r.fakeFirstName, r.fakeLastName, r.fakeAddress) for r in added} == {fakes[1, 2], fakes[3, 2], fakes[5, 2]}
    drops = {r.received_day.day: (r.records, r.dropped) for r in spark.read.parquet(f"{scratch}/all/drops").collect()}
    assert drops == {1: (4, 1), 2: (3, 0), 4: (2, 0)}
    assert [r.reason for r in spark.read.parquet(f"{scratch}/all/quarantine").collect()] == ["quoting"]

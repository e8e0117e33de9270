"""Reports over a few records whose results are worked out by hand.

All people, shops and fakes below are made up for the tests.
"""

import datetime as dt

import pytest

from masquerade.operators import checks
from masquerade.plans import  release

ELM, OAK = "1 Elm St\nTown, OH 44101", "2 Oak St\nTown, OH 44101"
ANN, SMALL_ANN, BOB, POE = ("Ann", "Lee", ELM), ("ann", "Lee", ELM), ("Bob", "Ray", OAK), ("", "Poe", "nowhere")
FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
RECORD = ("record_id long, firstName string, lastName string, address string, dateOfBirth string, etl_date string, "
          "email string, phone string, retailer_id string, source_file string, loaded_at timestamp")


def at(day, hour, minute=0):
    """A time in March 2024, given in UTC, as Spark hands it to Python: local and without a zone."""
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)


def record(number, person, born, etl_date, retailer, loaded):
    return (number, *person, born, etl_date, f"{number}@mail.example", None, retailer, "a.csv", loaded)


RECORDS = [
    record(1, ANN, "1990-05-10", "01/03/2024", "r1", at(1, 10)),
    record(1, ANN, "1990-05-10", "01/03/2024", "r1", at(1, 10)),
    record(2, ANN, "1990-05-10", "2/3/2024", "r1", at(4, 0)),
    record(3, SMALL_ANN, "1990-05-10", "02/03/2024", "r2", at(2, 9)),
    record(4, BOB, "2010-03-03", "02/03/2024", None, at(3, 23, 59)),
    record(5, ("Cat", None, OAK), None, "01/03/2024", "r1", at(1, 12)),
    record(6, POE, None, "01/03/2024", "r1", at(1, 13)),
]
RETAILERS = [(" r1 ", "Shop B"), ("r1", "Shop A"), ("r3", "Shop C"), ("r4", None), ("r4", None)]
ONE, TWO = ("Fa", "Fb", "Fc"), ("Ga", "Gb", "Gc")
MAPPING = [
    (1, *ANN, *ONE, 1, at(1, 0)),
    (2, *ANN, *TWO, 2, at(1, 0)),
    (3, "Old", "Person", "x", *TWO, 2, at(1, 0)),
    (4, *BOB, *TWO, 1, at(1, 0)),
]
MAPPED = ("map_id long, firstName string, lastName string, address string, fakeFirstName string, "
          "fakeLastName string, fakeAddress string, key_version int, created_at timestamp")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    spark.createDataFrame(RECORDS, RECORD).write.parquet(f"{path}/customer_records.parquet")
    spark.createDataFrame(RETAILERS, "RetailerID string, RetailerName string").write.parquet(f"{path}/retailers.parquet")
    spark.createDataFrame(MAPPING, MAPPED).write.parquet(f"{path}/pseudonym_map.parquet")
    return path


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_planted_collision_is_found(spark):
    mapping = spark.createDataFrame([*MAPPING, (5, *ANN, *ONE, 3, at(1, 0))], MAPPED)
    assert rows(checks.fake_collisions(mapping)) == [(*TWO, 3)]


def test_planted_leaks_are_counted(spark):
    released = [(1, *ANN, "1990-05-10"), (1, "Fa", "Fb", OAK, None), (1, "4@mail.example", "Fb", "Fc", None),
                (2, "4@mail.example", "Fb", "Fc", None), (2, *ONE, None)]
    table = spark.createDataFrame(
        released, "rowNumber int, firstName string, lastName string, address string, dateOfBirth string")
    leaks = checks.release_leaks(spark.createDataFrame(RECORDS, RECORD), table)
    assert rows(leaks) == [("address", 2), ("contact", 2), ("identity", 1)]


def test_arriving_deliveries_merge_into_the_current_table(spark, scratch):
    start = [record(1, ANN, None, "01/03/2024", "r1", at(1, 10)), record(2, BOB, None, "01/03/2024", "r1", at(5, 0))]
    arriving = [record(1, SMALL_ANN, None, "02/03/2024", "r1", at(2, 10)), record(2, POE, None, "02/03/2024", "r1", at(2, 0)),
                record(3, POE, None, "02/03/2024", "r1", at(2, 0))]
    release.upsert_current(spark, spark.createDataFrame(start, RECORD), f"{scratch}/one")
    merged = release.upsert_current(spark, spark.createDataFrame(arriving, RECORD), f"{scratch}/two", f"{scratch}/one")
    assert rows(merged) == sorted([arriving[0], start[1], arriving[2]], key=repr)


def test_records_of_a_hot_person_are_split_in_the_mapping_join(spark, scratch):
    people = [ANN if i % 3 == 0 else (f"P{i}", "Lee", ELM) for i in range(6000)]
    table = spark.createDataFrame([record(i, p, None, "01/03/2024", None, at(1, 0)) for i, p in enumerate(people)], RECORD)
    table.repartition(8).write.parquet(f"{scratch}/customer_records.parquet")
    saved = [(i, *p, *ONE, 1, at(1, 0)) for i, p in enumerate(sorted(set(people)))]
    spark.createDataFrame(saved, MAPPED).write.parquet(f"{scratch}/pseudonym_map.parquet")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        joined = release.apply_mapping(spark, scratch)
        assert len(joined.collect()) == len(people)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

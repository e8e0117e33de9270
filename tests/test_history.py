"""The record history against one that is worked out row by row."""

import datetime as dt
import random

import duckdb

from masquerade.operators import history
from masquerade.operators.lookup import likely_among
from masquerade.plans.registers_sql import RECORD_HISTORY_SQL

COLUMNS = ["record_id", *history.VALUES, "source_file", "loaded_at"]
SCHEMA = ", ".join(f"{c} {'long' if c == 'record_id' else 'timestamp' if c == 'loaded_at' else 'string'}" for c in COLUMNS)


def by_hand(rows):
    """Versions of (record_id, *values, source_file, loaded_at) rows, in plain Python."""
    first = {}
    for row in sorted(rows, key=lambda r: [(v is not None, (v or "").encode()) for v in r[1:-1]]):
        first.setdefault((row[0], row[-1]), row)
    versions = []
    for key in sorted(first):
        record, values, at = key[0], tuple(first[key][1:9]), key[1]
        if versions and versions[-1][0] == record:
            if versions[-1][2:10] == values:
                continue
            versions[-1] = (*versions[-1][:11], at)
            versions.append((record, versions[-1][1] + 1, *values, at, None))
        else:
            versions.append((record, 1, *values, at, None))
    return versions


def made_up_rows():
    draw = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(400):
        values = [draw.choice(["Ann", "ann", "", None])] + [draw.choice(["same", None])] * 2 + ["same"] * 5
        at = start + dt.timedelta(hours=draw.randrange(0, 96, 8))
        rows.append((draw.randrange(12), *values, draw.choice(["f1", "f2"]), at))
    return rows + rows[:20]


def as_rows(table):
    columns = ["record_id", "version", *history.VALUES, "valid_from", "valid_to"]
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=lambda r: r[:2])


def test_history_equals_one_by_hand_and_merging_again_changes_nothing(spark, scratch):
    rows = made_up_rows()
    records = spark.createDataFrame(rows, SCHEMA)
    days = history.arrival_days(records)
    assert days == [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
    for day in days[:3]:
        history.merge_day(records, f"{scratch}/history", day)
    upto = [r for r in rows if r[-1] < dt.datetime(2024, 3, 4)]
    assert as_rows(history.read_history(spark, f"{scratch}/history")) == by_hand(upto)
    for day in (days[2], days[3], days[0], days[3]):
        history.merge_day(records, f"{scratch}/history", day)
    assert as_rows(history.read_history(spark, f"{scratch}/history")) == by_hand(rows)


def test_merging_several_days_gives_the_same_history_and_reads_the_records_once_a_group(spark, scratch, monkeypatch):
    no_id = (None, "Ann", *["same"] * 7, "f1")
    rows = made_up_rows() + [(*no_id, dt.datetime(2024, 3, d)) for d in (1, 2, 2, 4)] + [(7, *no_id[1:], None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    days = history.arrival_days(records)
    for day in days:
        history.merge_day(records, f"{scratch}/one", day)

    merged, merge_day = [], history.merge_day

    def watched(arrived, path, day, before):
        merged.append(day)
        assert not {*arrived.inputFiles()} & {*records.inputFiles()}
        merge_day(arrived, path, day, before)

    monkeypatch.setattr(history, "merge_day", watched)
    history.merge_days(records, f"{scratch}/many", days)
    history.merge_days(records, f"{scratch}/many", days[2:])
    assert merged == days + days[2:]
    one, many = (history.read_history(spark, f"{scratch}/{name}") for name in ("one", "many"))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_reference_sql_equals_the_history_by_hand(spark):
    rows = made_up_rows()
    customer_records = spark.createDataFrame(rows, SCHEMA).toPandas()  # named as in the SQL
    found = duckdb.sql(RECORD_HISTORY_SQL).fetchall()
    assert len(customer_records) == len(rows)
    assert sorted(found, key=lambda r: r[:2]) == by_hand(rows)


def test_lookup_keeps_all_wanted_keys_few_others_and_moves_no_rows(spark):
    table = spark.range(200_000).selectExpr("id AS record_id", "id % 7 AS value")
    found = likely_among(table, spark.range(0, 400_000, 100).toDF("record_id"), "record_id")
    ids = {r.record_id for r in found.collect()}
    assert ids >= set(range(0, 200_000, 100)) and len(ids) < 4_000
    assert found.columns == table.columns
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

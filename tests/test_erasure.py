"""Erasure on small made-up tables: every spelling goes, everybody else stays as they were."""

import pytest

from masquerade.operators import erasure

PERSON = "firstName string, lastName string, address string"


def rows_of(spark, path):
    return sorted(map(str, (tuple(r) for r in spark.read.parquet(path).collect())))


def test_every_spelling_is_erased_and_counted(spark, scratch):
    asked = [("Zoë", "Lee", "1 A St, X, AL 10000"), ("Never", "Seen", "9 Z St"), (None, "Lee", "1 A St"), ("ZOË ", "lee", "1 A St X AL 10000")]
    records = [(1, "zoë", "LEE", "1 A St\nX, AL 10000"), (1, "Moved", "Away", "2 B St"), (2, "Moved", "Away", "2 B St"),
               (2, "Moved", "Away", "2 B St"), (3, None, "Lee", "1 A St, X, AL 10000"), (4, "Zoë", "Lee ", "1  A St, X, AL 10000"),
               (None, "No", "Id", "")]
    files = [(7, 1, "Zoë", "Lee", "1 A St, X, AL 10000")] * 2 + [(7, 2, "Other", "One", None)]
    mapping = [(5, "Zoë", "Lee", "1 A St, X, AL 10000", 1), (6, "Moved", "Away", "2 B St", 2)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (asked, PERSON), (records, f"record_id long, {PERSON}"), (files, f"file_id long, record_no int, {PERSON}"),
        (mapping, f"map_id long, {PERSON}, key_version int"))]
    requests = erasure.normal_identities(tables[0])
    receipts = {tuple(r) for r in erasure.erase(requests, *tables[1:], scratch + "/out").collect()}
    assert receipts == {("zoë", "lee", "1 a st x al 10000", 2, 2, 1), ("never", "seen", "9 z st", 0, 0, 0)}
    assert rows_of(spark, f"{scratch}/out/records") == sorted(map(str, [*records[2:5], records[6]]))
    assert rows_of(spark, f"{scratch}/out/file_records") == [str(files[2])]
    assert rows_of(spark, f"{scratch}/out/mapping") == [str(mapping[1])]


def test_each_table_is_searched_once_before_and_once_after_and_a_leftover_fails(spark, scratch, monkeypatch):
    people = spark.createDataFrame([(1, "Zoë", "Lee", "1 A St"), (1, "Zoë", "Lee", "1 A St"), (None, None, "Lee", "1 A St")],
                                   f"record_id long, {PERSON}")
    requests = erasure.normal_identities(people)
    searched, normalized = [], erasure._normalized
    monkeypatch.setattr(erasure, "_normalized", lambda table: searched.append(table) or normalized(table))
    receipts = erasure.erase(requests, people, people, people, f"{scratch}/out").collect()
    assert [tuple(r) for r in receipts] == [("zoë", "lee", "1 a st", 1, 2, 2)]
    assert len(searched) == 6
    assert rows_of(spark, f"{scratch}/out/records") == [str((None, None, "Lee", "1 A St"))]

    monkeypatch.setattr(erasure, "without_requested", lambda table, asked: table)
    with pytest.raises(RuntimeError, match="file_records still hold"):
        erasure.erase(requests, people, people, people, f"{scratch}/kept")

"""The landed-file parser against Python's csv module and hand-written bodies.

Every body below is made up for the tests, including the broken ones.
"""

import csv
import io
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from masquerade.sources import landing

HEADER = landing.HEADER + "\n"


def field(value):
    if value is None:
        return ""
    if any(c in value for c in ',"\r\n') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


def body_of(rows, newline="\n", bom=False, final=True):
    lines = [",".join(field(v) for v in r) for r in rows]
    text = newline.join([landing.HEADER, *lines]) + (newline if final else "")
    return ("﻿" if bom else "") + text


def split(body):
    """The file's reason and its records."""
    records = list(landing.split_csv(body))
    reasons = {why for _, _, why in records}
    return next((r for r in ("header", "quoting", "field_count") if r in reasons), ""), records


values = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\ré')), max_size=6))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(values, values, values, values, values), max_size=6),
       st.sampled_from(["\n", "\r\n"]), st.booleans(), st.booleans())
def test_split_matches_written_rows(rows, newline, bom, final):
    reason, records = split(body_of(rows, newline, bom, final))
    assert reason == ""
    assert [tuple(f) for _, f, _ in records] == [tuple(r) for r in rows]


def test_split_agrees_with_python_csv_on_random_files():
    rng = random.Random(5)
    alphabet = ["a", "b", " ", ",", '"', "\n", "\r\n", "é"]
    for _ in range(200):
        rows = [tuple("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 5))) for _ in range(5))
                for _ in range(rng.randint(0, 5))]
        text = body_of(rows)
        expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
        _, records = split(text)
        assert [list(f) for _, f, _ in records] == expected


@pytest.mark.parametrize(
    "body, reason",
    [
        ("lastName,firstName,address,dateOfBirth,etl_date\na,b,c,d,e\n", "header"),
        ("a,b,c,d,e\n", "header"),
        (HEADER + 'a,b,"c,d,e\nf,g,h,i,j\n', "quoting"),
        (HEADER + 'a,b,"c"x,d,e\n', "quoting"),
        (HEADER + "a,b,c,d\n", "field_count"),
        (HEADER + "a,b,c,d,e,f\nx,\"unclosed\n", "quoting"),
        (HEADER + "a,b,c,d,e\n", ""),
        ("﻿" + HEADER.replace("\n", "\r\n") + 'a,b,"x\r\ny",d,e\r\n', ""),
    ],
)
def test_file_reasons(body, reason):
    assert split(body)[0] == reason


def test_quoting_error_absorbs_the_rest_of_the_file():
    _, records = split(HEADER + "a,b,c,d,e\nf,g,\"h,i,j\nk,l,m,n,o\n")
    assert [(no, why) for no, _, why in records] == [(1, None), (2, "quoting")]


def test_crlf_inside_quotes_is_kept():
    _, records = split(HEADER.replace("\n", "\r\n") + 'a,b,"1 St\r\nTown, ST 00000",d,e\r\n')
    assert records[0][1][2] == "1 St\r\nTown, ST 00000"


def test_parse_report_and_accepted_records(spark):
    files = spark.createDataFrame(
        [
            (1, "ok.csv", 2, HEADER + "a,b,c,1990-01-01,01/03/2024\na,b,c,1990-01-01,01/03/2024\n"),
            (2, "head.csv", None, "x\n"),
            (3, "quote.csv", 5, HEADER + 'a,b,"c,d,e\n'),
            (4, "count.csv", None, HEADER + "a,b,c\n"),
            (5, "empty.csv", 0, HEADER),
        ],
        "file_id long, file_name string, declared_rows int, body string",
    )
    parsed = landing.parse_files(files)
    report = {r.file_id: (r.status, r.reason, r.records) for r in landing.validation_report(files, parsed).collect()}
    assert report == {
        1: ("accepted", None, 2),
        2: ("rejected", "header", None),
        3: ("rejected", "quoting", None),
        4: ("rejected", "field_count", None),
        5: ("accepted", None, 0),
    }
    accepted = landing.accepted_records(parsed, landing.validation_report(files, parsed))
    assert accepted.count() == 2
    checks = {r.file_id: r.status for r in landing.declared_count_check(
        landing.validation_report(files, parsed)).collect()}
    assert checks == {1: "match", 5: "match"}


def land(folder, **bodies):
    os.makedirs(folder)
    for name, body in bodies.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return folder


ODD_ROWS = [("a", None, "x\r\ny", 'say ""hi"", "you"', "01/03/2024"), ("", " b ", "c\nd", None, None),
            landing.HEADER.split(","), ("a", "b", "1 St\n\nTown", "1990-01-01", "01/03\n/2024"), ("é", ",", "\\", "1", "2"), ("é", ",", "\\", "1", "2")]


def test_folder_keeps_values_as_written(spark, scratch):
    folder = land(f"{scratch}/land", lf=body_of(ODD_ROWS), crlf=body_of(ODD_ROWS, "\r\n", bom=True),
                  open=body_of(ODD_ROWS, final=False), none=HEADER)
    found = [tuple(r) for r in landing.read_landed_csv(spark, folder).collect()]
    key = repr
    assert sorted(found, key=key) == sorted([tuple(r) for r in ODD_ROWS] * 3, key=key)


@pytest.mark.parametrize("body", [
    HEADER + "a,b,c\n",
    HEADER + "a,b,c,d,e,f\n",
    HEADER + 'a,b,"c,d,e\nf,g,h,i,j\n',
    HEADER + 'a,b,"c"x,d,e\n',
    HEADER + 'a,b,c,d,"e\nf,g,h,i,j\n',
    HEADER + 'a,b,c,d,"e',
    HEADER + 'a,b,"c" ,d,e\n',
    HEADER + "a,b,c,d,e\n\n",
    "lastName,firstName,address,dateOfBirth,etl_date\na,b,c,d,e\n",
    "a,b,c,d,e\n",
])
def test_folder_with_a_bad_file_fails(spark, scratch, body):
    folder = land(f"{scratch}/bad", good=HEADER + "a,b,c,d,e\n", bad=body)
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        landing.read_landed_csv(spark, folder).collect()

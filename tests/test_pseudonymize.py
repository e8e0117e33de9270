"""The pseudonymization rules, one by one, on small tables built here.

All names, addresses and dates below are made up for the tests.
"""

import collections
import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from masquerade.functions.fakes import Vocabulary
from masquerade.functions.keyed import (
    encode_fields,
    hmac_hex,
    key_pads,
    python_encode_fields,
    python_hmac_hex,
)
from masquerade.operators import pseudonymize as ps
from masquerade.plans.job import KEY_REDACTION

KEY = "test-key"
SCHEMA = "firstName string, lastName string, address string, dateOfBirth string"
ADDRESS_SHAPE = re.compile(
    r"^[1-9][0-9]{0,4} \S+ \S+( (Apt\. |Suite )[0-9]{3})?\n\S+, [A-Z]{2} [0-9]{5}$"
)


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return Vocabulary.from_table(spark.read.parquet(os.path.join(sf001, "fake_vocab.parquet")))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def release(spark, vocab, rows, **kw):
    kw.setdefault("key", KEY)
    return ps.pseudonymize(frame(spark, rows), vocab, **kw).collect()


def test_repeated_people_keep_one_fake_and_number_rows(spark, vocab):
    rows = [
        ("Ann", "Ray", "1 Elm St, Town, ST 00001", "1990-01-01"),
        ("Bo", "Dee", "2 Oak Ave, City, ST 00002", "1980-02-02"),
        ("Bo", "Dee", "2 Oak Ave, City, ST 00002", "1980-02-02"),
        ("Cy", "Fox", "3 Pine Rd\nVille, ST 00003", "1970-03-03"),
        ("Cy", "Fox", "3 Pine Rd\nVille, ST 00003", "1970-03-03"),
        ("Cy", "Fox", "3 Pine Rd\nVille, ST 00003", "1970-03-03"),
    ]
    out = release(spark, vocab, rows)
    assert len(out) == 6
    by_fake = collections.defaultdict(list)
    for r in out:
        by_fake[(r.firstName, r.lastName, r.address)].append(r.rowNumber)
    assert sorted(sorted(v) for v in by_fake.values()) == [[1], [1, 2], [1, 2, 3]]
    assert all(ADDRESS_SHAPE.match(r.address) for r in out)
    assert {r.firstName for r in out} <= set(vocab.words["first_name"])


def test_identity_is_the_exact_triple(spark, vocab):
    rows = [
        ("Ann", "Ray", "1 Elm St", "1990-01-01"),
        ("ann", "Ray", "1 Elm St", "1990-01-01"),
        ("Ann ", "Ray", "1 Elm St", "1990-01-01"),
        ("ab", "c", "9 Same St", "1990-01-01"),
        ("a", "bc", "9 Same St", "1990-01-01"),
    ]
    out = release(spark, vocab, rows)
    assert len({(r.firstName, r.lastName, r.address) for r in out}) == 5
    assert all(r.rowNumber == 1 for r in out)


def test_two_birth_dates_one_fake_both_dates_kept(spark, vocab):
    rows = [("Di", "Gale", "4 Ash Ct", "1960-01-01"), ("Di", "Gale", "4 Ash Ct", "1961-01-01")]
    out = release(spark, vocab, rows)
    assert len({(r.firstName, r.lastName, r.address) for r in out}) == 1
    assert sorted((r.rowNumber, r.dateOfBirth) for r in out) == [(1, "1960-01-01"), (2, "1961-01-01")]


def test_shared_surname_and_address_get_unrelated_fakes(spark, vocab):
    people = [(f"P{i}", "Same", "5 Shared Way", "1990-01-01") for i in range(40)]
    out = release(spark, vocab, people)
    assert len({r.lastName for r in out}) > 10
    assert len({r.address for r in out}) == 40


def test_null_keys_drop_by_default_and_keep_on_request(spark, vocab):
    rows = [
        (None, "Ray", "1 Elm St", "1990-01-01"),
        ("Ann", None, "1 Elm St", "1990-01-01"),
        ("Ann", "Ray", None, "1990-01-01"),
        ("", "Ray", "1 Elm St", None),
        ("Ann", "Ray", "1 Elm St", None),
    ]
    dropped = release(spark, vocab, rows)
    assert len(dropped) == 2
    assert {r.dateOfBirth for r in dropped} == {None}
    kept = release(spark, vocab, rows, null_keys="keep")
    assert len(kept) == 5
    assert sum(r.firstName is None for r in kept) == 1
    assert sum(r.lastName is None for r in kept) == 1
    assert sum(r.address is None for r in kept) == 1


def test_output_columns_and_empty_input(spark, vocab):
    wide = frame(spark, [("A", "B", "C", "2000-01-01")]).withColumn("email", F.lit("a@b.test"))
    out = ps.pseudonymize(wide, vocab, key=KEY)
    assert out.columns == ["rowNumber", "firstName", "lastName", "address", "dateOfBirth"]
    empty = ps.pseudonymize(frame(spark, []), vocab, key=KEY)
    assert empty.count() == 0
    assert empty.columns == out.columns


def test_runs_without_key_differ_and_keyed_runs_agree(spark, vocab):
    rows = [(f"N{i}", "L", "A", "2000-01-01") for i in range(20)]
    a = {r.firstName for r in release(spark, vocab, rows, key=None)}
    b = {r.firstName for r in release(spark, vocab, rows, key=None)}
    assert a != b
    assert release(spark, vocab, rows) == release(spark, vocab, rows)


def test_keep_may_not_name_identity_columns(spark, vocab):
    with pytest.raises(ValueError):
        ps.pseudonymize(frame(spark, []), vocab, key=KEY, keep=("address",))


def test_column_hmac_matches_python_hmac(spark):
    values = [("Zoë", "Ñandú", "1 Rue\r\nVille"), ("", "x", None)]
    df = spark.createDataFrame(values, "f string, l string, a string")
    msg = F.concat(F.lit("identity|"), encode_fields(F.col("f"), F.col("l"), F.col("a")))
    got = [r[0] for r in df.select(hmac_hex(KEY, msg)).collect()]
    want = [python_hmac_hex(KEY, "identity|" + python_encode_fields(*v)) for v in values]
    assert got == want


def test_mapping_route_equals_direct_release(spark, vocab):
    rows = [(f"N{i % 7}", f"L{i % 3}", "A", f"19{50 + i % 5}-01-01") for i in range(60)]
    df = frame(spark, rows)
    mapping = ps.build_mapping(df, vocab, KEY)
    direct = ps.pseudonymize(df, vocab, key=KEY).collect()
    joined = ps.pseudonymize_with_mapping(df, mapping).collect()
    assert collections.Counter(direct) == collections.Counter(joined)


def test_same_result_under_any_partitioning(spark, vocab):
    rows = [(f"N{i % 11}", "L", f"A{i % 4}", f"19{50 + i % 9}-01-01") for i in range(300)]
    one = ps.pseudonymize(frame(spark, rows).coalesce(1), vocab, key=KEY).collect()
    many = ps.pseudonymize(frame(spark, rows).repartition(13), vocab, key=KEY).collect()
    assert collections.Counter(one) == collections.Counter(many)


def test_fake_words_spread_evenly(spark, vocab):
    ids = spark.range(100_000).select(
        F.concat(F.lit("N"), F.col("id").cast("string")).alias("firstName"),
        F.lit("L").alias("lastName"),
        F.lit("A").alias("address"),
    )
    shares = ps.with_fakes(ids, vocab, KEY).groupBy("fakeFirstName").count().collect()
    assert len(shares) == 256
    expected = 100_000 / 256
    assert all(0.5 * expected <= r["count"] <= 1.5 * expected for r in shares)


def test_digest_is_computed_once_per_row(spark, vocab):
    plan = ps.with_fakes(frame(spark, []), vocab, KEY)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sha2(") == 2


def test_release_plan_has_no_python_row_udf(spark, vocab):
    out = ps.pseudonymize(frame(spark, [("A", "B", "C", None)]), vocab, key=KEY)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_key_pads_are_hidden_from_plan_text(spark, vocab):
    spark.conf.set("spark.sql.redaction.string.regex", KEY_REDACTION)
    try:
        out = ps.pseudonymize(frame(spark, [("A", "B", "C", None)]), vocab, key="a secret made up for the test")
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            out.explain(True)
    finally:
        spark.conf.unset("spark.sql.redaction.string.regex")
    ipad, opad = key_pads("a secret made up for the test")
    text = buf.getvalue().upper()
    assert ipad.hex().upper()[:32] not in text and opad.hex().upper()[:32] not in text


def test_release_plan_moves_rows_once_and_has_no_python_stage(spark, vocab, sf001):
    records = spark.read.parquet(os.path.join(sf001, "customer_records.parquet"))
    out = ps.pseudonymize(records, vocab, key=KEY)
    plan = out._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning.*\n[ :|]*\+- (.*)", plan)
    # the rows themselves, and two exchanges of counts that are folded before or after
    assert len(exchanges) == 3 and sum("HashAggregate" in below for below in exchanges) == 2, exchanges
    assert "Python" not in plan and "ArrowEval" not in plan
    assert re.search(r"FileScan parquet \[firstName#\d+,lastName#\d+,address#\d+,dateOfBirth#\d+\]", plan)


def test_placeholder_holding_a_third_of_rows_is_numbered_in_parts(spark, vocab):
    # 300,000 made-up records; one placeholder identity holds a third of them
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("GUEST")).otherwise(F.concat(F.lit("P"), (F.col("id") % 5000).cast("string")))
        .alias("firstName"),
        F.lit("CUSTOMER").alias("lastName"),
        F.lit("0 Nowhere St\nNowhere, ZZ 00000").alias("address"),
        F.date_format(F.date_sub(F.lit("2000-01-01").cast("date"), (F.col("id") % 9000).cast("int")), "yyyy-MM-dd")
        .alias("dateOfBirth"),
    )
    out = ps.pseudonymize(rows, vocab, key=KEY)
    plan = out._jdf.queryExecution().executedPlan().toString()
    counts = out.groupBy("firstName", "lastName", "address").agg(
            F.count(F.lit(1)).alias("k"), F.min("rowNumber").alias("lo"), F.max("rowNumber").alias("hi"),
            F.countDistinct("rowNumber").alias("d")).collect()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert len(counts) == 5001
    assert all(r.lo == 1 and r.hi == r.k == r.d for r in counts)
    assert max(r.k for r in counts) == 100_000

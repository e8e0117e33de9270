"""Clusters against union-find, sketches against exact counts, the match model on held-out labels."""

import collections
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from masquerade.functions.dates import parse_load_date
from masquerade.operators import clusters, sketches


def union_find_clusters(recs: pd.DataFrame):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in recs.itertuples():
        find(r.record_id)
        keys = []
        if r.firstName is not None and r.lastName is not None and r.address is not None:
            keys.append(("i", r.firstName, r.lastName, r.address))
        if r.email is not None:
            keys.append(("e", r.email.strip().lower()))
        if r.phone is not None:
            digits = re.sub(r"[^0-9]", "", r.phone)
            keys.append(("p", digits[1:] if len(digits) == 11 and digits[0] == "1" else digits))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.record_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.record_id
    comp = {rid: find(rid) for rid in parent}
    size = collections.Counter(comp.values())
    return {(rid, c, size[c]) for rid, c in comp.items()}


def test_chain_of_links_settles(spark):
    # a chain 1-2-3-...-40 through alternating e-mail and phone links, made up for the test
    rows = []
    for i in range(1, 41):
        email = f"e{i // 2}@x.test" if i % 2 == 0 else f"e{(i - 1) // 2}@x.test" if i > 1 else None
        phone = f"555-000-{(i + 1) // 2:04d}"
        rows.append((i, f"N{i}", "L", "A", email, phone))
    df = spark.createDataFrame(rows, "record_id long, firstName string, lastName string, address string, "
                                     "email string, phone string")
    out = clusters.identity_clusters(df).collect()
    assert {r.cluster_id for r in out} == {1}
    assert {r.cluster_size for r in out} == {40}


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "customer_records.parquet"))


def complete(df):
    return df.dropna(subset=["firstName", "lastName", "address"])


def test_distinct_estimates_within_five_percent(records):
    exact = {r[0]: r[1] for r in complete(records).groupBy(parse_load_date(F.col("etl_date"))).agg(
        F.countDistinct("firstName", "lastName", "address")).collect()}
    approx = {r.load_date: r.approx_identities for r in sketches.approx_distinct_identities(records).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_heavy_identities_found_with_bounded_error(records):
    rows = complete(records)
    n = rows.count()
    counts = {tuple(r[:3]): r[3] for r in rows.groupBy("firstName", "lastName", "address").count().collect()}
    got = {tuple(r[:3]): r.approx_rows for r in sketches.approx_heavy_identities(records).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_age_quartiles_within_rank_error(records):
    aged = sketches.with_age(records).withColumn(
        "state", sketches.parse_address(F.col("address"))["state"]).where("state IS NOT NULL")
    ages = aged.groupBy("state").agg(F.sort_array(F.collect_list("age")).alias("ages"))
    exact = {r.state: r.ages for r in ages.collect()}
    for r in sketches.approx_age_quantiles(records).collect():
        values = exact[r.state]
        n = len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            target = q * n
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n


def test_long_chain_with_descending_ids_is_one_component(spark):
    from masquerade.operators.clusters import connected_components

    links = [(300 - i, k) for i in range(300) for k in (i, i + 1)]
    found = connected_components(spark.createDataFrame(links, "record_id long, key long")).collect()
    assert len(found) == 300 and {r.label for r in found} == {1}


def rounds_of_labels(spark):
    """The tables of labels that passing them on has stored so far."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sum(f.getPath().getName().startswith("masquerade-labels-") for f in found)


def test_records_whose_keys_agree_need_no_labels_passed_on(spark):
    rows = [(i, f"N{i % 50}", "L", "A", f"{i % 50}@x.test", f"555000{i % 50:04d}") for i in range(400)]
    before = rounds_of_labels(spark)
    found = clusters.identity_clusters(spark.createDataFrame(
        rows, "record_id long, firstName string, lastName string, address string, email string, phone string")).collect()
    assert {tuple(r) for r in found} == {(i, i % 50, 8) for i in range(400)}
    assert rounds_of_labels(spark) == before


def test_records_without_a_shared_key_are_components_too(spark):
    edges = spark.createDataFrame([(5, 1), (5, 2), (7, 2), (7, 3), (6, 3), (9, 4)], "record_id long, key long")
    assert {tuple(r) for r in clusters.connected_components(edges).collect()} == {(5, 5), (7, 5), (6, 5), (9, 9)}

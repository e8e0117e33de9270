"""Synthetic customers: purity in (seed, id), ranges, and fidelity of the fitted generator."""

import collections
import datetime as dt
import os

import pytest
from masquerade.functions.fakes import Vocabulary
from masquerade.sources import synthetic


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return Vocabulary.from_table(spark.read.parquet(os.path.join(sf001, "fake_vocab.parquet")))


def test_rows_depend_only_on_seed_and_id(spark, vocab):
    small = synthetic.synth_customers(spark, vocab, 200, seed=7, as_of="2024-05-01").collect()
    large = synthetic.synth_customers(spark, vocab, 500, seed=7, as_of="2024-05-01").repartition(9)
    prefix = {r.id: r for r in large.where("id < 200").collect()}
    assert all(prefix[r.id] == r for r in small)
    other = synthetic.synth_customers(spark, vocab, 200, seed=8, as_of="2024-05-01").collect()
    assert sum(a.firstName == b.firstName and a.address == b.address for a, b in zip(
        sorted(small), sorted(other))) < 5


def test_values_are_complete_and_in_range(spark, vocab):
    rows = synthetic.synth_customers(spark, vocab, 5000, seed=1, as_of="2024-02-29").collect()
    assert [r.id for r in sorted(rows)] == list(range(5000))
    assert all(None not in tuple(r) for r in rows)
    assert all(dt.date(1909, 2, 28) <= r.dateOfBirth <= dt.date(2024, 2, 29) for r in rows)
    assert all("\n" in r.address for r in rows)
    assert {r.firstName for r in rows} <= set(vocab.words["first_name"])


def total_variation(a, b):
    na, nb = sum(a.values()), sum(b.values())
    return 0.5 * sum(abs(a.get(k, 0) / na - b.get(k, 0) / nb) for k in set(a) | set(b))

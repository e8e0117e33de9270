"""Row numbering in parts against a brute-force count, with hot, NULL and tied groups."""

import collections
import random

from pyspark.sql import functions as F

from masquerade.operators.numbering import each_copy, id_range, number_alike, number_rows
from masquerade.plans import release


def brute_force(rows):
    """Expected multiset of (group, order, number) for rows of (g1, g2, order)."""
    groups = collections.defaultdict(list)
    for g1, g2, order in rows:
        groups[(g1, g2)].append(order)
    out = collections.Counter()
    for (g1, g2), orders in groups.items():
        ordered = sorted(orders, key=lambda o: (o is not None, o))
        for n, o in enumerate(ordered, start=1):
            out[(g1, g2, o, n)] += 1
    return out


def sample_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(("HOT", "GROUP", rng.choice([None, "a", "b", "c"])))
        else:
            g1 = rng.choice([None, "x", "y", "z", ""])
            g2 = rng.choice([None, "1", "2"])
            rows.append((g1, g2, rng.choice([None, "p", "q", "r", "s"])))
    return rows


def numbers(df):
    return collections.Counter((r.g1, r.g2, r.o, r.rowNumber) for r in df.collect())


def test_numbers_match_brute_force(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "g1 string, g2 string, o string").repartition(7)
    assert numbers(number_rows(df, ("g1", "g2"), ("o",))) == brute_force(rows)


def test_numbers_survive_coalesce_and_union(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "g1 string, g2 string, o string").repartition(7)
    numbered = number_rows(df, ("g1", "g2"), ("o",))
    assert numbers(numbered.coalesce(2)) == brute_force(rows)
    twice = numbers(numbered.union(numbered))
    assert twice == brute_force(rows) + brute_force(rows)


def test_numbers_without_groups_or_order(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("v"))
    got = sorted(r.n for r in number_rows(df, (), (), name="n", number_type="bigint").collect())
    assert got == list(range(1, 5001))
    assert number_rows(df.where("v > 100"), ("v",), ()).count() == 0


def test_hot_group_is_spread_over_many_tasks(spark):
    df = spark.range(20_000).select(F.lit("HOT").alias("g"), F.col("id").alias("o"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = number_rows(df, ("g",), ("o",), split=id_range("o", 100))
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert all(r.rowNumber == r.o + 1 for r in rows)
    assert max(collections.Counter(r.task for r in rows).values()) < 5000


def test_copies_of_one_row_are_numbered_by_many_tasks(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "g1 string, g2 string, o string").repartition(7)
    assert numbers(each_copy(number_alike(df, ("g1", "g2"), ("o",)))) == brute_force(rows)
    alike = spark.range(100_000).select(F.lit("HOT").alias("g"), F.lit("1900-01-01").alias("o"))
    made = each_copy(number_alike(alike, ("g",), ("o",))).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.rowNumber for r in made) == list(range(1, 100_001))
    assert max(collections.Counter(r.task for r in made).values()) < 50_000


def test_records_of_a_frequent_birth_date_keep_their_numbers_when_split(spark, sf001, monkeypatch):
    whole = release.number_occurrences(spark, sf001)
    monkeypatch.setattr(release, "FREQUENT", 3)
    split = release.number_occurrences(spark, sf001)
    assert split.count() == whole.count() and split.exceptAll(whole).isEmpty()

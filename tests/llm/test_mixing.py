"""The mix of sources: its targets by hand, and its pieces laid end to end."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from masquerade.llm import mixing

SCHEMA = "doc_id long, text string, source string, slot string, size string, row_no string"


def by_hand(sizes, weights, share, repeats):
    """Share out by weight; what exceeds a source's limit goes to the others, until nothing does."""
    targets, left, free = {}, share * sum(sizes.values()), dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [s for s in free if unit * free[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in free.items()}
        for s in full:
            targets[s] = repeats * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


@pytest.mark.parametrize("sizes, share, repeats", [
    ({"a": 100, "b": 900, "c": 10, "é": 5000, None: 70}, 1.5, 2),
    ({"a": 100, "b": 100, "c": 0}, 2.0, 2),
    ({"a": 0}, 1.0, 1),
    ({"a": 10, "b": 1000, "c": 1000}, 0.5, 1),
])
def test_targets_follow_the_weights_up_to_each_limit(spark, sizes, share, repeats):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weight = F.col("source_no") % 3 + 1
    found = {r.source: r.target for r in mixing.source_targets(table, weight, share, repeats).collect()}
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = by_hand(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, share, repeats)
    assert found == pytest.approx(expected)


def test_pieces_fill_the_slots_and_every_stretch_keeps_the_proportions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_WORDS", 50)
    sizes = {"big": [i % 40 for i in range(600)], "long": [5000], "small": [3, 0, 4], None: [30] * 40}
    rows = [(k, " ".join(["w"] * n), source) for source, counts in sizes.items() for k, n in enumerate(counts)]
    rows += [(None, None, "big"), (7, "again " * 9, "big"), (7, "again " * 9, "big"), (1, "no weight", "zero")]
    docs = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA).repartition(4)
    weight = F.when(F.col("source") == "zero", 0).when(F.col("source") == "big", 2).otherwise(1)
    pieces = mixing.mix_sources(docs, weight, 1.2, 2).collect()
    assert sorted(map(str, {(p.source_no, p.row_no): p.doc_id for p in pieces}.values())) == sorted(str(r[0]) for r in rows)

    slots, taken, source_of = defaultdict(list), defaultdict(list), {}
    for p in pieces:
        if p.slot is None:
            assert p.length == 0
            continue
        slots[p.slot].append((p.offset, p.length))
        taken[p.source_no, p.row_no, p["size"]] += range(p.start, p.start + p.length)
        source_of[p.slot] = p.source_no
    assert sorted(slots) == list(range(len(slots)))
    lengths = defaultdict(set)
    for slot, parts in slots.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        lengths[source_of[slot]].add(at)
    assert all(max(found) - min(found) <= 1 for found in lengths.values())
    for (_, _, size), words in taken.items():  # each word once, or up to twice
        counts = [words.count(w) for w in range(size)]
        assert sum(counts) == len(words) and max(counts) <= 2 and max(counts) - min(counts) <= 1

    targets = {p.source_no: p.target for p in pieces}
    total = sum(targets.values())
    for source, target in targets.items():
        words = sum(len(w) for (s, _, _), w in taken.items() if s == source)
        assert abs(words - target) <= 1
        for upto in range(50, len(slots), 50):
            held = sum(source_of[s] == source for s in range(upto))
            assert abs(held - upto * target / total) <= 6
    assert {tuple(p) for p in mixing.mix_sources(docs.repartition(7), weight, 1.2, 2).collect()} == {tuple(p) for p in pieces}


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a", "", "", "")], SCHEMA)
    assert [p.length for p in mixing.mix_sources(docs, F.lit(1), 1.5, 2).collect()] == [0]
    assert mixing.mix_sources(docs.limit(0), F.lit(1)).count() == 0

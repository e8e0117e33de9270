"""The conversation trie against one that is built node by node; the chat turns are made up for the tests."""

import hashlib
import random

from masquerade.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def by_hand(conversations):
    """The trie's rows for {conv_id: [(role, text), ...]}."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


def as_rows(conversations):
    return [(c, i, role, text, "own", "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_equals_one_built_node_by_node(spark, monkeypatch):
    for name, few in (("PART_ROWS", 3), ("LAST_LINKS", 40), ("CHUNK_IDS", 3)):  # many parts and rounds
        monkeypatch.setattr(tries, name, few)
    draw = random.Random(5)
    made = {i * 7: [("user", draw.choice(["hi", "hello there", ""])) for _ in range(draw.randrange(5))] for i in range(40)}
    made |= {1: [("user", "hi"), ("", "")] * 20, 2: [("", "")], 3: [("user", "a b"), ("user", "c")], 4: [("usera", " b"), ("user", "c")]}
    made |= dict.fromkeys(range(1000, 1030), [("user", "the same words"), ("bot", "and the same answer")])
    turns = spark.createDataFrame(as_rows(made) + [(None, 0, "user", "no conversation", "", "")], SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in tries.prefix_trie(turns, everyone).collect()]
    assert sorted(found, key=str) == by_hand(made)


def test_odd_turns_have_a_place(spark):
    rows = [(1, 0, "user", "second"), (1, None, None, None), (2, 5, "", ""), (2, 7, "user", "second"), (2, 7, "user", "third")]
    turns = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    expected = by_hand({1: [("", ""), ("user", "second")], 2: [("", ""), ("user", "second"), ("user", "third")]})
    assert sorted((tuple(r) for r in tries.prefix_trie(turns).collect()), key=str) == expected
    assert tries.prefix_trie(turns.limit(0)).count() == 0

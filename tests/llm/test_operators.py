"""The text operators on small tables made up for the tests, odd rows included."""

import hashlib
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F

from masquerade.llm import contamination, fingerprints, jobs, languages, near_duplicates, packing, passages, quality
from masquerade.llm import secrets, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, score string"
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))


def table(spark, texts):
    """Rows with a column whose name an operator's result has too."""
    return spark.createDataFrame([(i, t, "en", "own") for i, t in enumerate(texts)], SCHEMA)


def odd(spark):
    texts = [None, "", "  \n ", "!!! ???", "a", "one two", "one two", LONG, LONG + " more", "Été, señor. Straße!"]
    return table(spark, texts).union(spark.createDataFrame([(None, "no id", None, None), (4, "a", "en", "own")], SCHEMA))


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_repeated_passages_match_a_brute_force_search(spark):
    texts = [words(0, 60), words(100, 10) + " " + words(20, 30) + "\t" + words(200, 5), words(0, 60), words(5, 19),
             " ".join(["same"] * 50), None, ""]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(tuple(w[k:k + 20]))
        expected[i] = (len(w), sum(gone), " ".join(a for a, g in zip(w, gone) if not g))
    for size in (1 << 20, 100):  # in one chunk, and in many
        found = passages.repeated_passages(table(spark, texts), chunk_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert passages.repeated_passages(odd(spark)).count() == 12
    assert passages.repeated_passages(odd(spark).limit(0)).count() == 0


def test_near_duplicates_are_one_class_and_copies_cost_no_links(spark):
    base = words(0, 200)
    texts = [base, base.upper(), base + " end", words(1000, 200), "short text", "short text", None, "", "..."]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == {0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (3, 0), 4: (4, 0), 5: (4, 0), 6: (6, 0), 7: (7, 0), 8: (8, 0)}


def test_near_duplicates_meet_under_a_prefix_whose_leader_is_unlike_them(spark):
    rows = []
    for i in range(20):  # ten pairs with one signature each; all twenty share one short prefix
        keys = [1000 * i + k for k in range(2 * near_duplicates.TREES - 1)] + [-1]
        signature = b"".join(hashlib.sha256(bytes([i // 2, k])).digest() for k in range(8))[:2 * near_duplicates.TREES * near_duplicates.DEPTH]
        rows.append((i, keys, signature))
    vertices = spark.createDataFrame(rows, "vertex long, keys array<long>, signature binary")
    found = near_duplicates._candidates(vertices, 0.8).select("record_id").distinct().collect()
    assert sorted(r.record_id for r in found) == list(range(20))


def test_contamination_finds_exact_and_edited_items_only(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly boil green tea"
    bench = spark.createDataFrame([(7, item), (8, None), (9, "ab")], "item_id long, text string")
    texts = [f"Before. {item.upper()}! After.", "x " + item.replace("wizards", "lizards"), words(0, 50), None, "", item[:30]]
    found = contamination.contaminated(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 7, 0), (1, 7, 1)}
    assert contamination.contaminated(odd(spark), bench).count() == 0


def _fewest_edits(item, text):
    """Edit distance between ``item`` and the part of ``text`` that is nearest to it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
    return min(row)


@pytest.mark.parametrize("change", ["every third word", 0.1, 0.15, 0.19])
def test_contamination_finds_items_whose_edits_are_spread(spark, change):
    draw = random.Random(5)
    items = [" ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(15, 30))) for _ in range(40)]
    texts = []
    for item in items:
        if change == "every third word":
            edited = " ".join(w[:1] + "x" + w[2:] if i % 3 == 0 else w for i, w in enumerate(item.split()))
        else:
            edited = "".join(draw.choice("bcdfgh") if c != " " and draw.random() < change else c for c in item)
        texts.append(f"{words(0, 9)} {edited} {words(20, 9)}")
    expected = {(i, i, _fewest_edits(item, text)) for i, (item, text) in enumerate(zip(items, texts))}
    expected = {(i, j, edits) for i, j, edits in expected if edits <= contamination.MAX_EDITS * len(items[i])}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(table(spark, texts), bench).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected) >= 27


def test_contamination_of_or_by_nothing(spark):
    bench = spark.createDataFrame([(1, words(0, 20)), (1, words(0, 20))], "item_id long, text string")
    assert contamination.contaminated(odd(spark).limit(0), bench).count() == 0
    assert contamination.contaminated(odd(spark), bench.limit(0)).count() == 0
    assert contamination.contaminated(table(spark, [words(0, 20)] * 2), bench).count() == 2


def test_secrets_by_pattern_and_by_letters(spark):
    # Credentials made up for the test.
    letters = str.maketrans("abcdef", "qXzKwJ")
    key, noise = "AKIA" + "Q7" * 8, "X" + hashlib.sha256(b"new").hexdigest()[:30].translate(letters)
    texts = [f'Password = "hunter22" and {key}', f"see {noise} here", "token: abc", None, "", "internationalisation_of_words"]
    samples = spark.createDataFrame(
        [(hashlib.sha256(bytes([i])).hexdigest()[:40].translate(letters), True) for i in range(99)]
        + [(w, False) for w in ["international", "some_long_name", "organisation", "words_of_text"] * 30], "value string, random boolean")
    found = secrets.find_secrets(table(spark, texts), secrets.fit_secret_model(samples))
    assert found.columns == ["doc_id", "text", "lang", "score", "secrets"]
    rows = {r.doc_id: r for r in found.select("doc_id", secrets.listed(F.col("secrets")).alias("s"),
                                              secrets.masked(F.col("text"), F.col("secrets")).alias("m")).collect()}
    assert rows[0].s == "assign:0:20,access:26:46" and rows[0].m == '[SECRET]" and [SECRET]'
    assert rows[1].s == f"random:4:{4 + len(noise)}"
    assert [rows[i].s for i in (2, 3, 4, 5)] == ["", "", "", ""] and rows[3].m is None


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_shards_are_even_gapless_and_keep_copies_together(spark, rows):
    docs = spark.range(rows).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.floor(F.col("id") / 9)).alias("g"))
    found = sharding.balanced_shards(docs, F.array("g"), 6).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(6)}
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())


@pytest.mark.parametrize("copies, split", [
    ("id div 2", 23),  # nothing but pairs: a group for each border
    ("if(id % 3 = 0, -1, id div 7)", 24),
])
def test_shards_keep_copies_together_however_many_there_are(spark, copies, split):
    docs = spark.range(12_000).repartition(5).select("id", F.expr(copies).alias("g"))
    found = sharding.balanced_shards(docs, F.array("g"), 24).collect()
    places, shards = {}, {}
    for r in found:
        places.setdefault(r.g, set()).add(r.shard)
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 12_000 and all(sorted(v) == list(range(500)) for v in shards.values()) and len(shards) == 24
    assert sum(len(v) > 1 for v in places.values()) <= split
    assert len(places.get(-1, "")) in (0, 8)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(jobs.tokenizer_file())
    # Accents after their letters and a control character, made up for the test.
    marked = spark.createDataFrame([(99, "cafe\u0301 Cafe\u0301, x\u0301 I\u0307 end\x7f caf\u00e9", None, None)], SCHEMA)
    docs = odd(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).union(marked)
    found = packing.pack(packing.pieces(docs, jobs.tokenizer_file(), with_ids=True)).collect()
    for row in docs.collect():
        ids = array("I", known.encode(row.text or "", add_special_tokens=False).ids + [1]).tobytes()
        own = sorted((r for r in found if r.doc_id == row.doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in found}:
        own = sorted((r.offset, r.length) for r in found if r.sequence_id == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(n for _, n in own) <= 2048


def test_fingerprints_follow_edits(spark):
    text = LONG[:5000]
    same, near, far = fingerprints.fingerprints([text, text[:2500] + "x" + text[2501:], text[::-1]])
    assert fingerprints.fingerprints([text]) == [same]
    assert fingerprints.likeness(same, near) > 0.8 > 0.2 > fingerprints.likeness(same, far)
    assert fingerprints.compare_with_next(odd(spark)).count() == 12


def test_edited_copies_match_all_pairs_of_fingerprints(spark):
    texts = []
    for i, size in enumerate([30, 90, 200, 257, 400, 900, 1500, 3000]):
        text = LONG[i * 7000:i * 7000 + size]
        # Copies with one more character, so that some outgrow the span of their original.
        texts += [text, text[:size // 3] + "#" + text[size // 3:], text + "!", text]
    prints = fingerprints.fingerprints(texts)
    expected = list(range(len(texts)))
    for _ in texts:
        for i, left in enumerate(prints):
            expected[i] = min(expected[j] for j, right in enumerate(prints) if fingerprints.likeness(left, right) >= 0.8)
    found = {r.doc_id: r.class_id for r in fingerprints.edited_copies(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected and len(set(expected)) < len(texts) / 2
    rows = fingerprints.edited_copies(odd(spark)).collect()
    assert len(rows) == 12 and {(0, 0), (1, 1), (5, 5), (6, 5), (8, 7)} <= {(r.doc_id, r.class_id) for r in rows}
    assert fingerprints.edited_copies(odd(spark).limit(0)).count() == 0


def test_separately_edited_copies_are_one_class_with_their_original(spark):
    # Edits made up for the test: each copy is near the original, but few copies are near each other.
    draw, original, texts = random.Random(5), LONG[:2000], []
    for _ in range(3000):
        text = list(original)
        for at in draw.sample(range(len(text)), 25):
            text[at] = "#"
        texts.append("".join(text))
    own, *prints = fingerprints.fingerprints([original, *texts])
    near = [(t, p) for t, p in zip(texts, prints) if 0.8 <= fingerprints.likeness(own, p) < 0.85]
    pairs = [fingerprints.likeness(p, q) >= 0.8 for (_, p), (_, q) in zip(near, near[1:])]
    assert len(near) > 200 and sum(pairs) < 0.1 * len(pairs)
    found = fingerprints.edited_copies(table(spark, [original, *(t for t, _ in near)])).collect()
    assert sum(r.class_id == 0 for r in found) >= 0.99 * len(found)


def test_classifiers_on_clear_cases_and_odd_rows(spark):
    rows = [(i, f"{words(i % 7, 20)} {'scum idiot' if i % 4 == 0 else 'kind'}", int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = toxicity.index_examples(labelled, labelled)
    model = quality.fit_quality(labelled)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(labelled, index).collect())
    scores = quality.score_quality(labelled, model).collect()
    assert min(r.score for r in scores if r.doc_id % 4 == 0) > max(r.score for r in scores if r.doc_id % 4)
    for scored in (toxicity.score_toxicity(odd(spark), index), quality.score_quality(odd(spark), model)):
        found = scored.collect()
        assert len(found) == 12 and all(0 <= r.score <= 1 for r in found)


def test_languages_on_odd_rows(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)],
                                  "text string, lang string")
    model = languages.fit_languages(known)
    found = {(r.doc_id, r.lang_pred) for r in languages.identify_languages(odd(spark), model).collect()}
    assert {(0, "und"), (1, "und"), (2, "und"), (3, "und")} <= found
    one = languages.identify_languages(table(spark, ["the dog and the cat"]), model).first()
    assert one.lang_pred == "en" and 0.5 < one.score <= 1

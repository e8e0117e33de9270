"""The stages that filter or change documents, on small tables made up for the tests, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _words(seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorstlu", k=draw.randint(3, 9))) for _ in range(count))


def _docs(spark, rows):
    """Rows of (doc_id, text), with a column whose name a score has too."""
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "own") for i, t in rows], SCHEMA)


ITEM, VILE = _words("item", 20), "grobnak snarfule "
ODD = [(None, None), (None, ""), (5, None), (5, "!!!"), (None, _words("no id"))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 0, int(i % 4 == 0)) for i in range(1000, 1400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def _examples():
    """Documents with labels; two words that stand for insults mark the toxic ones."""
    return [(i, _words(i) + " " + VILE * 3 * (i % 4 == 0)) for i in range(1000, 1400)]


def test_toxic_rows_go_and_others_with_their_id_stay(spark, folder):
    clean = [(7, _words("clean")), *ODD]
    toxic = [(7, VILE * 5 + _words("a")), (None, VILE * 5 + _words("b"))]
    docs = _docs(spark, _examples() + clean + toxic)
    found = pipeline.drop_toxic(spark, docs, folder)
    assert found.columns == docs.columns
    learned = {i for i, _ in _examples()}
    assert [r for r in _kept(found) if r[0] not in learned] == sorted(clean, key=repr)
    assert not [r for r in _kept(found) if r[0] in learned and VILE in r[1]]


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    text, other = _words("copied"), _words("other")
    docs = _docs(spark, [(12, text), (9, text), (9, text), (None, text + " end"), (9, other), (12, _words("third")), *ODD])
    found = pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert found.columns == docs.columns
    assert _kept(found) == sorted([(9, text), (9, other), (12, _words("third")), *ODD], key=repr)


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, folder):
    clean = [(3, _words("clean")), *ODD]
    docs = _docs(spark, clean + [(3, f"x {ITEM} y"), (None, f"{ITEM.upper()}!"), (4, ITEM)])
    found = pipeline.drop_contaminated(spark, docs, folder)
    assert found.columns == docs.columns and _kept(found) == sorted(clean, key=repr)


def test_secrets_are_masked_in_all_rows(spark, folder):
    docs = _docs(spark, [(3, "password = hunter22 ok"), (3, "nothing here"), *ODD])  # a password made up for the test
    found = pipeline.mask_secrets(spark, docs, folder)
    assert found.columns == docs.columns
    assert _kept(found) == sorted([(3, "[SECRET] ok"), (3, "nothing here"), *ODD], key=repr)
    assert found.where(F.length("text") != F.col("n_chars")).count() == 0


def test_an_empty_table_stays_empty(spark, folder):
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, _docs(spark, ODD).limit(0), folder).count() == 0

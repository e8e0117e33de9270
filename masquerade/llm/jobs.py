"""The operators applied to a folder of tables, one function of (spark, folder) each.

``<folder>/documents.parquet`` has the texts and ``<folder>/labels.parquet`` the
hand labels of some of them.  Each job runs over the whole table and returns
ids, scores and digests rather than the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.llm.contamination import contaminated
from masquerade.llm.fingerprints import compare_with_next, edited_copies
from masquerade.llm.languages import fit_languages, identify_languages
from masquerade.llm.mixing import mix_sources
from masquerade.llm.near_duplicates import near_duplicates
from masquerade.llm.packing import pack, pieces
from masquerade.llm.passages import repeated_passages
from masquerade.llm.quality import fit_quality, score_quality
from masquerade.llm.samples import bounded_sample
from masquerade.llm.secrets import BASE_KINDS, find_secrets, fit_secret_model, labelled_strings, listed
from masquerade.llm.sharding import balanced_shards
from masquerade.llm.toxicity import index_examples, score_toxicity

#: Labelled rows that a text classifier is fitted on, at most.
LABELLED_ROWS = 12_000
#: Texts that a language's prototype is made of, at most.
TEXTS_PER_LANGUAGE = 3_000

#: Shards that the documents are dealt into.
SHARDS = 24
#: Weights of the sources in a mix, in the order of their names, again and again.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of a mix for each word of the documents, and how often it may take a document.
MIX_SHARE, MIX_REPEATS = 1.5, 2
#: Texts whose strings the models of random and ordinary strings are fitted on, at most.
TEXTS_WITH_STRINGS = 4_000


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, which its id decides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_texts(spark: SparkSession, folder: str, docs: DataFrame, label: str) -> DataFrame:
    """doc_id, text and label of a bounded sample of labelled documents outside fold 0 of 5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(
        F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (_fold(5) != 0)
    ).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = bounded_sample(labels, F.col("doc_id"), LABELLED_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those outside fold 2 of 4."""
    docs = _documents(spark, folder)
    known = docs.where(F.col("text").isNotNull() & (F.coalesce(_fold(4), F.lit(2)) != 2)).select("doc_id", "text", "lang")
    model = fit_languages(bounded_sample(known, F.col("doc_id"), TEXTS_PER_LANGUAGE, ["lang"]))
    return identify_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of each document, learned from labels outside fold 0 of 5."""
    docs = _documents(spark, folder)
    scores = score_quality(docs, fit_quality(labelled_texts(spark, folder, docs, "quality")))
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """doc_id, score and evidence for ``docs``, learned from labels outside fold 0 of 5."""
    return score_toxicity(docs, index_examples(labelled_texts(spark, folder, docs, "toxic"), docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of each document, with the labelled documents that speak for it."""
    return toxicity_scores(spark, folder, _documents(spark, folder)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``secrets``; the string models are fitted on a bounded sample of ``docs``."""
    sample = bounded_sample(docs.select("text"), F.col("text"), TEXTS_WITH_STRINGS)
    return find_secrets(docs, fit_secret_model(labelled_strings(sample)))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each patterned kind."""
    found = with_secrets(_documents(spark, folder).select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document: equal numbers of rows, documents with one text side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return balanced_shards(rows, F.array("text_hash"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack(pieces(_documents(spark, folder), tokenizer_file()))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which items of ``<folder>/benchmark.parquet``, and with how many edits."""
    return contaminated(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical texts that each document belongs to, and how many texts are near its own."""
    return near_duplicates(_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when half of the text is replaced."""
    return compare_with_next(_documents(spark, folder))


def edited_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of each document among texts that a few edits turn into one another."""
    return edited_copies(_documents(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the weighted sources takes."""
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("source_no") % len(SOURCE_WEIGHTS) + 1)
    pieces = mix_sources(_documents(spark, folder), weight, MIX_SHARE, MIX_REPEATS)
    taken = F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("length"))), F.lit(0))
    return pieces.groupBy("source_no", "row_no", "doc_id", "size", "source_size", "target").agg(taken.alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken")

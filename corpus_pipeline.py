"""Turn a table of documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.llm import jobs
from masquerade.llm.contamination import contaminated
from masquerade.llm.near_duplicates import near_duplicates
from masquerade.llm.packing import pack, pieces
from masquerade.llm.secrets import masked
from masquerade.llm.toxicity import index_examples, score_toxicity


def _row() -> Column:
    """What a row is told by: its id and text, since ids may be null or repeated.  Sorts as ids from 0 do."""
    return F.concat_ws(":", F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.hex(F.xxhash64("text")))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` names."""
    gone = found.select(F.col("doc_id").alias("gone_row")).distinct()
    return docs.join(gone, _row() == gone["gone_row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples don't speak against.  Null and empty texts stay."""
    examples = jobs.labelled_texts(spark, folder, docs, "toxic").withColumn("doc_id", F.col("doc_id").cast("string"))
    return _without(docs, score_toxicity(_rows(docs), index_examples(examples, docs)).where("score >= 0.5"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-identical texts; rows alike in all columns stay once.

    Texts without a word are in no class, so all of them stay.
    """
    return _without(docs, near_duplicates(_rows(docs)).where("doc_id <> class_id")).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, contaminated(_rows(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret; ``n_chars`` follows the text."""
    found = jobs.with_secrets(docs).withColumn("text", masked(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack(pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is a table in the checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the stages' tables")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}-{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

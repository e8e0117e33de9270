"""Logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

A text's tokens are its runs of letters and digits, case kept, and its runs of
other signs.  Single tokens and pairs of neighbours are hashed into ``2 **
bits`` features, each counted and divided by the square root of the number of
features in the text.  A score is one sparse dot product, whatever the length.

The model is fitted on labelled rows in ``shards`` parts at once.  Each part
makes per-coordinate FTRL-proximal updates, row by row, and the weights of the
parts are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.textarrays import code_points, folded_letters, mix, slices, unique_per_text, word_hashes


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature; ``bias`` alone scores a text without tokens."""

    weights: np.ndarray
    bias: float
    bits: int


@lru_cache(maxsize=1)
def _token_class() -> np.ndarray:
    """0 for white space, 1 for letters, digits and marks, 2 for other signs."""
    table = np.where(folded_letters() > 0, 1, 2).astype(np.uint8)
    for point in range(0x3001):
        if chr(point).isspace():
            table[point] = 0
    return table


def ngram_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every token and pair of tokens, and each text's offset among them."""
    points, starts = code_points(texts)
    kind = _token_class()[points]
    new = np.ones(len(kind) + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[starts] = True
    edges = np.flatnonzero(new)
    begins = edges[:-1][kind[edges[:-1]] > 0]
    ends = edges[1:][kind[edges[:-1]] > 0]
    words = word_hashes(points, begins, ends)
    offsets = np.searchsorted(begins, starts)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(offsets))
    pairs = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) else np.zeros(0, dtype=np.int64)
    both = np.concatenate([words, mix(words[pairs] * np.uint64(3) + words[pairs + 1])]) >> np.uint64(64 - bits)
    order = np.argsort(np.concatenate([owner, owner[pairs]]), kind="stable")
    counts = np.diff(offsets)
    return both[order].astype(np.int64), np.append(0, np.cumsum(counts + np.maximum(counts - 1, 0)))


def fit_quality(labelled: DataFrame, label: str = "label", bits: int = 18, shards: int = 4, passes: int = 3,
                alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 1.0) -> QualityModel:
    """Fit on all rows of ``labelled`` (columns ``text`` and ``label``, 0 or 1).

    The caller bounds their number: each of the ``shards`` tasks holds its part's
    features.  Rows without a label are left out; without any row, every text
    scores 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                numbers, offsets = ngram_features(part.column("text"), bits)
                values, counts, own = unique_per_text(numbers, offsets)
                yield pa.RecordBatch.from_arrays([
                    part.column("label"), part.column("shard"), part.column("turn"),
                    pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(values, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(counts, pa.int32())),
                ], names=["label", "shard", "turn", "features", "counts"])

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        size = (1 << bits) + 1  # the last is the bias
        z, n = np.zeros(size), np.zeros(size)

        def weight(at: np.ndarray) -> np.ndarray:
            lead = z[at]
            w = -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
            return np.where(np.abs(lead) <= l1, 0.0, w)

        rows = rows.sort_values("turn", kind="stable")
        prepared = [
            (np.append(f, size - 1), np.append(c / np.sqrt(max(1, c.sum())), 1.0), y)
            for f, c, y in zip(rows["features"], rows["counts"], rows["label"])
        ]
        for _ in range(passes):
            for at, x, y in prepared:
                w = weight(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
                grown = n[at] + slope * slope
                z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
                n[at] = grown
        every = weight(np.arange(size))
        used = np.flatnonzero(every)
        return pd.DataFrame({"feature": used.astype("int64"), "weight": every[used]})

    turn = F.xxhash64("text", F.lit("turn"))
    rows = labelled.where(F.col(label).isNotNull()).select(
        "text", F.col(label).cast("double").alias("label"),
        F.pmod(turn, F.lit(shards)).cast("int").alias("shard"), turn.alias("turn"),
    )
    parts = rows.mapInArrow(features, "label double, shard int, turn bigint, features array<int>, counts array<int>")
    fitted = parts.groupBy("shard").applyInPandas(follow, "feature bigint, weight double")
    weights = np.zeros((1 << bits) + 1)
    for row in fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).toLocalIterator():
        weights[row["feature"]] = row["weight"] / shards
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]), bits)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) of each row of ``docs``.

    A null or empty text gets the score of the bias alone.  Other columns are
    ignored, and repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                numbers, offsets = ngram_features(part.column("text"), known.bits)
                sums = np.append(0.0, np.cumsum(known.weights[numbers], dtype=np.float64))[offsets]
                value = known.bias + np.diff(sums) / np.sqrt(np.maximum(1, np.diff(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(value, -35, 35))))],
                    names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")

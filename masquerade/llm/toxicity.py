"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are lower-case words cut to their first ``STEM`` letters, which joins the
endings of one stem.  The terms whose presence best separates the labelled
examples are kept.  Their inverse document frequencies come from the whole
corpus.

The labelled examples form an inverted index: examples with similar terms lie
side by side in blocks, and each term knows its largest weight in each block.
That bounds the cosine of any example in a block, so a search takes blocks from
the highest bound down and stops when no other block can hold a nearer example.
The neighbours found are exactly the nearest.  Their labels, weighted by
closeness, give the score, and their ids are the evidence for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.textarrays import code_points, folded_letters, runs, slices, unique_per_text, word_hashes

STEM = 5
TERMS = 256
NEIGHBOURS = 15
BLOCK = 32
#: A term must make label 1 so many times likelier than it is among all examples.
LIFT = 3


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and each text's offset among them."""
    points, starts = code_points(texts)
    points = folded_letters()[points]
    begins, ends, offsets = runs(points > 0, starts)
    return word_hashes(points, begins, np.minimum(ends, begins + STEM)), offsets


@dataclass(frozen=True)
class LabelledIndex:
    """Labelled examples as unit vectors, ordered so that blocks hold similar ones."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    vectors: np.ndarray  # examples x terms
    labels: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray  # blocks x terms: the largest weight of the term in the block
    prior: float  # share of label 1 among examples without any of the terms


def _weights(numbers: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors (texts x terms) from term numbers, of which -1 is no term."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    known = numbers >= 0
    counts = np.bincount(owner[known] * len(idf) + numbers[known], minlength=(len(offsets) - 1) * len(idf))
    counts = counts.reshape(len(offsets) - 1, len(idf))
    vectors = (np.log1p(counts) * idf).astype(np.float32)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _numbers(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted ``terms``, or -1."""
    if not len(terms):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def _separating_terms(labelled: DataFrame, most: int) -> np.ndarray:
    """The terms whose presence tells most about the label, by the likelihood-ratio statistic."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = text_terms(part.column("text"))
                values, _, own = unique_per_text(hashes, offsets)
                ones = np.repeat(part.column("label").to_numpy(zero_copy_only=False), np.diff(own)).astype(np.int64)
                terms, at = np.unique(values, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(terms.view(np.int64)),
                    pa.array(np.bincount(at, minlength=len(terms))),
                    pa.array(np.bincount(at, weights=ones, minlength=len(terms)).astype(np.int64)),
                ], names=["term", "n", "ones"])

    totals = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).first()
    if not totals["ones"]:
        return np.zeros(0, dtype=np.uint64)
    rows, ones = F.lit(float(totals["n"])), F.lit(float(totals["ones"]))

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, k = F.col("n"), F.col("ones")
    gain = (part(k, n * ones / rows) + part(n - k, n * (rows - ones) / rows)
            + part(ones - k, (rows - n) * ones / rows) + part(rows - ones - n + k, (rows - n) * (rows - ones) / rows))
    counts = labelled.mapInArrow(presence, "term bigint, n bigint, ones bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    # Common words differ a little between the labels too, but nothing near enough to tell a text by.
    share = F.least(LIFT * ones / rows, (1 + ones / rows) / 2)
    best = counts.where((n >= 3) & (k / n > share)).orderBy(gain.desc(), "term").limit(most)
    # A statistic of 10 arises by chance in one term of about 600.
    found = [row["term"] for row in best.where(gain * 2 > 10).select("term").collect()]
    return np.sort(np.array(found, dtype=np.int64).view(np.uint64))


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many rows of ``docs`` each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = text_terms(part.column("text"))
                numbers = _numbers(hashes, terms)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[numbers >= 0]
                total += np.bincount(np.unique(owner * len(terms) + numbers[numbers >= 0]) % len(terms), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(total)], names=["term", "n"])

    found = np.zeros(len(terms))
    if len(terms):
        for row in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
            found[row["term"]] = row["n"]
    return found


def index_examples(labelled: DataFrame, docs: DataFrame, terms: int = TERMS) -> LabelledIndex:
    """Index ``labelled`` (doc_id, text and label, 0 or 1); term statistics come from all of ``docs``.

    The caller bounds the number of labelled rows, whose vectors go to the
    driver; the texts do not.  Rows with a null label are left out.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select("doc_id", "text", F.col("label").cast("int").alias("label"))
    kept = _separating_terms(labelled, terms)
    idf = np.log((1 + docs.count()) / (1 + _document_frequencies(docs, kept))) + 1

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = text_terms(part.column("text"))
                numbers = _numbers(hashes, kept)
                own = np.append(0, np.cumsum(numbers >= 0))[offsets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("label"),
                    pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(numbers[numbers >= 0], pa.int32())),
                ], names=["doc_id", "label", "terms"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    rows = labelled.mapInArrow(counts, f"doc_id {id_type}, label int, terms array<int>").toArrow().combine_chunks()
    labels = rows.column("label").to_numpy().astype(np.float64)
    ids = np.array(rows.column("doc_id").to_pylist(), dtype=object)
    sizes = [len(x) for x in rows.column("terms").to_pylist()]
    flat = np.array([n for x in rows.column("terms").to_pylist() for n in x], dtype=np.int64)
    vectors = _weights(flat, np.append(0, np.cumsum(sizes, dtype=np.int64)), idf)
    bare = ~vectors.any(axis=1) if len(kept) else np.ones(len(labels), dtype=bool)
    prior = (labels[bare].sum() + labels.mean() if len(labels) else 0.5) / (bare.sum() + 1)
    order = np.flatnonzero(~bare)
    if len(order):
        ranked = np.argsort(-vectors[order], axis=1, kind="stable")[:, :3]
        order = order[np.lexsort((*ranked.T[::-1],))]
    vectors = vectors[order]
    blocks = range(0, len(order), BLOCK)
    bounds = np.array([vectors[b:b + BLOCK].max(axis=0) for b in blocks], dtype=np.float32).reshape(len(blocks), len(kept))
    return LabelledIndex(kept, idf, vectors, labels[order], ids[order], bounds, float(prior))


def _nearest(index: LabelledIndex, query: np.ndarray, bound: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest examples of one vector and their cosines, exactly."""
    used = np.flatnonzero(query)
    at, alike = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    order = np.argsort(-bound, kind="stable")
    done, step = 0, 1
    while done < len(order):
        if len(alike) >= most and bound[order[done]] <= alike[most - 1]:
            break
        rows = (order[done:done + step, None] * BLOCK + np.arange(BLOCK)).ravel()
        rows = rows[rows < len(index.labels)]
        at = np.append(at, rows)
        alike = np.append(alike, index.vectors[np.ix_(rows, used)] @ query[used])
        best = np.lexsort((at, -alike))[:most]
        at, alike = at[best], alike[best]
        done, step = done + step, step * 2
    return at[alike > 0], alike[alike > 0]


def score_toxicity(docs: DataFrame, index: LabelledIndex, neighbours: int = NEIGHBOURS) -> DataFrame:
    """doc_id, score (0 to 1) and evidence of each row of ``docs``.

    ``evidence`` has the ids of the nearest examples with label 1, nearest
    first.  A text with none of the terms (also a null or empty one) has no
    neighbour; its score is the share of label 1 among such examples.  Ties
    between examples go to the one that the index has first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_arrow = pa.string() if id_type == "string" else pa.int64()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                scores = np.full(part.num_rows, known.prior)
                evidence: list[list] = [[] for _ in range(part.num_rows)]
                if len(known.labels):
                    hashes, offsets = text_terms(part.column("text"))
                    vectors = _weights(_numbers(hashes, known.terms), offsets, known.idf)
                    some = np.flatnonzero(vectors.any(axis=1))
                    bounds = vectors[some] @ known.bounds.T + 1e-5
                    for i, bound in zip(some, bounds):
                        at, alike = _nearest(known, vectors[i], bound, neighbours)
                        labels, weight = known.labels[at], alike.astype(np.float64) ** 2
                        scores[i] = (weight @ labels + known.prior) / (weight.sum() + 1)
                        evidence[i] = list(known.ids[at[labels == 1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(id_arrow))],
                    names=["doc_id", "score", "evidence"])

    evidence_type = "string" if id_type == "string" else "bigint"
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, evidence array<{evidence_type}>")

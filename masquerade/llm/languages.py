"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A run of three symbols is bound
into one vector by multiplying the letters' vectors, each rotated by its place.
A text's profile is the sum (bundle) of its three-symbol vectors, and a
language's prototype is the sum of the unit profiles of its training texts.  A
text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.textarrays import code_points, folded_letters, slices

WIDTH = 512
#: Symbols: 0 is everything but letters, a to z have their own, other letters share the rest by hash.
SYMBOLS = 128
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    folded = folded_letters().astype(np.int64)
    table = np.where(folded > 0, 27 + (folded * 2654435761 >> 7) % (SYMBOLS - 27), 0)
    plain = (folded >= ord("a")) & (folded <= ord("z"))
    table[plain] = folded[plain] - ord("a") + 1
    for point in np.flatnonzero(table):
        if not chr(point).isalpha():
            table[point] = 0
    return table.astype(np.uint8)


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """Vectors of all symbols, rotated for the first, second and third place."""
    drawn = np.random.default_rng(20240301).choice(np.array([-1, 1], dtype=np.float32), (SYMBOLS, WIDTH))
    return np.stack([np.roll(drawn, 2, axis=1), np.roll(drawn, 1, axis=1), drawn])


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit profile of each text (zero if it has no letter), and whether it has a letter."""
    points, starts = code_points(texts)
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    keep = np.ones(len(symbols), dtype=bool)  # one gap between words, however long
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (owner[1:] != owner[:-1])
    symbols, owner = symbols[keep].astype(np.int32), owner[keep]
    lettered = np.bincount(owner[symbols > 0], minlength=len(texts)) > 0
    # A gap on either side of each text, so that short texts have runs of three too.
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    at = np.repeat(edges, 2)[1:-1]
    symbols = np.insert(symbols, at, 0)
    owner = np.insert(owner, at, np.repeat(np.arange(len(texts)), 2))
    inner = np.flatnonzero(owner[2:] == owner[:-2])
    codes = (symbols[inner] * SYMBOLS + symbols[inner + 1]) * SYMBOLS + symbols[inner + 2]
    used = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS ** 3))
    used = used[used > 0]
    place = np.zeros(SYMBOLS ** 3, dtype=np.int32)
    place[used] = np.arange(len(used))
    real = codes > 0
    first, second, third = _letter_vectors()
    bound = first[used // SYMBOLS ** 2] * second[used // SYMBOLS % SYMBOLS] * third[used % SYMBOLS]
    spots = owner[inner][real].astype(np.int64) * len(used) + place[codes[real]]
    counts = np.bincount(spots, minlength=len(texts) * len(used)).reshape(len(texts), len(used))
    bundle = counts.astype(np.float32) @ bound
    length = np.linalg.norm(bundle, axis=1, keepdims=True)
    return bundle / np.where(length > 0, length, 1), lettered


@dataclass(frozen=True)
class LanguageModel:
    """Unit prototypes, one row for each of ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(labelled: DataFrame, language: str = "lang") -> LanguageModel:
    """Prototypes from the rows of ``labelled`` (columns ``text`` and ``language``) with both set.

    The work is spread over the rows; one vector for each language reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                unit, lettered = profiles(part.column("text"))
                names = np.array(part.column("language").to_pylist(), dtype=object)
                found = sorted(set(names[lettered]))
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found, pa.string()),
                        pa.array([unit[lettered & (names == n)].sum(axis=0) for n in found], pa.list_(pa.float32())),
                    ], names=["language", "bundle"])

    rows = labelled.select("text", F.col(language).alias("language")).dropna()
    parts = rows.mapInArrow(sums, "language string, bundle array<float>").select("language", F.posexplode("bundle"))
    totals = parts.groupBy("language", "pos").agg(F.sum("col").alias("value")).collect()
    languages = tuple(sorted({row["language"] for row in totals}))
    prototypes = np.zeros((len(languages), WIDTH), dtype=np.float32)
    for row in totals:
        prototypes[languages.index(row["language"]), row["pos"]] = row["value"]
    length = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(languages, prototypes / np.where(length > 0, length, 1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each row of ``docs``.

    ``score`` is the cosine with the chosen prototype, 0 if it is negative.  A
    text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language.  Other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                unit, known = profiles(part.column("text"))
                if not model.languages:
                    known = np.zeros(len(unit), dtype=bool)
                alike = unit @ model.prototypes.T if model.languages else np.zeros((len(unit), 1))
                names = np.array(model.languages or (UNKNOWN,), dtype=object)[alike.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(np.where(known, names, UNKNOWN), pa.string()),
                    pa.array(np.where(known, np.clip(alike.max(axis=1), 0, 1), 0).astype(np.float64)),
                ], names=["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")

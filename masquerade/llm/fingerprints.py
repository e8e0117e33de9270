"""Fingerprints of whole texts that stay alike when a text is edited.

The CGK embedding walks over the characters of a text and, by draws that all
texts share, stays on a character or moves on.  Texts that differ by a few edits
then agree at most steps of their walks.  A fingerprint holds what the walk sees
at evenly spaced steps, between 128 and 256 of them: the spacing is a power of
two, so the fingerprints of a short and a long text have steps in common.

Edited copies are found in bands: each samples a few steps, texts that agree at
all of them are candidates, and their whole fingerprints decide.  Each text is
compared with one leader of its band first; where that leaves a band in several
parts, all its pairs across parts are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.chunks import ordered_chunks
from masquerade.llm.links import connected_by_keys, leader_links
from masquerade.llm.textarrays import mix, slices
from masquerade.operators.materialize import stored

SAMPLES = 128
#: Likeness from which two texts count as copies of each other, and the share of such pairs that some band finds.
THRESHOLD, RECALL = 0.8, 0.99
#: Steps that one band samples.
SAMPLED = 8
CHUNK_BYTES = 8 << 20
_PERIOD, _CLASSES = 4096, 64


@lru_cache(maxsize=1)
def _stays() -> np.ndarray:
    """How many steps the walk spends on a character of each class when it arrives at each step."""
    moves = np.random.default_rng(23).random((_CLASSES, _PERIOD)) < 0.5
    stays = np.ones((_CLASSES, _PERIOD), dtype=np.int32)
    run = np.ones(_CLASSES, dtype=np.int32)
    for step in range(2 * _PERIOD - 1, -1, -1):  # twice round, as the draws repeat
        run = np.where(moves[:, step % _PERIOD], 1, run + 1)
        stays[:, step % _PERIOD] = run
    return stays.ravel()


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones, and an empty text has ``0:``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    starts = np.append(0, np.cumsum(sizes))
    kind = (points % _CLASSES).astype(np.int32) * _PERIOD
    arrival, stays = np.zeros(len(points), dtype=np.int32), _stays()
    order = np.argsort(-sizes, kind="stable")
    begin, step = starts[:-1][order], np.zeros(len(texts), dtype=np.int32)
    alive = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    for i, n in enumerate(alive.tolist()):  # all texts take their i-th character at once
        at, now = begin[:n] + i, step[:n]
        arrival[at] = now
        now += stays[kind[at] + (now & (_PERIOD - 1))]
    steps = np.empty(len(texts), dtype=np.int64)
    steps[order] = step
    found = []
    for a, b, total in zip(starts[:-1], starts[1:], steps):
        level = max(0, int(total - 1).bit_length() - SAMPLES.bit_length()) if total else 0
        seen = np.searchsorted(arrival[a:b], np.arange(0, total, 1 << level), "right") - 1
        own = points[a:b].astype(np.uint64)
        three = own[seen] + (own[np.minimum(seen + 1, b - a - 1)] << np.uint64(21)) + (
            own[np.minimum(seen + 2, b - a - 1)] << np.uint64(42)) if total else own
        found.append(f"{level}:{(mix(three) >> np.uint64(56)).astype(np.uint8).tobytes().hex()}")
    return found


def likeness(left: str, right: str) -> float:
    """The share of common steps at which two fingerprints agree; 1 for two empty texts."""
    (a, x), (b, y) = (f.split(":") for f in (left, right))
    level = max(int(a), int(b))
    p, q = (np.frombuffer(bytes.fromhex(v), dtype=np.uint8)[::1 << (level - int(k))] for k, v in ((a, x), (b, y)))
    most, least = max(len(p), len(q)), min(len(p), len(q))
    return float((p[:least] == q[:least]).sum() / most) if most else 1.0


def near_prints(prints: list[str], threshold: float) -> Callable[[int], np.ndarray]:
    """A function that tells which of ``prints`` have a likeness of ``threshold`` or more to the i-th."""
    levels = np.array([int(p.split(":")[0]) for p in prints])
    seen = [np.frombuffer(bytes.fromhex(p.split(":")[1]), dtype=np.uint8) for p in prints]
    views = {}
    for top in np.unique(levels).tolist():  # what each shows at the steps of a longer text
        rows = [s[::1 << max(0, top - k)] for s, k in zip(seen, levels.tolist())]
        sizes = np.array([len(r) for r in rows])
        matrix = np.full((len(rows), sizes.max()), 256, dtype=np.uint16)
        for own, row in zip(matrix, rows):
            own[:len(row)] = row
        views[top] = matrix, sizes

    def near_to(i: int) -> np.ndarray:
        common, near = np.maximum(levels, levels[i]), np.zeros(len(prints), dtype=bool)
        for top, (matrix, sizes) in views.items():
            if top >= levels[i]:
                same = np.count_nonzero(matrix[:, :sizes[i]] == matrix[i, :sizes[i]], axis=1)
                near |= (common == top) & (same / np.maximum(np.maximum(sizes, sizes[i]), 1) >= threshold)
        return near

    return near_to


def _draws(threshold: float, recall: float) -> np.ndarray:
    """Places to sample, as shares of a walk's span: one row for each band.

    Half of a band's places lie in each half of the span, as a walk may end soon
    after the middle.  Fingerprints at the threshold then agree at all of them
    with at least the chance that the number of bands is worked out from.
    """
    chance = max(2 * threshold - 1, 0.1) ** (SAMPLED // 2)
    bands = math.ceil(math.log(1 - recall) / math.log(1 - chance))
    return (np.random.default_rng(29).random((bands, SAMPLED)) + np.arange(SAMPLED) % 2) / 2


def band_keys(fingerprint: str, draws: np.ndarray, threshold: float) -> np.ndarray:
    """A key for each band; fingerprints with one key agree at all places that the band samples."""
    level, seen = fingerprint.split(":")
    level, seen = int(level), np.frombuffer(bytes.fromhex(seen), dtype=np.uint8).astype(np.uint64)
    if not len(seen):
        return np.zeros(0, dtype=np.int64)
    own, keys = level + (len(seen) - 1).bit_length(), []
    # A walk that nearly fills its span may be near one that has just outgrown it.
    for span in range(own, own + 1 + (len(seen) << level >= threshold * (1 << own))):
        spacing = max(0, span - SAMPLES.bit_length())
        place = (draws * (1 << (span - spacing))).astype(np.int64) << (spacing - level)
        values = np.where(place < len(seen), seen[np.minimum(place, len(seen) - 1)], np.uint64(256))
        key = np.arange(len(draws), dtype=np.uint64) * np.uint64(64) + np.uint64(span)
        for column in values.T:
            key = mix(mix(key) + column)
        keys.append(key.view(np.int64))
    return np.concatenate(keys)


def edited_copies(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and fingerprint of each row of ``docs``.

    ``class_id`` is the smallest doc_id among the texts that are connected by
    fingerprints with a likeness of ``threshold`` or more.  Bands of sampled steps
    propose the links, and the whole fingerprints decide on them.  A row whose
    text is null or empty is a class of its own.  Other columns are ignored.
    """
    draws = _draws(threshold, recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = fingerprints([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.string())],
                                                 names=["doc_id", "fingerprint"])

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(p, draws, threshold) for p in batch.column("fingerprint").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vertex"), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["vertex", "keys"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pa.array([likeness(x, y) >= threshold for x, y in zip(
                batch.column("left").to_pylist(), batch.column("right").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in ("a", "b")], names=["a", "b"])

    sketched = docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {id_type}, fingerprint string")
    sketched = stored(sketched.withColumn("vertex", F.when(F.col("fingerprint") != "0:", F.xxhash64("fingerprint"))), "prints")
    one = stored(sketched.where(F.col("vertex").isNotNull()).groupBy("vertex").agg(
        F.min("doc_id").alias("first"), F.first("fingerprint").alias("fingerprint")), "vertices")
    placed = one.select("vertex", "fingerprint").mapInArrow(band, "vertex bigint, keys array<bigint>")
    placed = stored(placed, "bands").select("vertex", F.explode("keys").alias("key"))
    pairs = leader_links(placed)
    prints = one.select("vertex", "fingerprint")
    both = pairs.join(prints.toDF("a", "left"), "a").join(prints.toDF("b", "right"), "b")
    links = both.select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint")
    parts = connected_by_keys(placed, links, prints, lambda found: near_prints(found, threshold))
    named = one.select("vertex", "first").join(parts.toDF("vertex", "part"), "vertex", "left").withColumn(
        "part", F.coalesce("part", "vertex"))
    firsts = stored(named.groupBy("part").agg(F.min("first").alias("class_id")), "firsts")
    classes = stored(named.join(firsts, "part").select("vertex", "class_id"), "classes")
    return sketched.join(classes, "vertex", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "fingerprint")


def compare_with_next(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Fingerprints of each row, of its half-replaced text, and their likeness.

    The next row is the one with the next smaller doc_id, and after the smallest
    the largest.  The edited text has its last half replaced by as many
    characters from the start of the next text.  A null text is empty.  Rows
    with one id follow the order of their texts.  Other columns are ignored.
    """
    chunk, _ = ordered_chunks(docs, "doc_id", "text", chunk_bytes)
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), chunk.alias("chunk"))
    ends = placed.groupBy("chunk").agg(F.max("doc_id").alias("last")).orderBy("chunk").collect()
    ends = [e for e in ends if e["last"] is not None]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The last row of each chunk is also sent to the following chunk, whose first row it is next to.
    told = [(e["last"], ends[(i + 1) % len(ends)]["chunk"]) for i, e in enumerate(ends)]
    told = docs.sparkSession.createDataFrame(told, f"doc_id {id_type}, also int")
    own = placed.join(F.broadcast(told), "doc_id", "left")
    sent = F.filter(F.array(F.struct(F.col("chunk").alias("to"), F.lit(False).alias("guest")),
                            F.struct(F.col("also").alias("to"), F.lit(True).alias("guest"))), lambda s: s["to"].isNotNull())
    rows = own.select("doc_id", "text", F.explode(sent).alias("s")).select("doc_id", "text", "s.to", "s.guest")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "descending"), ("doc_id", "ascending"), ("text", "ascending")])
        guests = sum(table.column("guest").to_pylist())
        texts = table.column("text").to_pylist()
        before, texts = texts[:guests][-1:] or [""], texts[guests:]
        nexts = before + texts[:-1]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, nexts)]
        prints = fingerprints(before + texts)
        changed = fingerprints(edited)
        return pa.table({
            "doc_id": table.column("doc_id").slice(guests),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(prints[1:], pa.string()),
            "edited_fingerprint": pa.array(changed, pa.string()),
            "near_edited": pa.array([likeness(a, b) for a, b in zip(prints[1:], changed)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(prints[1:], prints[:-1])], pa.float64()),
        })

    return rows.groupBy("to").applyInArrow(
        compare, f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")

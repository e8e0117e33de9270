"""Remove passages that already occur earlier in the corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A window
repeats if an equal one starts earlier: in a row with a smaller id, or earlier
in the same row.  The words that repeated windows cover form maximal intervals,
and those are removed.

The count runs in two grouped steps around one shuffle of the texts:

1. rows are cut into chunks that follow the id.  Each chunk sends its distinct
   hashes, divided by value over buckets.  A passage shared by a third of all
   rows is still sent once per chunk;
2. each bucket tells each chunk, with one bit per hash, which of them an earlier
   chunk has too.  The chunk finds repeats within itself by its own sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from itertools import compress
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.chunks import ordered_chunks
from masquerade.llm.textarrays import code_points, runs, slices, window_hashes, word_hashes

WINDOW = 20
#: Text in one chunk, and in the windows of one bucket.
CHUNK_BYTES = 8 << 20
_REQUEST = "bucket int, chunk int, hashes binary"
_ANSWER = "chunk int, bucket int, seen binary"


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _windows(table: pa.Table, size: int):
    """Hashes of all windows in order, the word each starts at, and each text's offset among the words."""
    hashes, first, offsets, seen = [], [], [np.zeros(1, dtype=np.int64)], 0
    for part in slices(table, "text"):
        points, starts = code_points(part.column("text"))
        begins, ends, own = runs((points != 32) & ((points < 9) | (points > 13)), starts)
        h, f = window_hashes(word_hashes(points, begins, ends), own, size)
        hashes.append(h)
        first.append(f + seen)
        offsets.append(own[1:] + seen)
        seen += len(begins)
    return np.concatenate(hashes), np.concatenate(first), np.concatenate(offsets)


def _limits(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes; a bucket is a range of values."""
    edges = [(b << 64) // buckets for b in range(buckets)]
    return np.append(np.searchsorted(hashes, np.array(edges, dtype=np.uint64)), len(hashes))


def repeated_passages(docs: DataFrame, window: int = WINDOW, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, removed, kept_text.

    Words are runs of anything but ASCII white space.  ``removed`` lists the
    maximal intervals of word positions (``begin`` inclusive, ``end``
    exclusive) that are cut, and ``kept_text`` joins the other words by one
    space.  A null text has no words and an empty ``kept_text``.  Among rows
    with one id, the order of their texts decides which is earlier; a null id
    comes before all others.  Other columns of ``docs`` are ignored.
    """
    chunk, chunks = ordered_chunks(docs, "doc_id", "text", chunk_bytes)
    buckets = max(8, chunks)
    # Spelled out so that both steps below share one exchange of the texts.
    placed = docs.select("doc_id", "text", chunk.alias("chunk"))

    def ask(table: pa.Table) -> pa.Table:
        own = np.unique(_windows(_in_order(table), window)[0])
        at = _limits(own, buckets)
        full = np.flatnonzero(np.diff(at))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "chunk": pa.array(np.full(len(full), table.column("chunk")[0].as_py()), pa.int32()),
            "hashes": pa.array([own[at[b]:at[b + 1]].tobytes() for b in full], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
        ends = np.cumsum([len(x) for x in parts])
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        later = np.zeros(len(every), dtype=bool)
        later[order[1:]] = every[order[1:]] == every[order[:-1]]
        flags = np.split(later, ends[:-1])
        told = pa.array([i for i, f in enumerate(flags) if f.any()], pa.int64())
        return pa.table({
            "chunk": table.column("chunk").take(told),
            "bucket": table.column("bucket").take(told),
            "seen": pa.array([np.packbits(flags[i]).tobytes() for i in told.to_pylist()], pa.binary()),
        })

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table)
        hashes, first, offsets = _windows(table, window)
        own, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
        at, seen = _limits(own, buckets), np.zeros(len(own), dtype=bool)
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("seen").to_pylist()):
            n = at[bucket + 1] - at[bucket]
            seen[at[bucket]:at[bucket + 1]] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=n)
        repeats = first[seen[which] | (earliest[which] != np.arange(len(hashes)))]
        change = np.zeros(offsets[-1] + window + 1, dtype=np.int32)
        change[repeats] += 1  # a window begins at a word once
        change[repeats + window] -= 1
        gone = np.cumsum(change[:offsets[-1]]) > 0
        begins, ends, spans = runs(gone, offsets)
        kept = []
        for i, text in enumerate(table.column("text")):
            words = (text.as_py() or "").encode().split()  # of bytes: ASCII white space only
            keep = ~gone[offsets[i]:offsets[i + 1]]
            kept.append(b" ".join(words if keep.all() else compress(words, keep.tolist())).decode())
        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_words": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(np.append(0, np.cumsum(gone))[offsets])),
            "removed": pa.ListArray.from_arrays(
                pa.array(spans, pa.int32()),
                pa.StructArray.from_arrays([
                    pa.array(begins - np.repeat(offsets[:-1], np.diff(spans))),
                    pa.array(ends - np.repeat(offsets[:-1], np.diff(spans))),
                ], names=["begin", "end"]),
            ),
            "kept_text": pa.array(kept, pa.string()),
        })

    texts = placed.groupBy("chunk")
    answers = texts.applyInArrow(ask, _REQUEST).groupBy("bucket").applyInArrow(answer, _ANSWER)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(
        cut,
        f"doc_id {id_type}, n_words bigint, n_removed bigint, "
        "removed array<struct<begin: bigint, end: bigint>>, kept_text string",
    )

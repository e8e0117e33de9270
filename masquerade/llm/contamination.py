"""Find benchmark items that a corpus contains, also with edits spread over all of their words.

Texts are compared as lower-case words joined by one space.  The CGK embedding
walks at random over the characters of a text, with the same draws for all texts,
which turns a small edit distance into a small Hamming distance.  A walk starts at
each word of the corpus and of the items, and a few of its characters are sampled.
Where the samples of two walks agree, a window of the item's size may hold the item.
A window has as many walks as words, times ``REPEATS``, and any one of them will do.
A lower bound of the edit distance, taken over pieces of the item, drops windows that
agree by chance, and the exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.textarrays import code_points, folded_letters, runs, slices

#: Edits as a share of the item's length, at most.
MAX_EDITS = 0.2
#: Characters sampled from a walk, the steps between them, and walks that start at each word.
#: With these, at least 0.98 of items of 15 words and more are found at 18 to 19 % edits, and all at 15 %.
SAMPLED, GAP, REPEATS = 9, 4, 3
#: Characters of the items that one pass over the texts looks for; more are taken in turn.
ITEM_CHARS = 4_000_000
#: Characters are told apart by so many classes where a bound is enough.
_CLASSES = 64
#: Windows of one item that start in the same stretch of so many characters are looked at together.
_STRETCH = 32
_STEPS = (SAMPLED - 1) * GAP + 1
_MOVES = np.random.default_rng(7).integers(0, 2, (REPEATS, _STEPS, _CLASSES)).astype(np.int64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(44)


class _Folded:
    """Texts as lower-case words joined by one space."""

    def __init__(self, texts: pa.Array):
        points, starts = code_points(texts)
        points = folded_letters()[points]
        inside = points > 0
        begins, _, self.words = runs(inside, starts)
        keep = inside.copy()
        if len(keep):
            keep[1:] |= inside[:-1]  # the first other character after a word becomes a space
        place = np.append(0, np.cumsum(keep))
        self.points = np.append(np.where(inside, points, 32)[keep], 0)
        # A walk that begins at the last word may run on for all of its steps.
        self.classes = np.append((self.points % _CLASSES).astype(np.uint8), np.zeros(_STEPS, dtype=np.uint8))
        self.begins = place[begins]  # of each word
        self.starts = place[starts]  # of each text

    def walks(self, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the characters sampled on the walk from each word, and where the walk ends."""
        at, found = self.begins.copy(), np.zeros(len(self.begins), dtype=np.uint64)
        for step, moves in enumerate(_MOVES[draw]):
            char = self.classes.take(at)
            if step % GAP == 0:
                found = (found + char) * _BASE
            at += moves.take(char)
        return found, at

    def cut(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The characters from each begin to its end, as rows filled up with zeros."""
        at = begins[:, None] + np.arange(int((ends - begins).max(initial=0)))
        return np.where(at < ends[:, None], self.points[np.minimum(at, len(self.points) - 1)], 0)


class _Items:
    """What a pass needs to know of the items; bounded by ``ITEM_CHARS``, and sent to every task."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.folded = ids, (folded := _Folded(pa.array(texts, pa.string())))
        self.ends = folded.starts[1:].copy()
        spaced = (self.ends > folded.starts[:-1]) & (folded.points[self.ends - 1] == 32)
        self.ends -= spaced
        self.sizes = self.ends - folded.starts[:-1]
        owner = np.searchsorted(folded.words, np.arange(len(folded.begins)), "right") - 1
        self.walks = []
        for draw in range(REPEATS):
            keys, last = folded.walks(draw)
            whole = np.flatnonzero(last <= self.ends[owner])
            whole = whole[np.argsort(keys[whole], kind="stable")]
            likely = np.zeros(1 << 20, dtype=bool)
            likely[(keys[whole] >> _TOP).astype(np.int64)] = True
            self.walks.append((likely, keys[whole], owner[whole], (folded.begins - folded.starts[owner])[whole]))
        # Pieces of up to 64 characters; for each class of characters, a bit for each place that has it.
        self.pieces = -(-self.sizes // 64)
        self.first = np.cumsum(self.pieces) - self.pieces
        item = np.repeat(np.arange(len(ids)), self.pieces)
        self.offset = 64 * (np.arange(len(item)) - self.first[item])
        self.length = np.minimum(self.sizes[item] - self.offset, 64)
        self.bits = np.zeros((len(item), _CLASSES), dtype=np.uint64)
        for place in range(64):
            some = np.flatnonzero(self.length > place)
            char = folded.classes[folded.starts[item[some]] + self.offset[some] + place]
            self.bits[some, char] |= np.uint64(1 << place)


def _bound(folded: _Folded, items: _Items, item: np.ndarray, start: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """At least so many edits lie between each item and any text that begins near ``start``.

    The bit-parallel edit distance of Myers, for each piece of the item by itself.
    """
    count = items.pieces[item]
    pair = np.repeat(np.arange(len(item)), count)
    piece = np.arange(len(pair)) + np.repeat(items.first[item] - (np.cumsum(count) - count), count)
    at = np.maximum(start[pair] + items.offset[piece] - slack[pair], 0)
    bits, row = items.bits.ravel(), piece * _CLASSES
    top, one = (items.length[piece] - 1).astype(np.uint64), np.uint64(1)
    plus, minus = np.full(len(pair), ~np.uint64(0)), np.zeros(len(pair), dtype=np.uint64)
    edits = items.length[piece].copy()
    fewest = edits.copy()
    for _ in range(int((2 * slack).max(initial=0)) + _STRETCH + 64):
        equal = bits.take(row + folded.classes.take(at, mode="clip"))
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        more, less = minus | ~(across | plus), plus & across
        edits += ((more >> top) & one).astype(np.int64) - ((less >> top) & one).astype(np.int64)
        np.minimum(fewest, edits, out=fewest)
        more, less = more << one, less << one
        plus, minus = less | ~(down | more), more & down
        at += 1
    return np.bincount(pair, weights=fewest, minlength=len(item))


def _edits(items: np.ndarray, sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The smallest edit distance between each item and any part of its window."""
    row = np.zeros((len(items), windows.shape[1] + 1), dtype=np.int32)
    along = np.arange(windows.shape[1] + 1, dtype=np.int32)
    found = np.zeros(len(items), dtype=np.int32)
    for i in range(int(sizes.max(initial=0))):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (windows != items[:, i:i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - along, axis=1) + along
        done = sizes == i + 1
        found[done] = row[done].min(axis=1)
    return found


def _search(folded: _Folded, items: _Items) -> list[tuple[int, int, int]]:
    """(text, item, edits) of each item near some window of each text."""
    stretches = len(folded.points) // _STRETCH + 1
    places = []
    for draw, (likely, known, owner, offset) in enumerate(items.walks):
        keys, _ = folded.walks(draw)
        maybe = np.flatnonzero(likely[(keys >> _TOP).astype(np.int64)])
        low = np.searchsorted(known, keys[maybe], "left")
        count = np.searchsorted(known, keys[maybe], "right") - low
        word = np.repeat(maybe, count)
        entry = np.arange(len(word)) + np.repeat(low - (np.cumsum(count) - count), count)
        text = np.searchsorted(folded.words, word, "right") - 1
        start = np.maximum(folded.begins[word] - offset[entry], folded.starts[text])
        places.append((text * len(items.ids) + owner[entry]) * stretches + start // _STRETCH)
    found = np.unique(np.concatenate(places))
    best: dict[tuple[int, int], int] = {}
    for part in range(0, len(found), 2048):
        pair, stretch = np.divmod(found[part:part + 2048], stretches)
        text, item = np.divmod(pair, len(items.ids))
        start, size = stretch * _STRETCH, items.sizes[item]
        slack = np.ceil(size * MAX_EDITS).astype(np.int64) + 1
        near = np.flatnonzero(_bound(folded, items, item, start, slack) <= MAX_EDITS * size)
        text, item, start, size, slack = (x[near] for x in (text, item, start, size, slack))
        windows = folded.cut(np.maximum(start - slack, folded.starts[text]),
                             np.minimum(start + _STRETCH + size + slack, folded.starts[text + 1]))
        edits = _edits(items.folded.cut(items.folded.starts[item], items.ends[item]), size, windows)
        for a, b, e, n in zip(text.tolist(), item.tolist(), edits.tolist(), size.tolist()):
            if e <= MAX_EDITS * n:
                best[a, b] = min(e, best.get((a, b), e))
    return [(a, b, e) for (a, b), e in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits and item_chars for each item that a text of ``docs`` contains.

    An item is contained if some part of the text comes within ``MAX_EDITS`` of
    its length.  ``benchmark`` has ``item_id`` and ``text`` and is the query set:
    it is read in blocks of about ``ITEM_CHARS``.  Items too short for a walk
    (about 16 characters), and null texts on either side, match nothing.
    Repeated documents are reported as often as they occur.
    """
    queries = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 1) // ITEM_CHARS)
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        known = docs.sparkSession.sparkContext.broadcast(_Items([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    hits = _search(_Folded(part.column("text")), known.value)
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([known.value.ids[h[1]] for h in hits], pa.string() if item_type == "string" else pa.int64()),
                        pa.array([h[2] for h in hits], pa.int64()),
                        pa.array([int(known.value.sizes[h[1]]) for h in hits], pa.int64()),
                    ], names=["doc_id", "item_id", "edits", "item_chars"])

        out = f"doc_id {id_type}, item_id {item_type if item_type == 'string' else 'bigint'}, edits bigint, item_chars bigint"
        found.append(docs.select("doc_id", "text").mapInArrow(search, out))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole

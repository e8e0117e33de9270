"""Pack tokenised documents into training sequences of fixed length with little padding.

A document is cut into whole sequences and one remainder, so most remainders are
whole documents.  Packing the pieces is a cutting-stock problem over the
histogram of their lengths, which has a bounded size however many pieces there
are.  Column generation solves its linear program: each column is a pattern,
a set of lengths that share a sequence, and a knapsack dynamic program finds the
pattern that helps most.  The solution is rounded to whole numbers of sequences,
and a join on length class and rank puts every piece into its place.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.llm.textarrays import slices
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import number_rows

LENGTH = 2048
END_ID = 1
#: Lengths are rounded up to a multiple of this when patterns are made.
STEP = 8
#: The program is solved once no solution can need fewer sequences by more than this share.
GAP = 0.0005
#: Words whose ids a task remembers, at most; then it starts afresh.
WORDS = 1_000_000


#: Letters and the signs after them.  Accents that follow their letter are not among the signs: the tokenizer joins the two.
_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:;=-@\[-^`{-~¡«·»¿‐-‧]*)")


class _Remembered(dict):
    """A dictionary that works out what it doesn't hold yet."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self._find(key)
        return found


class WordTokenizer:
    """Token ids of texts, remembering the ids of words seen before.

    That is exact for tokenizers that never join characters across white space.
    If the tokenizer also ignores case and parts letters from other signs, plain
    words go straight to its model.  Probes test both; without the first, each
    text is tokenised whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self._bytes = Tokenizer(self._model)
        self._bytes.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        parts = ["It's", "3rd", "été,", "TWO...", "Über-all", "(x)", "Ça", "nightingales!?"]
        self._by_word = all(self._encode(gap.join(parts)) == b"".join(map(self._encode, parts)) for gap in (" ", "\n", "  "))
        self._parts = _Remembered(self._part)
        self._words = _Remembered(self._word)
        self._plain = all(
            self._encode(word + sign) == self._part(word.lower()) + (self._part(sign) if sign else b"")
            for word in ("Été", "TWO", "über", "Nightingales", "a") for sign in ("", ".", "!?", "***", "\"),"))

    def _encode(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        if part.isascii():
            return array("I", [token.id for token in self._model.tokenize(part)]).tobytes()
        return array("I", self._bytes.encode(part, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        plain = _WORD.fullmatch(word.lower()) if self._plain else None
        if not plain:
            return self._encode(word)
        return self._parts[plain[1]] + (self._parts[plain[2]] if plain[2] else b"")

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if not self._by_word:
            return self._encode(text)
        for known in (self._words, self._parts):
            if len(known) > WORDS:
                known.clear()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of each piece of each document.

    A document is the ids of its text and ``end_id``; a null text is empty.
    ``tokenizer`` is a file that every executor can read at the same path.
    ``with_ids`` adds the ids themselves, as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, WordTokenizer(tokenizer))
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                owner, start, size, check, total, content = [], [], [], [], [], []
                for i, text in enumerate(part.column("text")):
                    ids = known.ids(text.as_py() or "") + end
                    for at in range(0, len(ids), 4 * length):
                        piece = ids[at:at + 4 * length]
                        owner.append(i)
                        start.append(at // 4)
                        size.append(len(piece) // 4)
                        check.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                        content += [piece] * with_ids
                columns = {"doc_id": part.column("doc_id").take(pa.array(owner, pa.int64()))}
                for name, values in (("start", start), ("length", size), ("ids_crc32", check), ("doc_tokens", total)):
                    columns[name] = pa.array(values, pa.int64())
                if with_ids:
                    columns["ids"] = pa.array(content, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of the largest total worth that fits into ``room`` (an unbounded knapsack)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), "right")  # ``sizes`` rise
    for r in range(1, room + 1):
        best[r] = best[r - 1]
        if fits[r]:
            values = best[r - sizes[:fits[r]]] + worth[:fits[r]]
            i = int(values.argmax())
            if values[i] > best[r] + 1e-12:
                best[r], last[r] = values[i], i
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return float(best[room]), pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, as {place in ``sizes``: pieces}, and how often each is used, covering ``demand`` exactly.

    ``sizes`` rise and fit into ``room``.
    """
    if not len(sizes):
        return []
    # Revised simplex method; the first basis fills a sequence with pieces of one size.
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand
    cost = np.ones(len(sizes))
    while True:
        worth = cost @ inverse
        low = int(worth.argmin())
        if worth[low] < -1e-9:  # more pieces of this size than there are would help: allow a gap instead
            column, price = np.zeros(len(sizes)), 0.0
            column[low] = -1
        else:
            value, column = _best_pattern(worth, sizes, room)
            price = 1.0
            if value <= 1 + GAP:
                break
        change = inverse @ column
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out], cost[out] = column, price
        amounts = amounts - ratios[out] * change
        amounts[out] = ratios[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    left = demand.astype(np.int64).copy()
    used: Counter[tuple[tuple[int, int], ...]] = Counter()

    def use(column: np.ndarray, most: int) -> None:
        some = np.flatnonzero(column > 0)
        times = min([most, *(left[some] // column[some].astype(np.int64))])
        if times > 0:
            used[tuple((int(i), int(column[i])) for i in some)] += int(times)
            left[some] -= times * column[some].astype(np.int64)

    patterns = [j for j in np.argsort(-(amounts % 1), kind="stable") if cost[j]]
    for j in patterns:
        use(basis[:, j], int(amounts[j] + 1e-9))
    for j in patterns:
        use(basis[:, j], 1)
    while left.any():  # a few sequences' worth for each size: the largest piece first, then what fits best
        column, space = np.zeros(len(sizes)), room
        while (fit := np.flatnonzero((left - column > 0) & (sizes <= space))).size:
            column[fit[-1]] += 1
            space -= sizes[fit[-1]]
        use(column, 1 << 62)
    return [(dict(pattern), times) for pattern, times in used.items()]


def pack(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """``cut`` (from :func:`pieces`) with the ``sequence_id`` and ``offset`` of each piece.

    Every sequence holds at most ``length`` ids.  Offsets are gapless from 0 in
    each, and sequences are numbered from 0.  Repeated documents are packed as
    often as they occur.
    """
    step = STEP if length % STEP == 0 else 1
    room = length // step
    cut = stored(cut.withColumn("_class", F.ceil(F.col("length") / step).cast("int")), "pieces")
    histogram = sorted((r["_class"], r["count"]) for r in cut.groupBy("_class").count().collect())
    sizes = np.array([h[0] for h in histogram], dtype=np.int64)
    demand = np.array([h[1] for h in histogram], dtype=np.float64)

    places, sequence, taken = [], 0, Counter()
    for pattern, times in cutting_patterns(sizes, demand, room):
        for i, each in pattern.items():
            places.append((int(sizes[i]), taken[i], taken[i] + each * times, each, sequence))
            taken[i] += each * times
        sequence += times
    spots = cut.sparkSession.createDataFrame(places, "_class int, _from bigint, _to bigint, _each bigint, _first bigint")

    ranked = number_rows(cut, ("_class",), name="_rank", number_type="bigint").withColumn("_rank", F.col("_rank") - 1)
    # A few rows for each of at most length / STEP classes.
    within = (ranked["_class"] == spots["_class"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(spots), within).drop(spots["_class"])
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy(F.col("_class").desc(), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return placed.select(*(c for c in cut.columns if c != "_class"), "sequence_id", offset)

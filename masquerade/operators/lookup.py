"""Find a few known keys in a large table without shuffling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19
"""Words of 64 bits that mark the wanted keys; they are sent to every executor, some 20 MB at most."""


def _place(key: str) -> tuple[Column, Column]:
    """The word that marks a key, and the three bits that it sets there."""
    digest = F.xxhash64(key)
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{key}`), {at}) & 63 as int))") for at in (40, 46, 52)]
    return F.pmod(digest, F.lit(WORDS)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``wanted``, and a few others; a join must follow.

    Of the others, under one in a hundred stays while ``wanted`` has up to a
    million keys, and more of them beyond that.  Rows stay where they lie.
    """
    word, bits = _place(key)
    marks = wanted.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_marks"))
    marked = rows.withColumns({"_word": word, "_bits": bits}).join(F.broadcast(marks), "_word")
    return marked.where(F.col("_marks").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(*rows.columns)

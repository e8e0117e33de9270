"""Mix the documents of several sources in given proportions, evenly from start to end.

1. ``source_targets`` shares out the words of the mix by weight.  No source gives
   its words more than ``repeats`` times; what it can't give, the others share.
2. Slots of the mix are numbered 0, 1, 2, ...  A golden-ratio sequence gives each
   slot a point; the points fill the line evenly at every length.  The point's place
   among the sources' cumulated targets names the source of the slot.  So every
   stretch of the mix holds the sources in their proportions.
3. The documents of a source are laid end to end in shuffled order, over and over
   up to its target, and cut into as many blocks of equal length as it has slots.
   Its n-th slot takes its n-th block.

All of it is plain Spark SQL.  Order and points follow from hashes and slot
numbers, so a rerun gives the same mix.

Null texts have no words, and documents without words are never taken; nor are
those of a source whose weight is null, 0 or less.  A null source is one of its
own.  Rows with one id count each for itself.  An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.llm.totals import running_totals
from masquerade.operators.materialize import stored
from masquerade.operators.numbering import id_range, number_rows

#: Words of a slot, about.
SLOT_WORDS = 2048
#: A word is a run of characters between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the golden ratio on a line of 2**32 points; slot numbers count modulo 2**31.
_GOLDEN, _LINE, _SLOTS = 2654435769, 1 << 32, 1 << 31
#: Stretches that the cumulated targets are looked up by.
_CELLS = 4096
#: Rows of a source that a task sorts, about, and the fewest parts that a source is cut into.
_PART_ROWS, _LEAST_PARTS = 1 << 16, 1 << 8


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weight: Column, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to ``sizes``, which has one row for each source and its ``source_size``.

    The targets sum to ``share`` times all sizes and are in proportion to
    ``weight``, except that none exceeds ``repeats`` times its source's size.
    ``weight`` may use the columns source, source_size and source_no, the
    source's place by code points from 0, null last.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    placed = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weighed = placed.withColumn("weight", F.greatest(F.coalesce(weight, F.lit(0)), F.lit(0)).cast("double"))
    # Sources reach their limits in the order of limit / weight.  The first one for which the words
    # left, shared by weight, stay within its limit sets how much a unit of weight gets.
    limit = F.col("source_size") * F.lit(float(repeats))
    reach = every.orderBy(F.col("reach").asc_nulls_last(), "source_no")
    full = F.coalesce(F.sum("limit").over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(reach.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = weighed.withColumns({"limit": F.when(F.col("weight") > 0, limit).otherwise(0.0),
                                  "reach": F.try_divide(limit, "weight")}).withColumns({
        "unit": F.try_divide(F.sum("source_size").over(every) * F.lit(share) - full, open_weight)})
    unit = F.max(F.when(F.col("reach") >= F.col("unit"), F.col("unit"))).over(every)
    return filled.withColumn("target", F.least("limit", unit * F.col("weight"))).select(
        *sizes.columns, "source_no", "target")


def _slots(targets: DataFrame, due: int, sources: int) -> DataFrame:
    """source_no and slot: first a slot for every source that gives words, then those that the sequence deals."""
    earlier = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    width = due // _CELLS + 1
    spans = targets.where("due > 0").withColumn("low", F.coalesce(F.sum("due").over(earlier), F.lit(0)))
    spans = spans.withColumn("high", F.col("low") + F.col("due")).select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    point = (F.col("id") % _SLOTS * F.lit(_GOLDEN)) % _LINE
    dealt = targets.sparkSession.range(math.ceil(due / SLOT_WORDS)).withColumn(
        "at", F.floor(point / _LINE * due)).withColumn("cell", F.floor(F.col("at") / width))
    named = dealt.join(spans, "cell").where("low <= at AND at < high")
    first = Window.partitionBy(F.lit(0)).orderBy("source_no")
    opening = targets.where("due > 0").select("source_no", (F.row_number().over(first) - 1).cast("bigint").alias("slot"))
    return opening.union(named.select("source_no", F.col("id") + sources))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.0, repeats: int = 1, key: str = "doc_id") -> DataFrame:
    """The pieces of the documents that the mix takes, and where they stand in it.

    One row for each piece: ``slot`` and ``offset`` (in words) place it in the
    mix; ``start`` and ``length`` say which words of the document it has.  A
    document that isn't taken has one row with a null slot and a length of 0.
    The row also has ``key``, the document's ``size``, its ``source_size`` and
    ``target``, and ``source_no`` and ``row_no``, which together tell rows apart.
    For ``weight``, ``share`` and ``repeats`` see :func:`source_targets`.
    """
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key), "text"), 1)
    rows = stored(docs.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size"),
                              shuffled.alias("shuffled")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = stored(source_targets(sizes, weight, share, repeats).withColumn("due", F.round("target").cast("bigint")), "targets")
    totals = targets.agg(F.coalesce(F.sum("due"), F.lit(0)), F.count_if(F.col("due") > 0), F.coalesce(F.sum("rows"), F.lit(0))).first()
    due, sources, count = totals

    slots = stored(_slots(targets, due, sources), "slots")
    turns = number_rows(slots, ["source_no"], ["slot"], "turn", "bigint", split=id_range("slot"))
    dealt = targets.join(slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("turns")), "source_no", "left")

    parts = max(_LEAST_PARTS, 1 << math.ceil(math.log2(count / _PART_ROWS + 1)))
    known = dealt.select(F.col("source").alias("name"), "source_no", "source_size", "target", "due", "turns")
    placed = stored(rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "placed")
    laid = running_totals(placed, ["source_no"], F.floor(F.col("shuffled") / ((1 << 63) // parts)),
                          ["shuffled", "key", "size"], {"until": F.col("size"), "row_no": F.lit(1)})

    # The copies of each document on its source's line, up to the target, and the blocks that they touch.
    length, longer = F.expr("due div turns"), F.expr("due % turns")
    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: i * F.col("source_size") + F.col("until") - F.col("size"))
    taken = F.when((F.col("size") > 0) & (F.col("due") > 0), F.filter(copies, lambda at: at < F.col("due")))
    spread = laid.withColumns({"length": length, "longer": longer}).withColumn("begin", F.explode_outer(taken))
    spread = spread.withColumn("end", F.least(F.col("begin") + F.col("size"), "due"))

    def block(at: Column) -> Column:
        edge = F.col("longer") * (F.col("length") + 1)
        return F.when(at < edge, F.floor(at / (F.col("length") + 1))).otherwise(
            F.col("longer") + F.floor((at - edge) / F.greatest("length", F.lit(1))))

    def opens(number: Column) -> Column:
        return number * F.col("length") + F.least(number, "longer")

    touched = F.when(F.col("begin").isNotNull(), F.sequence(block(F.col("begin")), block(F.col("end") - 1)))
    pieces = spread.withColumn("block", F.explode_outer(touched))
    low, high = F.greatest("begin", opens(F.col("block"))), F.least("end", opens(F.col("block") + 1))
    cut = pieces.select("key", "size", "source_no", "source_size", "target", "row_no", (F.col("block") + 1).alias("turn"),
                        (low - opens(F.col("block"))).alias("offset"), (low - F.col("begin")).alias("start"),
                        F.when(F.col("block").isNotNull(), high - low).otherwise(0).alias("length"))
    return cut.join(turns, ["source_no", "turn"], "left").select(
        "slot", "offset", F.col("key").alias(key), "start", "length", "size", "source_no", "source_size", "target", "row_no")

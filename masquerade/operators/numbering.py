"""Number the rows of each group 1..k without sending a whole group to one task.

``row_number()`` over ``Window.partitionBy(group)`` puts every row of a group
into one task.  A placeholder identity that holds a third of all records would
then be sorted by a single core.  Here each group is split into parts that
follow its order:

1. count the rows of each part, a partial aggregate that folds a hot group
   where its rows lie;
2. turn the counts of a group into running offsets, one small row for each part;
3. number the rows within each part, and add the part's offset.

The number depends on a row's values alone, never on the partition it is in.
The plan is the same for every size.

Rows that tie on (group, order columns) may receive their numbers in any order;
callers choose order columns so that such rows are identical in their output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.functions.keyed import row_digest

#: Parts that a group is dealt into, by a hash of the row, where no order is asked for.
PARTS = 4096
#: Copies of a row that a task makes at once.
COPIES_AT_ONCE = 4096
_PART, _KEY, _BEFORE = "_nr_part", "_nr_key", "_nr_before"
_FIRST, _COPIES = "_nr_first", "_nr_copies"


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    name: str = "rowNumber",
    number_type: str = "int",
    split: Column | None = None,
) -> DataFrame:
    """Add ``name`` numbering each group's rows 1..k in ``order_cols`` order (NULLs first).

    NULL group values form groups of their own.  The result has the input's
    columns followed by ``name``.  A group is split by ``split``, a value that
    never falls as the order rises: by default the first of ``order_cols``.  It
    should take many values within a hot group, but far fewer than it has rows.
    ``df`` is read twice, the first time for the group and that value only.
    """
    row = F.xxhash64(*(F.col(c) for c in df.columns))
    hashed = F.pmod(row, F.lit(PARTS))
    part = split if split is not None else F.col(order_cols[0]) if order_cols else hashed
    fields = [F.col(c).cast("string") for c in group_cols]
    # A fixed-size key: the join and the window share one exchange, and long values stay out of it.
    key = row_digest(*fields, F.col(_PART).cast("string"))
    placed = df.withColumn(_PART, part).withColumn(_KEY, key)

    group = [row_digest(*fields).alias("_nr_group")] if group_cols else [F.lit(0).alias("_nr_group")]
    counts = placed.select(*group, _KEY, _PART).groupBy("_nr_group", _KEY, _PART).agg(F.count(F.lit(1)).alias("_nr_n"))
    earlier = Window.partitionBy("_nr_group").orderBy(F.col(_PART).asc_nulls_first(), _KEY)
    before = F.coalesce(F.sum("_nr_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col(_KEY), before.alias(_BEFORE))

    # Without an order, a hash of the row makes a repeated task number its rows as the first did.
    order = [F.col(c).asc_nulls_first() for c in order_cols] or [row]
    within = Window.partitionBy(_KEY).orderBy(*order)
    numbered = placed.join(offsets, _KEY).withColumn(name, (F.row_number().over(within) + F.col(_BEFORE)).cast(number_type))
    return numbered.select(*(F.col(f"`{c}`") for c in df.columns if c != name), name)


def number_alike(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The distinct rows of ``df``, with the first number and the count of their copies in their group.

    Copies are counted where they lie, so a group costs its distinct rows, which
    are numbered in one task, however often each occurs.  What depends on a row's
    values alone is best added before :func:`each_copy` brings the copies back.
    """
    alike = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    earlier = Window.partitionBy(*group_cols).orderBy(*(F.col(c).asc_nulls_first() for c in order_cols)).rowsBetween(
        Window.unboundedPreceding, -1)
    return alike.withColumn(_FIRST, F.coalesce(F.sum(_COPIES).over(earlier), F.lit(0)) + 1)


def each_copy(alike: DataFrame, name: str = "rowNumber", number_type: str = "int") -> DataFrame:
    """Every copy that :func:`number_alike` counted, with its number; the copies of one row are made by many tasks."""
    step = F.lit(COPIES_AT_ONCE)
    blocks = F.sequence(F.col(_FIRST), F.col(_FIRST) + F.col(_COPIES) - 1, step)
    last = F.least(F.col("_block") + step, F.col(_FIRST) + F.col(_COPIES)) - 1
    spread = alike.withColumn("_block", F.explode(blocks)).withColumn("_last", last)
    # With a fixed number, since adaptive execution would join these small partitions again.
    tasks = int(alike.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = spread.repartition(tasks, F.xxhash64(*(F.col(c) for c in spread.columns)))
    return dealt.withColumn(name, F.explode(F.sequence("_block", "_last").cast(f"array<{number_type}>"))).drop(
        _FIRST, _COPIES, "_block", "_last")


def id_range(column: str, size: int = 1 << 16) -> Column:
    """The range of ``size`` ids that an integer id lies in; splits a group ordered by that id."""
    return F.floor(F.col(column) / F.lit(size))

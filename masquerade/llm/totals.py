"""Running totals of groups of any size, one of which may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_totals(rows: DataFrame, group: Sequence[str], part: Column, order: Sequence[str],
                   values: dict[str, Column]) -> DataFrame:
    """Add the sum of each of ``values`` over a row's group, from the first row to this one.

    ``part`` never falls as ``order`` rises, and cuts every group into parts that
    a task can sort.  Parts are summed first, so a row needs only its own part
    and the total before it.  ``group`` holds no nulls; ``rows`` are read twice.
    """
    own = {name: f"_own_{name}" for name in values}
    placed = rows.withColumns({"_part": part} | {own[name]: value for name, value in values.items()})
    keys = [*group, "_part"]
    sums = placed.groupBy(*keys).agg(*(F.sum(o).alias(o) for o in own.values()))
    earlier = Window.partitionBy(*group, F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *(F.coalesce(F.sum(o).over(earlier), F.lit(0)).alias(f"_before{o}") for o in own.values()))
    within = Window.partitionBy(*keys).orderBy(*(F.col(c).asc_nulls_first() for c in order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.join(before, keys).select(
        *rows.columns, *((F.sum(o).over(within) + F.col(f"_before{o}")).alias(name) for name, o in own.items()))

"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, by: Column, most: int, strata: Sequence[str] = ()) -> DataFrame:
    """About ``most`` rows of each stratum, or all of them where there are no more.

    A row is taken by the hash of ``by``, so the choice does not depend on
    partitions.  Rows with a null stratum are left out.  The number of strata
    must be small: their counts go to the driver.
    """
    kept = rows.dropna(subset=list(strata)) if strata else rows
    draw = F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(_STEPS))
    counts = kept.groupBy(*strata).count().collect()
    limit = F.lit(0)
    for row in counts:
        share = min(_STEPS, most * _STEPS // max(1, row["count"]))
        match = F.lit(True)
        for name in strata:
            match &= F.col(name) == F.lit(row[name])
        limit = F.when(match, F.lit(share)).otherwise(limit)
    return kept.where(draw < limit)

"""Cut a table into pieces that follow the order of a numeric id and have bounded text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles of the id that are read.  More chunks than this divide the ranges between them evenly.
QUANTILES = 256


def ordered_chunks(docs: DataFrame, order: str, text: str, chunk_bytes: int) -> tuple[Column, int]:
    """An integer column that never falls as ``order`` rises, and how many values it may take.

    Rows with one value hold about ``chunk_bytes`` of text.  A null ``order``
    comes first.  Only the quantiles of ``order`` and the total size reach the
    driver, whatever the number of rows.
    """
    key = F.col(order).cast("double")
    at = [i / QUANTILES for i in range(QUANTILES + 1)]
    row = docs.agg(
        F.percentile_approx(key, at, F.lit(20 * QUANTILES)).alias("q"),
        F.sum(F.octet_length(text)).alias("size"),
    ).first()
    if not row["q"]:
        return F.lit(0), 1
    wanted = max(1, -(-int(row["size"] or 0) // chunk_bytes))
    step = max(1, QUANTILES // wanted)
    parts = -(-wanted // QUANTILES)
    bounds = sorted(set(row["q"][::step]) | {row["q"][-1]})
    limits = F.array(*(F.lit(b) for b in bounds))
    place = F.greatest(F.lit(1), F.size(F.filter(limits, lambda b: b <= key)))
    low = F.element_at(limits, place)
    high = F.element_at(limits, F.least(place + 1, F.lit(len(bounds))))
    share = F.when(high > low, (key - low) / (high - low)).otherwise(F.lit(0.0))
    within = F.greatest(F.lit(0), F.least(F.floor(share * parts), F.lit(parts - 1)))
    return F.coalesce(((place - 1) * parts + within).cast("int") + 1, F.lit(0)), len(bounds) * parts + 1

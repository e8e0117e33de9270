"""Who buys from whom: customers that merchants share, and how many people recent loads brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.functions.keyed import encode_fields
from masquerade.operators.materialize import stored
from masquerade.operators.profiles import strip
from masquerade.operators.pseudonymize import IDENTITY, drop_null_identities


def audience_overlap(records: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each pair of merchants with common customers: how many, and their Jaccard similarity.

    A customer counts once for a merchant, however many records they have.
    Customers of the same set of merchants are counted first, and a set's pairs
    are made once, not once a customer; a set is never larger than the list of
    merchants.
    """
    listed = merchants.select(strip(F.col("RetailerID")).alias("merchant")).distinct()
    person = F.unhex(F.sha2(encode_fields(*(F.col(c) for c in IDENTITY)), 256))
    known = drop_null_identities(records).select(person.alias("person"), strip(F.col("retailer_id")).alias("merchant"))
    visits = stored(known.distinct().join(listed, "merchant", "left_semi"), "visits")
    sets = visits.groupBy("person").agg(F.array_sort(F.collect_list("merchant")).alias("merchants")).where(
        F.size("merchants") > 1).groupBy("merchants").agg(F.count(F.lit(1)).alias("people"))
    lefts = sets.select("merchants", "people", F.posexplode("merchants").alias("at", "left_id"))
    pairs = lefts.select("left_id", "people", F.explode(F.slice("merchants", F.col("at") + 2, F.size("merchants"))).alias("right_id"))
    shared = pairs.groupBy("left_id", "right_id").agg(F.sum("people").alias("shared"))
    sizes = visits.groupBy("merchant").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("left", "right"):
        shared = shared.join(sizes.select(F.col("merchant").alias(f"{side}_id"), F.col("customers").alias(f"{side}_customers")), f"{side}_id")
    together = F.col("left_customers") + F.col("right_customers") - F.col("shared")
    return shared.select("left_id", "right_id", "shared", "left_customers", "right_customers",
                         (F.col("shared") / together).alias("similarity"))


def rolling_identities(sketches: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated distinct identities of the ``days`` up to each load date, and of all dates up to it.

    ``sketches`` has a load_date and a mergeable ``sketch`` of each date's
    identities, one small row a date; the rows of a window are merged.
    """
    by_day = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("load_date"))

    def estimate(window: Window) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).cast("double")

    recent = {f"last_{n}_days": estimate(by_day.rangeBetween(1 - n, Window.currentRow)) for n in days}
    return sketches.select("load_date", *(e.alias(name) for name, e in recent.items()),
                           estimate(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("to_date"))

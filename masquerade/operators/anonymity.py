"""A release in which at least ``k`` people share every published birth date and area.

Rows are released at the finest of five levels at which their group holds enough
people; what fits no level is withheld:

1. day of birth and ZIP;
2. month of birth and state;
3. year of birth and state;
4. decade of birth and state;
5. decade of birth alone.

People are told apart by their names in normal form, so spellings of one name
never make a crowd.  The levels are worked out on the distinct combinations of
birth date, area and name, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.address import parse_address
from masquerade.functions.dates import parse_load_date, valid_birth_date
from masquerade.functions.normalize import loose_text
from masquerade.operators.materialize import stored
from masquerade.operators.pseudonymize import drop_null_identities

PEOPLE = 5
"""People that share each published combination, at least."""


def _levels() -> list[tuple[Column, Column]]:
    """Birth and area as each level shows them."""
    born, state = F.col("born"), F.col("state")
    decade = F.concat((F.floor(F.year(born) / 10) * 10).cast("string"), F.lit("s"))
    return [(born.cast("string"), F.col("zip")), (F.date_format(born, "yyyy-MM"), state),
            (F.date_format(born, "yyyy"), state), (decade, state), (decade, F.lit(None).cast("string"))]


def k_anonymous_release(records: DataFrame, k: int = PEOPLE) -> tuple[DataFrame, DataFrame]:
    """(released rows, one row with the number of released and withheld rows).

    Rows with a null identity part are no part of either.  Rows without a valid
    birth date are withheld; rows whose address names no ZIP start at the last level.
    """
    parts = parse_address(F.col("address"))
    first, last = loose_text(F.col("firstName")), loose_text(F.col("lastName"))
    rows = stored(drop_null_identities(records).select(
        valid_birth_date(F.col("dateOfBirth"), parse_load_date(F.col("etl_date"))).alias("born"),
        parts["state"].alias("state"), parts["zip"].alias("zip"),
        F.when((first != "") & (last != ""), F.struct(first, last)).alias("person"), "retailer_id", "etl_date"), "rows")
    place = ["born", "state", "zip"]
    left = stored(rows.where("born IS NOT NULL").select(*place, "person").distinct(), "people")
    released = None
    levels = _levels()
    for number, (birth, area) in enumerate(levels, 1):
        shown = left.withColumns({"birth": birth, "area": area})
        if number < len(levels):
            shown = shown.where("zip IS NOT NULL")
        groups = shown.select("birth", "area", "person").distinct().groupBy("birth", "area").agg(F.count("person").alias("people"))
        crowds = groups.where(F.col("people") >= k).withColumnsRenamed({"birth": "_birth", "area": "_area"})
        same = (F.col("birth") == F.col("_birth")) & F.col("area").eqNullSafe(F.col("_area"))
        fits = stored(shown.select(*place, "birth", "area").distinct().join(crowds, same).select(
            *place, F.lit(number).alias("level"), "birth", "area", "people"), "level")
        released = fits if released is None else released.union(fits)
        left = stored(left.join(fits, _same(left, fits, place), "left_anti"), "people")
    fate = released.withColumnsRenamed({c: f"_{c}" for c in place})
    known = rows.join(fate, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place], "left")
    known = stored(known.select("level", "birth", "area", "people", "retailer_id", "etl_date"), "fates")
    report = known.agg(F.count("level").alias("released"), F.count_if(F.col("level").isNull()).alias("withheld"))
    return known.where("level IS NOT NULL"), report


def _same(one: DataFrame, other: DataFrame, columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= one[c].eqNullSafe(other[c])
    return same

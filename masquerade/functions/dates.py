"""Load dates, birth dates and ages.

Load dates arrive as ``dd/MM/yyyy`` strings, sometimes without zero padding, so
they neither sort by time nor compare across padding variants.  Birth dates are
meant to be ``yyyy-MM-dd`` but are never checked at the source.  All parsing is
strict: a shape check by regular expression, then ``try_to_date``, so malformed
or impossible values become NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
BIRTH_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MAX_AGE_YEARS = 120


def parse_load_date(etl_date: Column) -> Column:
    """DATE named by a day/month/year string; NULL for any other shape or an impossible day."""
    return F.when(
        etl_date.rlike(LOAD_DATE_SHAPE), F.try_to_date(etl_date, "d/M/yyyy")
    )


def format_load_date(day: Column) -> Column:
    """The zero-padded ``dd/MM/yyyy`` form of a DATE."""
    return F.date_format(day, "dd/MM/yyyy")


def parse_birth_date(dob: Column) -> Column:
    """DATE when the string is exactly ``yyyy-MM-dd`` and names a real day, else NULL."""
    parsed = F.try_to_date(dob, "yyyy-MM-dd")
    return F.when(
        dob.rlike(BIRTH_DATE_SHAPE) & (F.date_format(parsed, "yyyy-MM-dd") == dob), parsed
    )


def birth_date_reason(dob: Column, load_date: Column) -> Column:
    """Why a birth date is rejected: missing, format, future, too_old; NULL when valid."""
    parsed = parse_birth_date(dob)
    return (
        F.when(dob.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("format"))
        .when(parsed > load_date, F.lit("future"))
        .when(parsed < F.add_months(load_date, -12 * MAX_AGE_YEARS), F.lit("too_old"))
    )


def valid_birth_date(dob: Column, load_date: Column) -> Column:
    """The birth date as DATE when it passes :func:`birth_date_reason`, else NULL.

    The filter binds the parsed date to a name, so each string is parsed once.
    """
    def in_time(born: Column) -> Column:
        oldest = F.add_months(load_date, -12 * MAX_AGE_YEARS)
        return F.coalesce(born <= load_date, F.lit(True)) & F.coalesce(born >= oldest, F.lit(True))

    return F.get(F.filter(F.array(parse_birth_date(dob)), in_time), 0)


def whole_years(born: Column, on: Column) -> Column:
    """Completed years between two dates (the age on ``on`` of someone born on ``born``)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


AGE_BANDS = ("0-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+")


def age_band(age: Column) -> Column:
    """Release-safe age band of an age in whole years."""
    return (
        F.when(age < 18, F.lit("0-17"))
        .when(age < 25, F.lit("18-24"))
        .when(age < 35, F.lit("25-34"))
        .when(age < 45, F.lit("35-44"))
        .when(age < 55, F.lit("45-54"))
        .when(age < 65, F.lit("55-64"))
        .otherwise(F.lit("65+"))
    )

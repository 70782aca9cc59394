"""Tolerant casts from raw text to typed values.

Each cast first checks the text against a strict pattern and only then uses
``try_cast``, so Spark's extra spellings (``NaN``, ``inf``, ``1d``, ``1e2`` as
a decimal) are rejected and no bad value can fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peoplelake.functions.text import _col

# Optional sign and digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional point and fraction, or a point and digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# As DECIMAL_PATTERN, optionally followed by an exponent.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted date spellings after trimming: M/D/YYYY, M/D/YY, YYYY-MM-DD, YYYYMMDD.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
COMPACT_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
# Two-digit years below this value are in the 2000s, the others in the 1900s.
CENTURY_PIVOT = 50


def int_key(c: Column | str) -> Column:
    """Integer id from text: sign and digits after trimming, within 32 bits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def numeric_text(c: Column | str) -> Column:
    """A double from decimal or exponent text after trimming; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))


def float_key(c: Column | str) -> Column:
    """Integer id written as a number (``'12.0'``): read as a double, truncated
    toward zero; NULL when not numeric or outside 32 bits."""
    return numeric_text(c).try_cast("int")


def decimal_measure(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal from plain decimal text, rounded half away from zero; 0 when
    missing, invalid or too wide. Never NULL."""
    t = F.trim(_col(c))
    dtype = f"decimal({precision},{scale})"
    return F.coalesce(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype)), F.lit(0).cast(dtype))


def int_measure(c: Column | str) -> Column:
    """Integer measure: as ``int_key`` but 0 when missing or invalid. Never NULL."""
    return F.coalesce(int_key(c), F.lit(0))


def strict_int(c: Column | str, what: str) -> Column:
    """Integer from text that must be valid: NULL and blank text give NULL, anything else
    that is not an integer fails the query with a message naming ``what``."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit(None).cast("int"))
        .when(t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull(), t.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("int"))
    )


def date_text(c: Column | str) -> Column:
    """Date from month-first text with two- or four-digit years, or ISO text.

    ``M/D/YYYY``, ``M/D/YY`` (00-49 mean 2000-2049, 50-99 mean 1950-1999),
    ``YYYY-MM-DD`` and ``YYYYMMDD`` are accepted after trimming. Anything
    else, impossible dates such as ``2/30/2011``, blank and NULL give NULL.
    """
    t = F.trim(_col(c))
    mdy_year = F.regexp_extract(t, MDY_PATTERN, 3)
    short_year = mdy_year.try_cast("int")
    full_year = (
        F.when(F.length(mdy_year) == 4, mdy_year)
        .when(short_year < CENTURY_PIVOT, (short_year + 2000).cast("string"))
        .otherwise((short_year + 1900).cast("string"))
    )

    def iso(year: Column, month: Column, day: Column) -> Column:
        text = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
        return text.try_cast("date")

    return (
        F.when(t.rlike(MDY_PATTERN),
               iso(full_year, F.regexp_extract(t, MDY_PATTERN, 1), F.regexp_extract(t, MDY_PATTERN, 2)))
        .when(t.rlike(ISO_PATTERN), t.try_cast("date"))
        .when(t.rlike(COMPACT_PATTERN),
              iso(F.regexp_extract(t, COMPACT_PATTERN, 1), F.regexp_extract(t, COMPACT_PATTERN, 2),
                  F.regexp_extract(t, COMPACT_PATTERN, 3)))
    )

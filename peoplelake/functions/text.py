"""Text cleaning expressions.

Spark's ``trim``, ``ltrim`` and ``rtrim`` remove the space character only,
which is exactly what the extract needs: tabs and other characters are data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Surrounding spaces removed, upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def fold(c: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(_col(c)))


def fill_category(c: Column | str, default: str = "UNKNOWN") -> Column:
    """``norm`` of the value, or ``default`` when it is NULL or blank. Never NULL."""
    c = _col(c)
    return F.when(blank(c), F.lit(default)).otherwise(norm(c))


def person_name(c: Column | str, case: Callable[[Column], Column] = F.upper) -> Column:
    """Turn ``Last, First`` into ``FIRST LAST``.

    Split at the first comma. The part after it is cut to the length of the
    whole value without trailing spaces, and each part loses its leading
    spaces only, so inner and trailing spaces survive: ``'Doe, Jane  '``
    becomes ``'JANE   DOE'``. A value without a comma is trimmed and
    upper-cased. ``case`` may replace the upper-casing.
    """
    c = _col(c)
    comma = F.instr(c, ",")
    width = F.length(F.rtrim(c))
    after = c.substr(comma + 1, width)
    before = c.substr(F.lit(1), comma - 1)
    swapped = case(F.concat(F.ltrim(after), F.lit(" "), F.ltrim(before)))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(comma > 0, swapped).otherwise(case(F.trim(c)))


def descending_text_key(c: Column | str) -> Column:
    """A string whose code-point order is the reverse of ``c``'s.

    Each UTF-8 byte is written as two hex digits and every digit is replaced
    by its complement (0 by F, 1 by E, ...), then ``G`` closes the key so that
    a prefix sorts after the longer strings it starts.
    """
    hexed = F.hex(_col(c))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def max_folded(c: Column | str) -> Column:
    """Aggregate: MAX of a text column, comparing by ``fold`` (case and trailing
    spaces ignored) and returning the smallest spelling among equal values.

    One struct MAX, so Spark aggregates it partially on the map side before
    any shuffle; NULLs are ignored and an all-NULL group gives NULL.
    """
    c = _col(c)
    ranked = F.struct(fold(c).alias("k"), descending_text_key(c).alias("r"), c.alias("v"))
    return F.max(F.when(c.isNotNull(), ranked)).getField("v")

"""Small helpers for one-row reports and sorted lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_list(c: str, separator: str = ", ") -> Column:
    """Aggregate: the non-NULL values joined by ``separator`` in code-point order;
    NULL when there are none."""
    return F.expr(f"listagg(`{c}`, '{separator}') WITHIN GROUP (ORDER BY `{c}`)")


def rows_from_columns(one_row: DataFrame, labels: dict[str, str], label_name: str,
                      value_name: str) -> DataFrame:
    """Turn the named columns of a one-row DataFrame into one row per column:
    (label, value), in the order of ``labels`` (column -> label)."""
    pairs = [F.struct(F.lit(label).alias(label_name), F.col(f"`{c}`").alias(value_name))
             for c, label in labels.items()]
    return one_row.select(F.inline(F.array(*pairs)))

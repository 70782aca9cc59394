"""Table rules as validation jobs that return their violations.

Parquet tables do not enforce keys, NOT NULL or CHECK clauses, so each rule
is a query. Every rule aggregates with map-side partial aggregation (one row
per key per task) before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(c: Column) -> Column:
    """A key as text: integers in plain decimal, NULL stays NULL."""
    return c.cast("string")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row: (key_value, n)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col(key).isNull() | (F.col("n") > 1))
            .select(key_text(F.col(key)).alias("key_value"), "n"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, NULL included when repeated: (key_value, n)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).select(key_text(F.col(key)).alias("key_value"), "n")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column holding NULLs: (column_name, n)."""
    one_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n")) for c in columns]
    return one_row.select(F.inline(F.array(*rows))).filter(F.col("n") > 0)


def range_violations(df: DataFrame, valid: dict[str, Column]) -> DataFrame:
    """One row per rule broken by at least one row: (column_name, n).

    ``valid`` maps a column to the condition its values must meet; NULL passes.
    """
    one_row = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(True))).alias(c) for c, cond in valid.items()])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n")) for c in valid]
    return one_row.select(F.inline(F.array(*rows))).filter(F.col("n") > 0)


def overlong_values(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Distinct values longer than their column's width, trailing spaces not
    counted: (column_name, value, len). One pass over ``df``: each row yields
    a (column, value) pair per checked column."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(w).alias("width"))
        for c, w in widths.items()])))
    length = F.length(F.rtrim(F.col("value")))
    return (pairs.filter(length > F.col("width"))
            .select("column_name", "value", length.cast("int").alias("len")).distinct())


def missing_references(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, *within: str) -> DataFrame:
    """Non-NULL foreign key values with no dimension row: (sk_value, n).

    Columns ``within``, which both tables have and which are never NULL, must match
    too and come first, so that one call can check keys to several dimensions.
    """
    used = fact.filter(F.col(fk).isNotNull()).groupBy(*within, fk).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(*within, F.col(dim_key).alias(fk)).distinct()
    return used.join(known, [*within, fk], "left_anti").select(*within, F.col(fk).cast("long").alias("sk_value"), "n")

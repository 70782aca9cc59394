"""Pick one record per key by a total order, without gathering a key's rows.

``max(struct(...))`` compares field by field, NULL lowest and text by code
point, and Spark aggregates it partially on the map side, so a key with a
third of all rows is reduced in every task before its few survivors are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row whose ``order`` values (compared in turn,
    NULL lowest, text by code point) are largest. All of the row's columns
    are kept, once each; keys come first."""
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others if c not in [o for o in order if isinstance(o, str)]])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col("__best").getField(c).alias(c) for c in others])

"""Gapless numbers within few large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.session import ensure_checkpointing


def number_within(rows: DataFrame, group: str, number: str) -> DataFrame:
    """Add ``number``: the rows of each ``group`` counted 0, 1, ... in no particular order.

    Rows are sorted by group inside their partitions and checkpointed, which fixes
    their places; the counts of a group in the partitions before one, a table of partitions
    times groups, give that partition's first number. A hot group stays spread.
    """
    ensure_checkpointing(rows.sparkSession)
    fixed = rows.sortWithinPartitions(group).checkpoint()
    placed = fixed.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", 33))
    counts = placed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_part", group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(firsts, ["_part", group])
            .select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(number)))

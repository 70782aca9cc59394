"""Consecutive surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows
are materialised once (so partition boundaries stay fixed), each row's
position inside its partition is read from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33), the rows per
partition are counted, and running offsets - one small row per partition,
a bound set by the partition count and not by the data - are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.session import ensure_checkpointing

_POSITION_BITS = 33


def consecutive_ids(df: DataFrame, id_name: str, order_by: list[Column] | None = None,
                    start: int | Column = 1) -> DataFrame:
    """Prepend ``id_name`` numbering the rows ``start, start+1, ...`` with no gaps.

    With ``order_by`` the numbers follow that total order (identical rows take
    consecutive numbers; a tie-breaker lets a group of copies be split across
    range partitions). Without it the numbering is arbitrary but each row
    gets exactly one number.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    columns = df.columns
    if order_by:
        tie = "__tie"
        staged_input = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(*order_by, F.col(tie)).drop(tie)
    else:
        staged_input = df
    staged = staged_input.checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    located = staged.withColumn("__mid", mid).withColumn("__part", F.shiftright(F.col("__mid"), _POSITION_BITS))
    counts = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a tiny, bounded table for the running sum and the broadcast.
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("__mid") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    numbered = located.join(F.broadcast(offsets), "__part")
    return numbered.select((start_col.cast("long") + F.col("__offset") + position).alias(id_name), *columns)


def distinct_ids(df: DataFrame, id_name: str, buckets: int | None = None) -> DataFrame:
    """Prepend ``id_name`` numbering the distinct rows of ``df`` 1..N.

    Rows are hashed on all their values into ``buckets`` groups (default: the
    shuffle partition count) and ordered by their values inside each group,
    so the numbering is a pure function of the data: every evaluation gives
    each row the same number and nothing has to be materialised. Distinct
    rows spread evenly over the groups; offsets are one small row per group.

    Copies of a row share its group and lie side by side in its order, so one
    shuffle serves to drop them, to count the groups and to number the rows.
    A table with many copies is better grouped before, as the silver tables are.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    # Without the default Spark would take the group for nullable, filter one side of the join below and shuffle twice.
    group = F.coalesce(F.pmod(F.xxhash64(*columns), F.lit(n_buckets)), F.lit(0))
    rows = df.withColumn("__b", group).repartition("__b")
    by_value = Window.partitionBy("__b").orderBy(*columns)
    # Copies share a rank; only the first of them has it as its row number too. The last row's rank counts the group.
    ranked = rows.withColumns({"__r": F.dense_rank().over(by_value),
                               "__first": F.rank().over(by_value) == F.row_number().over(by_value),
                               "__last": F.lead("__b").over(by_value).isNull()})
    counts = ranked.filter("__last").select("__b", F.col("__r").alias("__n"))
    running = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.select("__b", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    # A group has one row here. Grouping lets Spark know, so that it does not take the result for a huge table.
    offsets = summed.groupBy("__b").agg(F.max("__offset").alias("__offset"))
    numbered = ranked.filter("__first").join(F.broadcast(offsets), "__b")
    return numbered.select((F.col("__offset") + F.col("__r")).cast("long").alias(id_name), *columns)

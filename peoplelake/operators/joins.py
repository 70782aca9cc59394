"""Lookup joins of a large fact table to a dimension.

A left join keeps every fact row. Rows whose key is NULL can never match,
yet a hash shuffle would still send all of them to one task; when a third of
the rows lack a key that task would do a third of the work. ``left_lookup``
therefore gives each NULL key a distinct value outside the dimension's key
range, spread over many buckets, so those rows are shuffled evenly and still
match nothing. Whether the dimension is broadcast or shuffled is left to
adaptive execution, which decides on measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Salted stand-ins for NULL keys live below every 32-bit id.
_NULL_KEY_BASE = -(1 << 40)
NULL_KEY_BUCKETS = 4096


def spread_null_key(key: Column, row: list[Column]) -> Column:
    """A 64-bit join key: the key itself, or for NULL a bucketed value no id can take.

    The bucket is a hash of the row's other keys, so a recomputed task sends every
    row to the same place again.
    """
    as_long = key.cast("long")
    salt = F.pmod(F.xxhash64(*row), F.lit(NULL_KEY_BUCKETS))
    return F.when(as_long.isNull(), F.lit(_NULL_KEY_BASE) - salt).otherwise(as_long)


def left_lookup(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                take: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` to ``fact`` on ``fact_key = dim_key``.

    Appends the dimension columns in ``take`` (dimension name -> output
    name); an unmatched or NULL key gives NULLs. Integer keys get their NULLs
    spread (see module doc); text keys are joined as they are.
    """
    tag = f"__{fact_key}__"
    numeric = not isinstance(dim.schema[dim_key].dataType, T.StringType)
    if numeric:
        dkey = F.col(dim_key).cast("long")
        fkey = spread_null_key(F.col(fact_key), [F.col(c) for c in fact.columns if c.endswith("_id")] or [F.col(c) for c in fact.columns])
    else:
        dkey, fkey = F.col(dim_key), F.col(fact_key)
    d = dim.select(dkey.alias(tag + "dk"), *[F.col(c).alias(out) for c, out in take.items()])
    f = fact.withColumn(tag + "fk", fkey)
    return f.join(d, F.col(tag + "fk") == F.col(tag + "dk"), "left").drop(tag + "fk", tag + "dk")

"""Column expressions shared by every job: text cleaning, tolerant casts, code maps.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from peoplelake.functions.casts import (
    date_text,
    decimal_measure,
    float_key,
    int_key,
    int_measure,
    numeric_text,
    strict_int,
)
from peoplelake.functions.codes import STATUS_LABELS, decode_status
from peoplelake.functions.text import (
    blank,
    fill_category,
    fold,
    max_folded,
    norm,
    person_name,
)

__all__ = [
    "STATUS_LABELS", "blank", "date_text", "decimal_measure", "decode_status",
    "fill_category", "float_key", "fold", "int_key", "int_measure", "max_folded",
    "norm", "numeric_text", "person_name", "strict_int",
]

"""Fixed code maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peoplelake.functions.text import _col

# Employment status codes and their fixed labels: 1-3 active, 4 and 5 terminated.
STATUS_LABELS: dict[int, str] = {
    1: "ACTIVE",
    2: "ACTIVE",
    3: "ACTIVE",
    4: "TERMINATED FOR CAUSE",
    5: "VOLUNTARILY TERMINATED",
}
ACTIVE_CODES = (1, 2, 3)
TERMINATED_CODES = (4, 5)


def decode_status(code: Column | str, fallback: Column | str) -> Column:
    """The fixed label of a status code, or ``fallback`` for any other code or NULL."""
    code = _col(code)
    expr = None
    for value, label in STATUS_LABELS.items():
        cond = code == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(_col(fallback))

"""Check a newly delivered full extract against the records that the last one and all changes since lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import blank, date_text, person_name
from peoplelake.plans.changes import current_records, latest_records
from peoplelake.plans.silver import DESCRIPTIVE, staging_snapshot


def _plain(text: Column) -> Column:
    """Text without padding and repeated spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, " +", " ")), F.lit(""))


def comparable(records: DataFrame) -> DataFrame:
    """One typed row for each employee's raw record, in which padding, case and spellings of numbers and dates make no difference.

    The records' own ``emp_id`` is kept, not read from their text again: rows that lie together by it need no further shuffle.
    """
    texts = {"emp_name": person_name("Employee_Name", F.lower), **{name: F.lower(raw) for name, raw in DESCRIPTIVE.items()}}
    source = F.when(blank("RecruitmentSource"), F.lit("unknown")).otherwise(F.lower("RecruitmentSource"))
    typed = staging_snapshot(records, date_text("DOB").alias("dob"), *[_plain(c).alias(name) for name, c in texts.items()],
                             _plain(source).alias("_source"), F.col("emp_id").alias("_id"))
    return typed.withColumns({"RecruitmentSource": F.col("_source"), "emp_id": F.col("_id")}).drop("_source", "_id")


def reconcile_extract(delivered: DataFrame, extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Employees whose delivered record deviates: missing, unexpected, or changed with the names of the columns that differ."""
    expected, found = comparable(current_records(extract, changes)), comparable(latest_records(delivered))
    names = sorted(c for c in expected.columns if c != "emp_id")
    both = (expected.select("emp_id", F.struct(*names).alias("expected"))
            .join(found.select("emp_id", F.struct(*names).alias("found")), "emp_id", "full"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"found.{c}")), F.lit(c)) for c in names]))
    finding = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
               .when(F.size(differing) > 0, "changed"))
    return both.select("emp_id", finding.alias("finding"), F.when(finding == "changed", differing).alias("changed_columns")).where("finding is not null")

"""Streaming jobs: restarts add nothing twice, and an empty source gives an empty report."""

from __future__ import annotations

import datetime as dt
import os

from peoplelake.schema import DELTA_SCHEMA
from peoplelake.streaming.profile_stream import profile_changes
from tests.conftest import tables


def test_empty_source_gives_fifteen_zero_checks(spark, scratch):
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    report = profile_changes(spark, source, home=os.path.join(scratch, "state")).collect()
    assert len(report) == 15
    assert all(r["Affected_Row_Count"] == 0 and r["Table"] == "hr_delta" for r in report)


def _deliver(spark, folder, name, rows):
    """One change file with made-up rows: (extract date, arrival time, employee id)."""
    data = [(dt.date.fromisoformat(d), dt.datetime.fromisoformat(t), *([None] * 36)) for d, t, _ in rows]
    df = spark.createDataFrame(data, DELTA_SCHEMA)
    ids = spark.createDataFrame([(dt.datetime.fromisoformat(t), e) for _, t, e in rows], "received_at timestamp, e string")
    df.drop("EmpID").join(ids, "received_at").withColumnRenamed("e", "EmpID").select(*DELTA_SCHEMA.fieldNames()).coalesce(1).write.parquet(
        os.path.join(folder, name))


def test_interrupted_marker_does_not_hide_a_batch(spark, scratch):
    source = os.path.join(tables("sf0.001"), "hr_delta.parquet")
    home = os.path.join(scratch, "profile")
    os.makedirs(os.path.join(home, "commits", "_temporary", "0"))
    clean = profile_changes(spark, source, os.path.join(scratch, "clean")).collect()
    assert profile_changes(spark, source, home).collect() == clean
    assert any(r["Affected_Row_Count"] for r in clean)

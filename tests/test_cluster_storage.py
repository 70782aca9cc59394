"""Jobs that store tables, on a cluster whose warehouse folder was left at Spark's default."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from peoplelake import jobs, session
from tests.conftest import tables

STORING_JOBS = [
    "anonymised_extract",
    "employee_history",
    "daily_csv_refresh",
    "ingest_csv",
    "merge_delta_upsert",
    "merge_dim_emp_stable_keys",
    "month_end_snapshots",
    "refresh_star_model",
    "refresh_view_model",
    "replace_table",
    "stream_delta_ingest",
    "stream_wide_view",
]


@pytest.mark.parametrize("job", STORING_JOBS)
def test_tables_are_stored_in_the_shared_folder(spark, monkeypatch, job):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    monkeypatch.chdir(os.path.dirname(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")))
    assert session.warehouse_root(spark).startswith(session.scratch_root(spark))
    assert not getattr(jobs, job)(spark, tables("sf0.001")).isEmpty()


@pytest.mark.parametrize("master, local", [("local", True), ("local[4]", True), ("local[*]", True),
                                           ("local-cluster[3,2,1024]", False), ("spark://host:7077", False)])
def test_executors_in_processes_of_their_own_need_shared_folders(master, local):
    assert session._is_local(SimpleNamespace(sparkContext=SimpleNamespace(master=master))) is local

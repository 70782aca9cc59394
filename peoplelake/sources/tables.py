"""Readers of the input tables, each stored as ``<folder>/<name>.parquet``.

The extract and the change extracts are read with their fixed schemas so a
stray type in a file fails loudly instead of being inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from peoplelake.schema import BRONZE_SCHEMA, CSV_LINES_SCHEMA, DELTA_SCHEMA, DIM_EMP_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze employee extract ``hr_data``: 36 text columns."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(tables_dir, "hr_data"))


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily change extracts ``hr_delta``: extract date, arrival time, raw record."""
    return spark.read.schema(DELTA_SCHEMA).parquet(table_path(tables_dir, "hr_delta"))


def read_all_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All change extracts: ``hr_delta`` and those of the following year, ``hr_moves``."""
    later = spark.read.schema(DELTA_SCHEMA).parquet(table_path(tables_dir, "hr_moves"))
    return read_changes(spark, tables_dir).unionByName(later)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of the extract as (file_name, line_no, line) rows."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(tables_dir, "csv_lines"))


def read_prior_dim_emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee dimension left by the previous run."""
    return spark.read.schema(DIM_EMP_SCHEMA).parquet(table_path(tables_dir, "dim_emp_prior"))

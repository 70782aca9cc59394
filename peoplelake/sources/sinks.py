"""Writers of layer tables and views.

A table is replaced by writing the new rows into a fresh version folder
``<root>/<layer>.db/<table>/v=<run id>`` and then pointing the catalog table
at it. Readers never see a half-written table, a failed run leaves the
previous version in place, and nothing written earlier is deleted (old
versions are left for a retention policy to expire).
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelake.session import checkpoint_dir

#: Folder under the warehouse with one record for each table version published.
PUBLISHED = "published_versions"
PUBLISHED_SCHEMA = "layer string, name string, path string, published_at bigint"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def layer_location(root: str, layer: str) -> str:
    return os.path.join(root, f"{layer}.db")


def ensure_layer(spark: SparkSession, root: str, layer: str) -> None:
    """Create the layer's namespace if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{layer_location(root, layer)}'")


def write_version(df: DataFrame, root: str, layer: str, name: str, run_id: str | None = None) -> str:
    """Write ``df`` as a new version of ``layer.name`` and return its folder."""
    path = os.path.join(layer_location(root, layer), name, f"v={run_id or new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared working folder and read back, so that Spark knows its size."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_record(record: DataFrame, folder: str) -> None:
    """Add a small table to a folder of records.

    Each lies in a folder of its own: of two sessions that write to one folder at a time, the first to
    finish deletes the working files of the other.
    """
    record.coalesce(1).write.json(f"{folder}/{new_run_id()}")


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All records of a folder, with those that lie in it directly."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(folder)


def publish_layer(spark: SparkSession, root: str, layer: str, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Publish written versions of a layer's tables (name -> folder) together."""
    return publish_layers(spark, root, {layer: paths})[layer]


def publish_layers(spark: SparkSession, root: str, layers: dict[str, dict[str, str]]) -> dict[str, dict[str, DataFrame]]:
    """Publish written versions of the tables of some layers (layer -> name -> folder) together.

    A record naming all of them is added to the list of published versions in one small
    file, from which ``open_layers`` finds the tables in a later session. Without the record,
    a version was never published.
    """
    now = time.time_ns()
    record = spark.createDataFrame([(layer, name, path, now) for layer, paths in layers.items() for name, path in paths.items()],
                                   PUBLISHED_SCHEMA)
    add_record(record, f"{root}/{PUBLISHED}")
    return {layer: {name: _register(spark, root, layer, name, path) for name, path in paths.items()} for layer, paths in layers.items()}


def published_versions(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """The folder of the version published last, by layer and table."""
    records = read_records(spark, f"{root}/{PUBLISHED}", PUBLISHED_SCHEMA)
    last = records.groupBy("layer", "name").agg(F.max_by("path", "published_at").alias("path")).collect()
    return {(r["layer"], r["name"]): r["path"] for r in last}


def open_layers(spark: SparkSession, root: str) -> list[str]:
    """Register every published table under ``root`` by name in this session's catalog."""
    versions = published_versions(spark, root)
    for (layer, name), path in versions.items():
        _register(spark, root, layer, name, path)
    return sorted(f"{layer}.{name}" for layer, name in versions)


def publish_version(spark: SparkSession, root: str, layer: str, name: str, path: str) -> DataFrame:
    """Publish one written version as ``layer.name`` and return the table."""
    return publish_layer(spark, root, layer, {name: path})[name]


def _register(spark: SparkSession, root: str, layer: str, name: str, path: str) -> DataFrame:
    """Point the catalog table at a folder: in place if its columns stay, so that readers always find it."""
    ensure_layer(spark, root, layer)
    table = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        if kind != "EXTERNAL":
            # Dropping a managed table would delete its data; only catalog pointers are replaced.
            raise RuntimeError(f"{layer}.{name} is a {kind.lower()} table, not a published version")
        if spark.table(table).dtypes == spark.read.parquet(path).dtypes and not _is_partitioned(spark, table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if _is_partitioned(spark, table):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def replace_table(df: DataFrame, root: str, layer: str, name: str, run_id: str | None = None) -> DataFrame:
    """Replace ``layer.name`` with the rows of ``df`` and return the table as stored."""
    spark = df.sparkSession
    ensure_layer(spark, root, layer)
    path = write_version(df, root, layer, name, run_id)
    return publish_version(spark, root, layer, name, path)


def publish_views(views: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a view by name, replacing earlier definitions,
    and return (view_name, row_count) as a query on each view sees it."""
    spark = next(iter(views.values())).sparkSession
    counts = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --- Reference SQL (DuckDB) ----------------------------------------------------

# The stored bronze table holds exactly the extract's rows.
REPLACE_TABLE_SQL = "SELECT * FROM hr_data"

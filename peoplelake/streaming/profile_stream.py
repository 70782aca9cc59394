"""The fifteen data-quality checks kept current over arriving change extracts.

Every micro-batch is reduced to the profile's partial results (one row of
counts, and one row per id, name and manager id) and appended under its
batch id. A
batch's partials count once: they are written to a folder of their own
attempt, and a small commit marker naming that attempt is written after
them. A batch replayed after a failure writes a new attempt with a marker of its
own, and one completed marker a batch counts, so nothing is lost or counted twice
even if a stop interrupts the writing of a marker.
The report merges the committed partials of all batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelake.plans import profile
from peoplelake.schema import BRONZE_SCHEMA
from peoplelake.streaming.paths import file_stream, stream_home

def _write_batch(home: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        parts = profile.profile_partials(batch.select(*BRONZE_SCHEMA.fieldNames()))
        path = os.path.join(home, "partials", f"batch={batch_id}", f"attempt={attempt}")
        parts.write.mode("errorifexists").parquet(path)
        spark = batch.sparkSession
        marker = spark.createDataFrame([(int(batch_id), attempt)], "batch long, attempt string")
        marker.coalesce(1).write.mode("append").parquet(os.path.join(home, "commits"))
    return write


def committed_partials(spark: SparkSession, home: str) -> DataFrame:
    """Partials of every batch, each from its committed attempt only."""
    markers = spark.read.schema("batch long, attempt string").parquet(os.path.join(home, "commits"))
    commits = markers.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    parts = spark.read.parquet(os.path.join(home, "partials"))
    # One marker row per micro-batch: a small table, bounded by the number of batches run.
    return parts.join(F.broadcast(commits), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def profile_changes(spark: SparkSession, source: str, home: str | None = None,
                    table: str = "hr_delta") -> DataFrame:
    """Process every available change file, then return the fifteen-row report
    over all rows seen so far (repeats and late rows included)."""
    home = home or stream_home(spark, "profile_partial_tables", source)
    stream = file_stream(spark, BRONZE_SCHEMA, source)
    query = (stream.writeStream.foreachBatch(_write_batch(home))
             .option("checkpointLocation", os.path.join(home, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        partials = committed_partials(spark, home)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has been committed yet: the report over no rows.
        return profile.profile_report(spark.createDataFrame([], BRONZE_SCHEMA), table)
    return profile.report_from_partials(profile.merge_partials([partials]), table)


STREAM_PROFILE_REPORT_SQL = profile.report_sql("hr_delta")

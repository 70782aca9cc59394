"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which ``run`` stores and hands to the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelake.llm.jobs import MIX_WEIGHTS, mix_levels, tokenizer_file
from peoplelake.llm.mixing import mix_to_weights, word_count
from peoplelake.llm.near_duplicates import drop_near_duplicates
from peoplelake.llm.packing import pack_documents
from peoplelake.llm.secret_scan import redact_secrets
from peoplelake.llm.toxicity import drop_toxic
from peoplelake.session import checkpoint_dir
from peoplelake.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeping_columns(stage: Stage) -> Stage:
    """Let a stage pass on all columns as they are, also those named like one that it adds for its own work."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = {c: f"_column_{k}" for k, c in enumerate(docs.columns) if c not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(others), tables_dir)
        return done.withColumnsRenamed({new: old for old, new in others.items()}).select(*[f"`{c}`" for c in docs.columns])
    return run_stage


@keeping_columns
def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


@keeping_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@keeping_columns
def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by their kind; the number of characters follows the new text."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


@keeping_columns
def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them several times, so that domains and languages meet their target weights."""
    mixed = mix_to_weights(docs, "doc_id", word_count(F.col("text")), mix_levels(), MIX_WEIGHTS)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("secrets", secrets), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in a new folder under the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

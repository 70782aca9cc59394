"""One job per operator, over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelake.llm.katz import score_documents
from peoplelake.llm.lattice import near_duplicate_vectors
from peoplelake.llm.main_text import extract_main_text
from peoplelake.llm.mixing import mix_to_weights, word_count
from peoplelake.llm.near_duplicates import near_duplicate_groups
from peoplelake.llm.neighbours import nearest_vectors
from peoplelake.llm.packing import pack_documents
from peoplelake.llm.personal_data import personal_data_report
from peoplelake.llm.phrases import mine_phrases
from peoplelake.llm.ranking import rank_documents
from peoplelake.llm.secret_scan import secret_report
from peoplelake.llm.sharding import shard_documents
from peoplelake.llm.toxicity import fold, toxicity_report
from peoplelake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Target shares of running text by its length, and of languages; sources keep their natural proportions.
MIX_WEIGHTS = {"domain": {"note": 0.15, "article": 0.5, "book": 0.35}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def tokenizer_file() -> str:
    """The default tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def mix_levels() -> dict:
    """Domain (by length: under 1,200 characters a note, from 12,000 a book), language and source of a document."""
    size = F.length("text")
    return {"domain": F.when(size < 1_200, "note").when(size < 12_000, "article").otherwise("book"),
            "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen to meet the target weights, with how often each is taken."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_to_weights(docs, "doc_id", word_count(F.col("text")), mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "tokens", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a classifier trained on the labelled ones."""
    return toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every embedding belongs to."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by 50."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a word-pair model of those outside of fold 1."""
    return score_documents(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id")) != 1)

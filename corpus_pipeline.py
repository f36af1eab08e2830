"""A corpus pipeline: from raw documents to shuffled, tokenised training data.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir) and returns the
documents that it keeps, the last one their tokens. run() applies them to the documents
table and writes each step's result as Parquet before the next one reads it, so a lost
executor never costs more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.lines import without_repeated_lines
from cardmill.llm.mixing import mix
from cardmill.llm.pieces import default_vocabulary, token_documents
from cardmill.llm.quality import judge_quality
from cardmill.llm.simhash import near_duplicates
from cardmill.llm.tables import read_table
from cardmill.session import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs but for the rejected doc_ids; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying documents."""
    return _without(docs, judge_quality(docs).where("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones from the documents' texts."""
    return without_repeated_lines(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources lose share, and shuffle."""
    return mix(docs)


def tokenisation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document."""
    return token_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in sf_dir."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

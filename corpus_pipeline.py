"""From raw documents to training windows: quality rules, exact copies, near copies, packing.

Each stage is written as Parquet and read again, so a stage that fails is
repeated from what the one before it left. Run it with
``corpus_pipeline.run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groupaudit.llm.exact_dedup import drop_exact_duplicates
from groupaudit.llm.packing import pack
from groupaudit.llm.quality import keep_good_documents
from groupaudit.llm.simhash import drop_near_duplicates
from groupaudit.session import new_output_path
from groupaudit.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set with equal texts, white space aside."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return drop_near_duplicates(docs, words=3, radius=2)


def windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in training windows of 1,024 tokens."""
    return pack(docs, capacity=1024, end_id=0)


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; returns the last stage's table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_output_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs

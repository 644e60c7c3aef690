"""Cleans a document corpus for language-model training, stage by stage, and packs what is left.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run``
writes it as Parquet and hands it to the next stage. All stages but the last
keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import drop_contaminated
from encore.llm.near_duplicates import keep_one_of_each_group
from encore.llm.packing import pack_documents
from encore.llm.repeats import cut_repeats
from encore.llm.tokens import default_tokenizer, read_table
from encore.llm.toxicity import drop_toxic
from encore.session import scratch_dir


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the severity model rejects."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once."""
    return cut_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents of which at least a twentieth is benchmark text."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into as few sequences as possible."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the last one's result."""
    docs, folder = read_table(spark, source_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

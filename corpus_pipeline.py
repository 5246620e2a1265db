"""Turn raw documents into token ids for training a language model.

Each stage takes (spark, docs, root), where ``root`` holds the labels and the
benchmark, and works on what the stage before it kept. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import stored
from atelier.llm.decontamination import remove_contamination
from atelier.llm.line_dedup import delete_repeated_passages
from atelier.llm.near_duplicates import keep_one_of_each
from atelier.llm.parts import read_model
from atelier.llm.toxicity import drop_toxic
from atelier.llm.viterbi import MODEL, encode_documents


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    return drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occurred before, and drop documents that consist of nothing else."""
    cut = delete_repeated_passages(docs).where("n_deleted = 0 OR n_deleted < n_lines")
    n_chars = F.when(F.col("n_deleted") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return remove_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts that are left into SentencePiece ids."""
    return encode_documents(docs, read_model(MODEL))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

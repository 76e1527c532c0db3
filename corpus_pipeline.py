"""From raw documents to token ids: the stages of a training-corpus pipeline.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the cluster's shared folder before the next one reads it, so a
lost executor or a failed stage repeats no finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import load_codec, round_trip
from tidemark.llm.corpus import table
from tidemark.llm.decontamination import without_leaks
from tidemark.llm.language import keep_identified
from tidemark.llm.near_duplicates import one_of_each
from tidemark.llm.toxicity import keep_ordinary
from tidemark.sources.tables import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, by models learnt from the labelled ones."""
    return keep_ordinary(docs, table(spark, data_dir, "labels"))


def drop_languageless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are in no language."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoded = docs.select("doc_id", round_trip(load_codec(), "text").alias("trip"))
    return encoded.select(
        "doc_id", "trip.ids", F.size("trip.ids").alias("n_tokens"), F.col("trip.decoded").cast("string").alias("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_languageless),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("byte_pairs", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = fresh_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Prepare a text corpus for training: from raw documents to sequences.

Each stage takes what the one before it kept, and its result is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import line_chunks, mixing, simhash, toxicity
from riskloom.llm.queries import pack_documents, word_count
from riskloom.session import job_dir
from riskloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the folder's labels finds clean."""
    model = toxicity.fit_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < toxicity.TOXIC_FROM)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of a passage; emptied documents go."""
    cut = line_chunks.remove_repeated_passages(docs, min_words=16, removed="_removed")
    shorter = F.col("_removed") > 0
    size = F.when(shorter, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.filter(~shorter | (F.trim("text") != "")).withColumn("n_chars", size).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    mixed = mixing.mix_by_rank(sized, [3, 1, 2], share=1.5, max_epochs=2, seed=17)
    return mixed.select(F.explode(F.array_repeat("document", F.col("repeats")))).select("col.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

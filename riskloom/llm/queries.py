"""Named jobs over a data folder's text tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import line_chunks, maxscore, mixing, packing, personal_data, rendering, resampling, sharding, simhash, toxicity
from riskloom.sources.tables import read_table

BLANK = r"\x20\x09-\x0D"  # what separates words


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def read_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    pieces = packing.cut_documents(docs, read_tokenizer(), capacity, end_id).select(
        "doc_id", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(pieces, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards by id; also their shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return (sharding.assign_shards(docs, "doc_id", 24)
            .withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), 25)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture weighted 3, 1, 2 by source takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mixing.mix_by_rank(docs, [3, 1, 2], share=1.5, max_epochs=2, seed=17)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the later copies of passages that repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_passages(docs, min_words=16)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other vectors for every 50th embedding, by inner product of
    whole-number components."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", maxscore.quantised(F.col("embedding"), 256).alias("vector"))
    return maxscore.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_model(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), "found.offending"))


def rendered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page, with its layout."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", "url", rendering.rendered_text(F.col("html")).alias("text"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the
    tenth of the documents with 20 words or more that is drawn by it."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               percent=10, min_words=20, seed=2024)


def found_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every document: numbers of those with a fixed
    form, and the spans of all."""
    found = personal_data.find_identifiers(read_table(spark, data_dir, "documents"))
    counts = [personal_data.number_of(F.col("fixed"), name).alias(f"n_{name}") for name in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written_spans(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data.written_spans(F.col("all_spans")).alias("spans"))

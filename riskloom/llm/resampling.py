"""Draw documents that resemble a target, by importance resampling of n-grams.

N-grams are hashed by CRC-32 into buckets.  A document is scanned once, for the
running CRC of its words joined by single blanks.  The CRC of any n-gram then
follows from two of these prefixes: the one before it, shifted by the n-gram's
length (a linear map over GF(2)), cancels out of the one at its end.  Buckets
that are more frequent in the target than in the corpus raise a document's
weight, and Gumbel noise turns the highest scores into a sample by weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_scan
from riskloom.session import job_dir

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # after A-Z are lower-cased: 0-9, a-z and all beyond ASCII


def apply_map(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by the images of each byte."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shift_maps(count: int = 32) -> list[np.ndarray]:
    """Maps that shift a CRC by 1, 2, 4, ... zero bytes."""
    every_byte = np.arange(256, dtype=np.uint32)
    last = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
    maps = [np.stack([last, every_byte, every_byte << 8, every_byte << 16])]
    while len(maps) < count:
        maps.append(np.stack([apply_map(maps[-1], image) for image in maps[-1]]))
    return maps


SHIFTS = shift_maps()


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each CRC as it would stand ``size`` zero bytes later."""
    for bit in range(int(size.max(initial=0)).bit_length()):
        crc = np.where(size >> bit & 1, apply_map(SHIFTS[bit], crc), crc)
    return crc


def prefixes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running CRCs before and after each word, and the bytes up to its end.

    Null texts have no words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())  # of bytes: A-Z only
    before, after, crc = [], [], 0
    for word in words:
        before.append(crc)
        crc = crc32(word, crc)
        after.append(crc)
        crc = crc32(b" ", crc)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return np.array(before, np.uint32), np.array(after, np.uint32), ends


def ngram_crcs(text: str | None, shortest: int, longest: int) -> np.ndarray:
    """CRC-32 of every run of ``shortest`` to ``longest`` words of a text."""
    before, after, ends = prefixes(text)
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    found = [np.zeros(0, np.uint32)]
    for n in range(shortest, min(longest, len(ends)) + 1):
        last = len(ends) - n + 1
        found.append(after[n - 1:] ^ shifted(before[:last], ends[n - 1:] - starts[:last]))
    return np.concatenate(found)


def bucketed(docs: DataFrame, keep: list[Column], ngrams: tuple[int, int], buckets: int) -> DataFrame:
    """``keep``, the number of ``words`` and the bucket of each of the ``features``."""
    @F.pandas_udf("words long, features array<int>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(ngram_crcs(t, *ngrams) % buckets).astype(np.int32) for t in texts]
            # One-word runs may be left out of the features, so words are counted apart.
            words = [len(f) for f in found] if ngrams == (1, 1) else [len(prefixes(t)[2]) for t in texts]
            yield pd.DataFrame({"words": words, "features": found})

    return docs.select(*keep, scan("text").alias("found")).select("*", "found.*").drop("found")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    found = (features.select(F.explode("features").alias("bucket")).groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("n")).toPandas())  # one row a bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, with one added to every count."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int, ngrams: tuple[int, int] = (1, 1),
             buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of all documents.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a ``text``; other columns
    are ignored.  Drawn are, out of the documents with ``min_words`` words or
    more, the ``percent`` with the highest scores; they are ranked from 1, ties
    by ``doc_id``, and the others have a null rank.  Documents without features,
    null texts among them, weigh 0.  Repeated rows take part one by one with the
    same noise; a null ``doc_id`` counts as an empty one and comes last in ties.
    An empty target weighs documents by how rare their buckets are.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "resampling")
    bucketed(docs, [F.col("doc_id")], ngrams, buckets).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    gain = gains(bucket_counts(features, buckets), bucket_counts(bucketed(target, [], ngrams, buckets), buckets))

    @F.pandas_udf("long")
    def weigh(found: pd.Series) -> pd.Series:
        return pd.Series([int(gain[f].sum()) for f in found], dtype=np.int64)

    weighed = features.select("doc_id", (F.col("words") >= min_words).alias("enough"), F.size("features").cast("long").alias("n_features"),
                              weigh("features").alias("weight")).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
    ranked = ordered_scan(weighed, [], [F.col("enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], position="place")
    drawn = features.agg(F.floor(F.count_if(F.col("words") >= min_words) * percent / 100)).first()[0]
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))

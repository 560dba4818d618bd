"""Near-duplicate documents by SimHash fingerprints and Hamming distance.

Equal fingerprints are merged first.  Among the distinct ones, candidates come
from pigeonring filtering: the fingerprint is a ring of segments, one more than
the bits that may differ.  Two fingerprints within the distance have a segment
from which every chain of consecutive segments stays within its proportional
share of the distance, so the first segment of the chain is equal and serves
as join key.  Segments shared by very many fingerprints are handled without
pairs: two fingerprints are within distance 2r exactly if some 64-bit value is
within r of both, so grouping by those values links them in linear work.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import component_roots
from riskloom.session import shared_dir

HASH_SEED = 42
BITS = 64


def fingerprint_text(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of non-blank characters with A-Z in lower case.  A text of
    fewer words than a shingle counts as one shingle; one without words has
    the fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII rules only
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, 65536):  # bounds the bit matrix of very long texts
        part = words[start:start + 65536 + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring_masks(start: int, segments: int) -> list[int]:
    """Masks of the chains of 1, 2, ... segments that begin at ``start``."""
    edges = [BITS * k // segments for k in range(segments + 1)]
    masks, mask = [], 0
    for k in range(segments):
        low, high = edges[(start + k) % segments], edges[(start + k) % segments + 1]
        mask |= (1 << high) - (1 << low)
        masks.append(_signed(mask))
    return masks


def close_pairs(prints: DataFrame, max_distance: int, start: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Links among fingerprints that agree in the ring segment ``start``.

    Returns the links from segment values with at most ``crowd`` members, and
    the fingerprints of the more frequent values, which are left to
    :func:`links_through_neighbours`.
    """
    segments = max_distance + 1
    masks = ring_masks(start, segments)
    keyed = prints.withColumn("segment", F.col("print").bitwiseAND(F.lit(masks[0])))
    shared = keyed.groupBy("segment").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    keyed = keyed.join(shared, "segment")
    few = keyed.filter(F.col("members") <= crowd)
    apart = F.col("print").bitwiseXOR(F.col("other"))
    near = F.col("print") < F.col("other")
    for k, mask in enumerate(masks[1:], start=2):  # the last chain is the full check
        near &= F.bit_count(apart.bitwiseAND(F.lit(mask))) <= k * max_distance // segments
    others = few.select("segment", F.col("print").alias("other"))
    return (few.join(others, (few["segment"] == others["segment"]) & near).select("print", "other"),
            keyed.filter(F.col("members") > crowd).select("print"))


def links_through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links equivalent to all pairs within ``max_distance``, without pairs.

    Every fingerprint visits the values within half the distance; those that
    meet at a value are linked to the smallest of them.
    """
    flips = [_signed(sum(1 << b for b in bits)) for r in range(max_distance // 2 + 1)
             for bits in combinations(range(BITS), r)]
    visits = prints.select("print", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda m: F.col("print").bitwiseXOR(m))).alias("value"))
    # A value has no more visitors than there are flips.
    return (visits.groupBy("value").agg(F.min("print").alias("other"), F.collect_set("print").alias("prints"))
            .filter(F.size("prints") > 1)
            .select(F.explode("prints").alias("print"), "other")
            .filter("print != other").distinct())


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int, crowd: int = 1000) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents whose fingerprints differ in at most ``max_distance`` bits (an
    even number) are linked; ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included.  Empty and null texts have the
    fingerprint zero and are linked like any other.  Rows with a null
    ``doc_id`` are kept and take no part in the minimum.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype=np.int64)

    signed = docs.select("doc_id", fingerprint("text").alias("print")).checkpoint()
    classes = signed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    prints = classes.select("print")
    found = [close_pairs(prints, max_distance, start, crowd) for start in range(max_distance + 1)]
    links, crowded = found[0]
    for more_links, more_crowded in found[1:]:
        links, crowded = links.unionByName(more_links), crowded.unionByName(more_crowded)
    links = links.unionByName(links_through_neighbours(crowded.distinct(), max_distance))

    roots = component_roots(links, "print", "other").withColumnRenamed("node", "print")
    member = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return signed.join(member.join(lowest, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")

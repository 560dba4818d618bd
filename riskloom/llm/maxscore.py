"""Exact top-k inner-product search by MaxScore over shards of vectors.

A query is a weighted list of terms (the components), and every term has a
bound on what it can add to a score.  Once some scores are known, the terms
whose bounds together stay below the k-th best are non-essential: a vector
can't enter the result by them alone.  Essential terms are traversed for all
vectors of a shard; the others are probed, strongest first, only for vectors
that can still compete.  Each shard gives its best k, and these are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192
SEEDS_PER_RESULT = 4


def quantised(vector: Column, scale: int) -> Column:
    """Whole-number components; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def as_columns(vectors: pd.Series, width: int) -> np.ndarray:
    """Postings by term: row t holds component t of every vector, 0 if absent."""
    columns = np.zeros((width, len(vectors)), dtype=np.int64)
    for i, vector in enumerate(vectors):
        columns[:len(vector), i] = vector
    return columns


def kth_best(scores: np.ndarray, k: int) -> float:
    """The k-th highest score, below all others if there are fewer."""
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else -math.inf


def search_shard(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray,
                 highest: np.ndarray, lowest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors, ties to smaller ids.

    ``own`` is the query's id, which takes no part.  ``highest`` and
    ``lowest`` are each term's extreme values, 0 included.
    """
    bounds = np.maximum(query * highest, query * lowest)
    terms = np.argsort(-bounds, kind="stable")
    terms = terms[query[terms] != 0]
    after = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from t on can add
    others = np.flatnonzero(ids != own)
    strongest = terms[:max(1, len(terms) // 4)]
    partial = query[strongest] @ postings[strongest]
    seeds = others[np.argsort(-partial[others], kind="stable")[:SEEDS_PER_RESULT * k]]
    threshold = kth_best(query @ postings[:, seeds], k)

    essential = int(np.argmax(after < threshold)) if threshold > 0 else len(terms)
    scores = (query[terms[:essential]] @ postings[terms[:essential]])[others]
    for t in range(essential, len(terms) + 1):
        competitive = scores + after[t] >= threshold
        others, scores = others[competitive], scores[competitive]
        if t < len(terms):
            scores = scores + query[terms[t]] * postings[terms[t], others]
    best = np.lexsort((ids[others], -scores))[:k]
    return ids[others[best]], scores[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers or
    null; other columns are ignored.  Shorter vectors count as padded with
    zeros.  Null vectors and ids take no part, nor do vectors with the query's
    own id.  Query rows with one ``vec_id`` are one query, the greatest of their
    vectors; repeated vectors are candidates one by one.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    fewer rows where there are fewer candidates.  Ties go to the smaller id.

    Blocks of queries meet shards of vectors, both of bounded size.
    """
    usable = "vec_id is not null and vector is not null"
    queries = queries.filter(usable).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    vectors = vectors.filter(usable)
    shards = math.ceil(vectors.count() / VECTORS_PER_SHARD) or 1
    blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK) or 1

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(map(len, [*asked["vector"], *held["vector"]]))
            ids, postings = held["vec_id"].to_numpy(), as_columns(held["vector"], width)
            highest, lowest = postings.max(1, initial=0), postings.min(1, initial=0)
            for own, query in zip(asked["vec_id"], as_columns(asked["vector"], width).T):
                near, scores = search_shard(query, own, ids, postings, highest, lowest, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    held = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    best = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

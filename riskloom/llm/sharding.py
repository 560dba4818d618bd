"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.numbering import number_within


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key, without a table of shards.

    Each key jumps forward from shard to shard with a generator seeded by the
    key; the last landing below ``shards`` counts.  Appending one shard moves
    a key only if its next jump lands exactly there.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = jump < shards
    while moving.any():
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = jump < shards
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; null keys share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, decided by ``key`` and ``shards`` alone, and ``slot``.

    ``slot`` counts the rows of a shard from 0 without gaps.  Rows with equal
    keys, null included, share a shard and get slots of their own.
    """
    return number_within(rows.withColumn("shard", shard_of(F.col(key), shards)), "shard", "slot")

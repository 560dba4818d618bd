"""Jump consistent hashing and the mixture of sources."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing, sharding
from riskloom.llm.numbering import number_within


def jump_one(key, shards):
    """The published loop, one key at a time."""
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        jump = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_the_published_loop():
    rng = np.random.default_rng(1)
    keys = np.append(rng.integers(-2**63, 2**63 - 1, 2000), [0, -1, 2**63 - 1, -2**63])
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump_one(int(k) % (1 << 64), shards) for k in keys]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id"), 24).alias("a"), sharding.shard_of(F.col("id"), 25).alias("b")).toPandas()
    moved = rows[rows["a"] != rows["b"]]
    assert set(moved["b"]) == {24}
    assert 0.5 < len(moved) / (len(rows) / 25) < 1.5


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None,)] * 5 + [("a",)] * 300 + [(str(i),) for i in range(200)], "key string").repartition(6)
    slots = defaultdict(list)
    for r in sharding.assign_shards(rows, "key", 7).collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == 505
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_shards(spark):
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), 0)


def test_numbering_of_an_empty_table(spark):
    assert number_within(spark.createDataFrame([], "k long"), "k").count() == 0


def fill_by_clamping(sizes, weights, budget, epochs):
    """Clamp full sources and share out their excess until none is above."""
    targets, full = {}, set()
    while True:
        rest = budget - sum(sizes[s] * epochs for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: sizes[s] * epochs if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > sizes[s] * epochs}
        if not above:
            return targets
        full |= above
        if len(full) == len(sizes):
            return {s: sizes[s] * epochs for s in sizes}


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_clamping(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 500, 3000]) + rng.randrange(50) for i in range(9)}
    weights = {s: rng.choice([1.0, 2.0, 3.0]) for s in sizes}
    share = [0.3, 1.5, 1.95, 2.5][seed]
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.fill_targets(table, share * F.sum("source_size"), 2).collect()}
    assert got == pytest.approx(fill_by_clamping(sizes, weights, share * sum(sizes.values()), 2))


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None, "c"]), rng.randrange(100)) for i in range(3000)] + [(7, "a", 10), (7, "a", 10), (None, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    mixed = mixing.mix_by_rank(docs, [3, 1, 2], 1.5, 2, seed=1).collect()
    assert len(mixed) == len(rows)
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["repeats"] <= 2
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    again = mixing.mix_by_rank(docs.repartition(3), [3, 1, 2], 1.5, 2, seed=1).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_mixture_of_empty_documents(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert sorted(r["repeats"] * r["size"] for r in mixing.mix_by_rank(docs, [1], 1.5, 2, seed=1).collect()) == [0, 0]
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_by_rank(none, [1], 1.5, 2, seed=1).count() == 0


def test_empty_documents_of_a_full_source(spark):
    docs = spark.createDataFrame([(i, "a", i % 2) for i in range(40)] + [(i, "b", 50) for i in range(40, 80)], "doc_id long, source string, size long")
    for seed in range(3):
        mixed = mixing.mix_by_rank(docs, [3, 1], 1.5, 2, seed=seed).filter("source = 'a'").collect()
        assert {r["repeats"] for r in mixed} == {2}

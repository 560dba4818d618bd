"""Importance resampling against a plain version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import resampling


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_ngrams(text, shortest, longest):
    words = plain_words(text)
    return [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_ngrams():
    rng = random.Random(1)
    texts = [None, "", " ,.", "Ab", "one two", "Één ÀB 漢字　x-Y_z 9,9", "x" * 70_000 + " y " + "z" * 300,
             " ".join("".join(rng.choices("abcdeéÄ9", k=rng.randrange(1, 30))) for _ in range(3000))]
    for text in texts:
        for sizes in [(1, 1), (1, 3), (2, 5)]:
            assert resampling.ngram_crcs(text, *sizes).tolist() == [zlib.crc32(g.encode()) for g in plain_ngrams(text, *sizes)]


def plain_sample(docs, target, percent, min_words, sizes, buckets, seed):
    def counts(texts):
        return Counter(zlib.crc32(g.encode()) % buckets for t in texts for g in plain_ngrams(t, *sizes))

    s, t = counts(text for _, text in docs), counts(target)
    S, T = sum(s.values()), sum(t.values())
    found = []
    for doc_id, text in docs:
        features = plain_ngrams(text, *sizes)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
                     for b in (zlib.crc32(g.encode()) % buckets for g in features))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append([doc_id, len(features), weight, score, len(plain_words(text)) >= min_words])
    enough = sorted((f for f in found if f[4]), key=lambda f: (-f[3], f[0] is None, f[0] or 0))
    ranks = {id(f): i + 1 for i, f in enumerate(enough[:math.floor(percent * len(enough) / 100)])}
    return sorted((tuple(f[:4]) + (ranks.get(id(f)),) for f in found), key=repr)


@pytest.mark.parametrize("sizes", [(1, 1), (1, 2), (2, 3)])
def test_equals_plain_version(spark, sizes):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words[:200] if i % 3 else words[150:], k=rng.randrange(60)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "Long " * 100_000), (7, docs[7][1]), (None, docs[9][1])]
    target = [" ".join(rng.choices(words[200:], k=50)) for _ in range(20)] + [None]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("words", F.lit(1)).repartition(4),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=10, min_words=20, ngrams=sizes, buckets=1000, seed=5)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_sample(docs, target, 10, 20, sizes, 1000, 5)


def test_sample_resembles_the_target(spark):
    rng = random.Random(3)
    near, far = [f"near{i}" for i in range(50)], [f"far{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(near if i % 10 == 0 else far, k=40))) for i in range(500)]
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=500)),)], "text string")
    got = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target, percent=10, min_words=20)
    assert {r["doc_id"] for r in got.filter("rank is not null").collect()} == set(range(0, 500, 10))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(none, some, percent=10, min_words=1).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100, min_words=1).collect()] == [1]

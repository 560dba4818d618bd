"""Fingerprints against sets of paragraph digests."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import fingerprints


def document(rng, sentences):
    return ". ".join("".join(rng.choices("abcdef ", k=20)) for _ in range(sentences))


def test_peeling_recovers_exactly_the_differing_digests():
    rng = random.Random(1)
    ones = [document(rng, rng.choice([0, 1, 2, 5, 40, 900])) for _ in range(200)] + ["", "", "same. same. same"]
    others = [". ".join([s for s in t.split(". ") if rng.random() < 0.9] + document(rng, rng.choice([0, 1, 30])).split(". ")) for t in ones]
    others[:20] = [document(rng, 700) for _ in range(20)]
    pairs, digests, signs = fingerprints.differing(fingerprints.fingerprint_texts(ones), fingerprints.fingerprint_texts(others))
    for i, (one, other) in enumerate(zip(ones, others)):
        a, b = (set(fingerprints.paragraph_digests(t).tolist()) for t in (one, other))
        mine = pairs == i
        assert set(digests[mine & (signs > 0)].tolist()) == a - b
        assert set(digests[mine & (signs < 0)].tolist()) == b - a
        assert mine.sum() == len(a ^ b)


@pytest.mark.parametrize("text", ["Four words are enough.", "no full stop " * 300, "same " * 500, "x" * 5000, "AND!! THEN!! " * 60, "漢字" * 900])
def test_versions_of_texts_with_one_paragraph_are_alike(text):
    edited = text[:len(text) - len(text) // 3] + ("Something else stands here now. " * 200)[:len(text) // 3]
    prints = fingerprints.fingerprint_texts([text, edited, "Another text. It has nothing in common."])
    near, far = fingerprints.likeness_of([prints[0]] * 2, prints[1:])
    assert near > far


def test_paragraphs_lose_nothing():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "bc", " ", "  ", "\n", ". ", "é" * 90, "word " * 40, " " * 200], k=rng.randrange(12)))
        assert b"".join(fingerprints.paragraphs(text)) == text.encode().replace(b". ", b".\n").replace(b"\n", b"")


def test_columns_over_odd_texts(spark):
    rows = [(None, ""), ("a. b.", "b. a."), ("a. a", "a"), ("x", "y"), ("a. b\nc. d", "a. b\nc. e"), ("long line. " * 40_000, "long line")]
    table = spark.createDataFrame(rows, "one string, other string").select(
        fingerprints.fingerprint(F.col("one")).alias("one"), fingerprints.fingerprint(F.col("other")).alias("other"))
    got = table.select("one", "other", fingerprints.likeness(F.col("one"), F.col("other")).alias("near")).collect()
    assert [r["near"] for r in got[:5]] == pytest.approx([1, 1, 0.5, 0, 0.6])
    assert got[0]["one"] == got[0]["other"]
    assert 0 <= got[5]["near"] < 0.001
    assert table.limit(0).select(fingerprints.likeness(F.col("one"), F.col("other"))).count() == 0

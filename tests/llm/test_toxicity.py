"""The toxicity model on documents made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import toxicity

# Made-up insults stand in for toxic language.
INSULTS = ["blorgface", "snarkwit", "grumblo"]


def made_up(rng, toxic, sentences):
    vocabulary = ["river", "stone", "walks", "green", "under", "quiet", "seven", "morning", "letter", "cloud"]
    lines = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(sentences)]
    if toxic:
        lines[rng.randrange(sentences)] += " " + rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
    return ". ".join(lines) + "."


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = np.array([i % 2 for i in range(400)])
    return toxicity.fit_noisy_or([made_up(rng, t, rng.randint(1, 12)) for t in labels], labels)


def test_held_out_documents_and_their_offending_sentences(model):
    rng = random.Random(2)
    right = 0
    for i in range(300):
        text = made_up(rng, i % 3 == 0, rng.randint(1, 30))
        scored = model.score_sentences(text)
        toxic = toxicity.noisy_or([p for _, p in scored]) >= toxicity.TOXIC_FROM
        right += toxic == (i % 3 == 0)
        if toxic:
            assert any(w in max(scored, key=lambda s: s[1])[0] for w in INSULTS)
    assert right >= 294


def test_noisy_or():
    assert toxicity.noisy_or([]) == 0
    assert toxicity.noisy_or([0.5, 0.5]) == pytest.approx(0.75)
    assert toxicity.noisy_or([1.0, 0.2]) == pytest.approx(1)


def test_column_over_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "..."), (4, "quiet river " * 50_000), (5, "green stone. you blorgface. seven"), (5, "green stone. you blorgface. seven")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("f")).select("doc_id", "f.*").collect()
    assert [r["score"] for r in got[:2]] == [0, 0]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert got[4]["offending"] == got[5]["offending"] == ["you blorgface."]
    assert got[3]["score"] < 0.5


def test_fit_uses_a_bounded_sample_and_survives_odd_labels(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, made_up(rng, i % 2, 4)) for i in range(300)] + [(None, "x"), (301, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None), (301, 1), (999, 0)], "doc_id long, toxic int")
    fitted = toxicity.fit_model(docs, labels, per_label=100)
    assert toxicity.noisy_or([p for _, p in fitted.score_sentences("a snarkwit")]) > 0.7
    empty = toxicity.fit_model(docs, labels.limit(0))
    assert 0 <= toxicity.noisy_or([p for _, p in empty.score_sentences("a snarkwit")]) < 0.7

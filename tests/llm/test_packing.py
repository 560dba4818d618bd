"""Packing: exact round trips of the tokens, and tight sequences."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import packing
from riskloom.llm.queries import read_tokenizer

CAPACITY, END = 16, 2


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_gives_the_ids_of_the_tokenizer(tokenizer):
    encoder = packing.byte_bpe_encoder(read_tokenizer())
    texts = ["", "Hello world", "  two  blanks\n\n\tand tab ", "naïve Ünïcode 漢字 🎉 é", "it's 123,456.78!?", "a" * 300,
             "before<|endoftext|>after", "\x00\x01\x7f  "]
    for text in texts:
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_runs_of_blanks_and_large_ids_beside_a_null(spark, tokenizer):
    large = 2**53 + 1
    texts = {large: " " * 1_000_000 + "a", large + 1: "\n" * 1_000_000, None: "b", 3: "x " * 1000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = defaultdict(list)
    for r in packing.cut_documents(docs, read_tokenizer(), 1024, END).orderBy("piece").collect():
        found[r["doc_id"]] += np.frombuffer(bytes(r["tokens"]), "<u4").tolist()
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [END] for i, t in texts.items()}


def test_sequences_give_back_every_document(spark, tokenizer):
    rng = random.Random(3)
    texts = [None, "", *(" ".join(rng.choice(["alpha", "beta", "Ωmega", "1"]) for _ in range(rng.randrange(60))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.cut_documents(docs, read_tokenizer(), CAPACITY, END)
    packed = packing.pack_pieces(pieces.withColumn("length", (F.length("tokens") / 4).cast("long")), CAPACITY).collect()

    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(bytes(r["tokens"]), "<u4").tolist()
        assert len(ids) == r["length"]
        parts[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        found = []
        for number, (piece, start, ids) in enumerate(sorted(parts[i])):
            assert (piece, start) == (number, len(found))
            assert len(ids) == CAPACITY or number == 0
            found += ids
        assert found == expected
        assert len(parts[i]) == -(-len(expected) // CAPACITY)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY


def test_two_documents_that_fit_tighter_replace_the_smallest():
    # 60 + 25 leave a gap of 15; 20 + 19 in place of 25 leave 1.
    left = {60: 1, 25: 1, 20: 1, 19: 1}
    assert packing.fill_sequence(left, [60, 25, 20, 19], 100) == Counter({60: 1, 20: 1, 19: 1})


def test_equal_documents_may_be_the_pair_only_if_two_are_left():
    assert packing.fill_sequence({60: 1, 25: 1, 20: 2}, [60, 25, 20], 100) == Counter({60: 1, 20: 2})
    assert packing.fill_sequence({60: 1, 25: 1, 20: 1}, [60, 25, 20], 100) == Counter({60: 1, 25: 1})


def test_plan_uses_all_documents_and_few_sequences():
    rng = random.Random(5)
    counts = Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(20_000))
    plan = packing.plan_sequences(counts, 1024)
    used, sequences = Counter(), 0
    for times, filling in plan:
        assert times > 0 and sum(n * uses for n, uses in filling.items()) <= 1024
        used.update({n: times * uses for n, uses in filling.items()})
        sequences += times
    assert used == counts
    total = sum(n * c for n, c in counts.items())
    assert sequences <= 1.01 * total / 1024 + 1
    assert len(plan) < 4000


def test_empty_table(spark):
    pieces = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack_pieces(pieces, 8).count() == 0

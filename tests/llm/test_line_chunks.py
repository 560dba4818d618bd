"""Repeated passages in documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import line_chunks


def prose(rng, words):
    """Random words with some punctuation."""
    return " ".join("".join(rng.choices("abcdefghij", k=5)) + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def cleaned(spark):
    rng = random.Random(5)
    passage, own = prose(rng, 150), {i: (prose(rng, 80), prose(rng, 90)) for i in range(20)}
    texts = {i: a + " " + passage + " " + b if i % 4 == 0 else a + b for i, (a, b) in own.items()}
    texts |= {30: None, 31: "", 32: texts[1], 33: "short line, twice.\n", 34: "short line, twice.\n"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, texts[2], "x")], "doc_id long, text string, runs string")
    rows = line_chunks.remove_repeated_passages(docs.repartition(4), 16).collect()
    return texts, own, passage, {r["doc_id"]: r for r in rows}


def test_first_copy_and_unique_texts_stay(cleaned):
    texts, _, _, got = cleaned
    assert len(got) == len(texts) + 1
    for i in [0, 30, 31, 33, 34, *(i for i in range(20) if i % 4)]:
        assert got[i]["text"] == texts[i] and got[i]["removed"] == 0
    assert got[None]["text"] == texts[2]
    assert got[32]["text"] == "" and got[32]["removed"] == len(texts[32])


def test_later_copies_go_but_for_their_edges(cleaned):
    _, own, passage, got = cleaned
    for i in (4, 8, 12, 16):
        text = got[i]["text"]
        assert text.startswith(own[i][0]) and text.endswith(own[i][1])
        left = len(text.split()) - len(" ".join(own[i]).split())
        assert left < 0.4 * len(passage.split())
        assert len(text) + got[i]["removed"] == len(" ".join([own[i][0], passage, own[i][1]]))


def test_lines_give_back_the_text(spark):
    rng = random.Random(6)
    texts = ["", "\n", "a", "...,,,\n\n", prose(rng, 30_000), "no punctuation " * 5000, "1,2.3" * 100_000, "\n .a\n\n. b" * 50, "é, ü. 漢字!\r\n"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert docs.filter(F.array_join(line_chunks.lines_of(F.col("text")), "") != F.col("text")).count() == 0


def test_passages_of_51_to_100_words_go_from_later_copies(spark):
    rng = random.Random(7)

    def sentences(words):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) + (rng.choice(",.") if i % 7 == 6 else "") for i in range(words))

    passages = {size: sentences(size) for size in range(51, 101)}
    own = {(size, copy): (sentences(40), sentences(40)) for size in passages for copy in range(3)}
    texts = {size * 10 + copy: f"{a} {passages[size]} {b}" for (size, copy), (a, b) in own.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(docs, 16).collect()}
    for (size, copy), (a, b) in own.items():
        text = got[size * 10 + copy]
        if copy == 0:
            assert text == texts[size * 10]
        else:  # at most the lines shared with the text around stay
            assert text.startswith(a) and text.endswith(b)
            assert len(text.split()) - 80 <= 14


def test_first_copy_within_a_document_stays_whole(spark):
    rng = random.Random(8)
    passage = prose(rng, 40) + ".\n"
    docs = spark.createDataFrame([(1, passage * 3), (2, "ha, " * 100), (3, "Own words. " + passage.strip())], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(docs, 16).collect()}
    assert got == {1: passage, 2: "ha, " * 16, 3: "Own words. "}


def test_words_may_stand_on_lines_or_between_tabs(spark):
    names = [f"name{i}" for i in range(200)]
    listed, table = "\n".join(names), "\n".join("\t".join(names[i:i + 5]) for i in range(0, 200, 5))
    docs = spark.createDataFrame([(1, listed), (2, listed), (3, table), (4, table)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(docs, 16).collect()}
    assert got == {1: listed, 2: "", 3: table, 4: ""}


def test_repeated_rows_count_as_one_document(spark):
    rng = random.Random(9)
    passage = "".join(f"{prose(rng, 3)}.\n" for _ in range(30))
    docs = spark.createDataFrame([(1, passage)] * 2 + [(2, "Own words. " + passage)] * 3, "doc_id long, text string")
    got = [(r["doc_id"], r["text"]) for r in line_chunks.remove_repeated_passages(docs, 16).collect()]
    assert sorted(got) == [(1, passage)] * 2 + [(2, "Own words. ")] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_chunks.remove_repeated_passages(docs, 16).count() == 0


def covered_by_repeats(docs, lines):
    """Places of lines in a run of so many ``lines`` that is also at an earlier place."""
    first, covered = {}, set()
    for d, doc in sorted(docs.items()):
        for i in range(len(doc) - lines + 1):
            run = tuple(doc[i:i + lines])
            if first.setdefault(run, (d, i)) != (d, i) and not (first[run][0] == d and i - first[run][1] < lines):
                covered.update((d, k) for k in range(i, i + lines))
    return covered


def test_same_repeats_as_comparing_all_lines(spark):
    rng = random.Random(10)
    fresh = iter(range(10**9))
    sources = [[f"{next(fresh)} has four words," for _ in range(60)] for _ in range(12)]
    docs = {}
    for d in range(150):
        doc = []
        for _ in range(rng.randrange(1, 8)):
            start, size = rng.randrange(55), rng.randrange(1, 16)
            doc += rng.choice(sources)[start:start + size] if rng.random() < 0.6 else [f"{next(fresh)} is not repeated anywhere," for _ in range(size)]
        docs[d] = [f"{line[:-1]}," for line in doc]
    table = spark.createDataFrame([(d, " ".join(doc)) for d, doc in docs.items()], "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split(", ") for r in line_chunks.remove_repeated_passages(table.repartition(5), 16).collect()}
    gone = set()
    for d, doc in docs.items():
        kept = [line.strip(" ,") for line in left[d] if line.strip(" ,")]
        at = 0
        for i, line in enumerate(doc):  # the text that is left is the document without some lines
            if at < len(kept) and kept[at] == line.strip(" ,"):
                at += 1
            else:
                gone.add((d, i))
        assert at == len(kept)
    sure, possible = covered_by_repeats(docs, 7), covered_by_repeats(docs, 4)
    assert len(sure) > 500 and gone <= possible
    # Where one earlier copy ends and another goes on, two lines at most stay.
    missed = sure - gone
    assert len(missed) < 0.02 * len(sure)
    assert all(any((d, i + n) in gone for n in (-2, -1, 1, 2)) for d, i in missed)


def test_very_long_texts(spark):
    rng = random.Random(11)
    passage, own = prose(rng, 5000) + ".\n", prose(rng, 200_000) + ".\n"
    docs = spark.createDataFrame([(1, passage), (2, own + passage + own[:2000])], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(docs, 16).collect()}
    assert got[1] == passage and got[2].startswith(own) and len(got[2]) < len(own) + 500

"""Merkle proofs against a plain recursive tree, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes``, and the siblings of each on the way to it."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            paths[leaf] += "".join(nodes[p] for p in (place ^ 1,) if p < len(nodes))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


def expected(rows):
    """doc_id -> leaf, subroot, root and siblings, from (doc_id, lang, leaf)."""
    groups = {}
    for doc_id, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: plain_tree([leaf for _, leaf in groups[g]]) for g in names}
    root, above = plain_tree([below[g][0] for g in names])
    return sorted((str(doc_id), leaf, below[g][0], root, path + above[i])
                  for i, g in enumerate(names) for (doc_id, leaf), path in zip(groups[g], below[g][1]))


def proved(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("root", F.lit("an older column"))
    return merkle.with_proofs(df.repartition(5), leaf="leaf", group="lang", order="doc_id").select(
        "*", merkle.siblings(F.col("proof")).alias("siblings"), merkle.folded(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.folded(F.lit("other"), F.col("proof")).alias("wrong")).collect()


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2, None: 1}, {"en": 2500, "de": 1024, "é": 1025, "": 3, "top": 7, None: 5},
    {f"lang{i}": 1 + i % 2 for i in range(1100)}])
def test_equals_plain_tree(spark, sizes):
    rows = [(lang_no * 10_000 + i * 3, lang, digest(f"{lang}{i}"))
            for lang_no, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    got = proved(spark, rows)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == expected(rows)
    assert all(r["folded"] == r["root"] for r in got)
    assert all(r["wrong"] != r["root"] for r in got if len(rows) > 1)


def test_repeated_and_null_ids(spark):
    rows = [(None, "en", digest("a")), (4, "en", digest("b")), (4, "en", digest("b")), (4, "en", digest("c")), (None, None, digest("d"))]
    got = proved(spark, rows)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == expected(rows)


def test_empty_table(spark):
    assert proved(spark, []) == []


def test_digest_of_a_row(spark):
    df = spark.createDataFrame([(7, None, "é1"), (None, "", None)], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.row_digest(["a", "b", "c"])).collect()]
    assert got == [digest("1:7-3:é1"), digest("-0:-")]

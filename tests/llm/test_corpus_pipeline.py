"""The corpus pipeline on a small corpus with odd rows."""

import os
import sys

import pytest
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="module")
def pipeline():
    sys.path.insert(0, ROOT)
    import corpus_pipeline
    return corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    unique = [" ".join(f"{w}{i}" for w in ["river", "stone", "cloud", "green", "seven"] * 6) for i in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(unique)]
    rows += [(100, unique[0], "en", "s1", 1), (101, None, None, None, None), (102, "", "en", None, 0), (103, "one", None, "s0", 3), (None, "two words", "en", "s0", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        # More columns, named like some that the stages work with.
        {name: F.lit(name) for name in ("size", "removed", "runs", "chunks", "target", "repeats", "document", "component_id", "score")})


def test_stages_keep_the_columns_and_clean_documents(spark, small, pipeline, docs):
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes, name
        rows = kept.collect()
        ids = [r["doc_id"] for r in rows]
        assert {(r["size"], r["target"], r["chunks"]) for r in rows} == {("size", "target", "chunks")}
        if name != "mixing sources to target weights":
            assert set(range(1, 40)) <= set(ids), name
            assert len(ids) == len(set(ids)), name
        assert stage(spark, docs.limit(0), small).count() == 0


def test_near_duplicates_leave_one(spark, small, pipeline, docs):
    ids = {r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, small).collect()}
    assert 0 in ids and 100 not in ids
    assert len(ids & {101, 102}) == 1


def test_whole_run(spark, small, pipeline):
    packed = pipeline.run(spark, small)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
    assert packed.select("doc_id").distinct().count() > 100

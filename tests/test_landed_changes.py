"""Landed files and models that change between runs, and odd field texts.
All file contents are made up for the test."""

import datetime
import os
import random

import numpy as np
import pandas as pd
import pytest

from riskloom.functions.numeric import clean_outcome, parse_double
from riskloom.plans import drops as jobs
from riskloom.sources import drops as dr
from riskloom.sources.csv_files import read_first_available

HEADER = "PATIENT,ENCOUNTER,AGE,LOS,clinical_disorder"


def land(spark, root, files):
    """Write the folder's landed files: (drop_id, name, encounter keys)."""
    rows = [(i, "ward", name, datetime.datetime(2024, 1, i), "\n".join([HEADER, *(f"p,{k},50,2,1" for k in keys)]))
            for i, name, keys in files]
    spark.createDataFrame(rows, dr.DROPS_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "csv_drops.parquet"))


def model(spark, root, weight):
    rows = [(1, "(intercept)", None, weight, None), (1, "AGE", None, 0.01, 50.0)]
    spark.createDataFrame(rows, "model_id long, term string, level string, weight double, fill double").write.mode(
        "overwrite").parquet(os.path.join(root, "risk_model_terms.parquet"))


def test_results_do_not_depend_on_earlier_runs(spark, small, tmp_path):
    root = str(tmp_path)
    spark.read.parquet(os.path.join(small, "hospital_encounters.parquet")).limit(20).write.parquet(
        os.path.join(root, "hospital_encounters.parquet"))
    model(spark, root, 0.0)
    run = [jobs.ingest_encounter_drops, jobs.score_landed_records, jobs.upsert_scored_encounters]
    land(spark, root, [(1, "dataset.csv", ["a", "b"])])
    first = [job(spark, root).toPandas() for job in run]
    assert set(first[0]["ENCOUNTER"]) == {"a", "b"} and {"a", "b"} <= set(first[2]["ENCOUNTER"])

    land(spark, root, [(1, "dataset.csv", ["a", "b"]), (2, "test_dataset.csv", ["c"])])
    model(spark, root, 2.0)
    second = [job(spark, root).toPandas() for job in run]
    assert set(second[0]["ENCOUNTER"]) == {"c"}
    assert list(second[1]["drop_id"]) == [2]
    assert not {"a", "b"} & set(second[2]["ENCOUNTER"])
    assert second[1]["Risk_Score"][0] > first[1]["Risk_Score"][0] + 0.1
    again = [job(spark, root).toPandas() for job in run]
    for x, y in zip(second, again):
        pd.testing.assert_frame_equal(*(t.sort_values(list(t.columns[:2])).reset_index(drop=True) for t in (x, y)))


def test_dashboards_parse_every_file_once(spark, tmp_path, monkeypatch):
    root, parsed, tokenize = str(tmp_path), [], dr.tokenize
    model(spark, root, 0.0)
    # The second export of the same name is neither the active file nor behind the figures.
    land(spark, root, [(1, "dataset.csv", ["a", "b"]), (2, "dataset.csv", ["c"]), (3, "test_dataset.csv", ["d", "e", "f"]), (4, "old.csv", ["g"])])
    monkeypatch.setattr(dr, "tokenize", lambda files: parsed.extend(r["drop_id"] for r in files.collect()) or tokenize(files))
    row = jobs.publish_landed_dashboards(spark, root).first()
    assert sorted(parsed) == [1, 2, 3]
    assert (row.active_drop_id, row.metrics_drop_id, row.encounters, row.worklist_encounters, row.patients) == (3, 1, 2, 3, 1)


def test_a_long_field_does_not_make_a_file_unreadable(spark):
    content = f'{HEADER},DESCRIPTION\np,e,50,2,1,"{"x" * 200_000}"'
    drops = spark.createDataFrame([(1, "f", "dataset.csv", datetime.datetime(2024, 1, 1), content)], dr.DROPS_SCHEMA)
    records, quarantine = jobs.parsed_active_records(drops)
    assert [len(r["DESCRIPTION"]) for r in records.collect()] == [200_000]
    assert quarantine.count() == 0


@pytest.mark.parametrize("text, number", [("5d", None), ("5f", None), ("0x1p3", None), ("5D", None), ("1e3", 1000.0), (" -.5 ", -0.5),
                                          ("7.", 7.0), ("nan", None), ("", None), ("1,000", None), (None, None)])
def test_only_decimal_text_is_a_number(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(parse_double("t"), clean_outcome("t")).first()
    assert row[0] == number and row[1] == int(number or 0)


def test_unreadable_export_falls_back(spark, small, tmp_path):
    broken = tmp_path / "broken.parquet"
    broken.write_bytes(b"not a parquet file, made up for the test")
    good = os.path.join(small, "metrics_encounters.parquet")
    assert read_first_available(spark, [str(tmp_path / "missing"), str(broken), good]).count() > 0

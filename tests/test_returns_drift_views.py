"""Readmission audit, input drift, explanations and views of a fitted model."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import drift
from riskloom.operators.drift import input_drift
from riskloom.operators.explanations import local_explanations
from riskloom.operators.ordered import ordered_scan
from riskloom.operators.outcomes import returns_after_stay
from riskloom.operators.scoring import Term, TermsScorer
from riskloom.plans import drops, fitted, insights, quality
from riskloom.plans.common import encounters
from riskloom.sources.tables import STANDARD_FEATURES


def test_returns_are_counted_after_the_stay(spark):
    rows = [(1, "p", "2024-01-01T00:00:00Z", 2.0, 1), (2, "p ", "2024-01-03T00:00:00Z", 0.0, 0),
            (3, "p", "2024-02-02T00:00:00Z", float("nan"), None), (4, "q", "2024-01-02T00:00:00Z", 1.0, None),
            (5, "nan", "2024-01-02T00:00:00Z", 1.0, 1), (6, "p", "soon", 1.0, 1)]
    df = spark.createDataFrame(rows, "row_id long, PATIENT string, START string, LOS double, READMISSION_30 int")
    got = {r.row_id: tuple(r)[1:] for r in returns_after_stay(df).collect()}
    # The second start falls on the end of the first stay, and the third just within 30 days.
    assert got == {1: ("p", 1, 3, 30.0, 1, True), 2: ("p", 1, 3, 30.0, 0, False), 4: ("q", 0, None, None, None, None)}


def test_drift_between_tables(spark):
    schema = "n double, t string"
    one = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, None)], schema)
    other = spark.createDataFrame([(2.0, "b"), (9.0, "c")], schema)
    got = {r.feature: tuple(r)[1:] for r in input_drift(one, other, ["n", "t"]).collect()}
    assert got["n"] == pytest.approx((0.25, 0.0, 0.5)) and got["t"] == pytest.approx((0.25, 0.0, 2 / 3))
    none = {r.feature: tuple(r)[1:] for r in input_drift(one, other.limit(0), ["n", "t"]).collect()}
    assert none == {"n": (0.25, None, None), "t": (0.25, None, None)}


def test_drift_reads_each_table_once(spark, small, monkeypatch, capsys):
    extract, ordered = encounters(spark, small), []
    monkeypatch.setattr(drift, "ordered_scan", lambda df, *a, **k: ordered.append(df) or ordered_scan(df, *a, **k))
    found = input_drift(extract, extract.filter("AGE > 50"), ["AGE", "LOS", "CITY"])
    for later in [found, *ordered]:
        later.explain()
        assert "FileScan" not in capsys.readouterr().out
    assert len(ordered) == 1 and found.count() == 3


def test_drift_counts_odd_values(spark):
    # Made-up values: repeated rows, NaN, both zeros, blank texts, and columns without any value.
    nan, schema = float("nan"), "n double, t string, m double, u string"
    one = spark.createDataFrame([(nan, "", None, None), (0.0, " ", nan, None), (0.0, " ", None, None), (None, None, None, None)], schema)
    other = spark.createDataFrame([(-0.0, " ", 1.0, "x"), (5.0, "A", None, "x")], schema)
    got = {r.feature: tuple(r)[1:] for r in input_drift(one, other, ["n", "t", "m", "u"]).collect()}
    assert got["n"] == pytest.approx((0.5, 0.0, 0.5)) and got["t"] == pytest.approx((0.25, 0.0, 0.5))
    assert got["m"] == (1.0, 0.5, None) and got["u"] == (1.0, 0.0, None)
    empty = {tuple(r)[1:] for r in input_drift(one.limit(0), other.limit(0), ["n", "t"]).collect()}
    assert empty == {(None, None, None)}


def test_drift_report_matches_plain_python(spark, medium):
    extract = pd.read_parquet(os.path.join(medium, "hospital_encounters.parquet"))
    landed = drops.ingest_encounter_drops(spark, medium).toPandas()
    for r in quality.input_drift_report(spark, medium).collect():
        a, b = extract[r.feature].dropna(), landed[r.feature].dropna()
        if a.dtype == object or not np.issubdtype(a.dtype, np.number):
            want = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
        else:
            a, b = np.sort(a.astype(float)), np.sort(b.astype(float))
            at = np.concatenate([a, b])
            want = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert r.distance == pytest.approx(want)
        assert r.landed_missing == pytest.approx(landed[r.feature].isna().mean())


def test_explanations_average_over_replacements(spark):
    scorer = TermsScorer([Term("(intercept)", None, 0.5, None), Term("x", None, 1.0, 0.0), Term("c", "u", 2.0, None)])
    df = spark.createDataFrame([(1, 3.0, "u"), (2, 0.0, "v")], "row_id long, x double, c string")
    background = spark.createDataFrame([(7, 0.0, "u")], df.schema)
    dictionary = spark.createDataFrame([("c", 0, "v")], "feature string, rank int, value string")
    got = {(r.row_id, r.Feature): (r.effect, r["rank"]) for r in local_explanations(df, scorer, background, dictionary).collect()}

    def s(z):
        return 1 / (1 + np.exp(-z))

    assert got[1, "x"] == pytest.approx((s(5.5) - s(2.5), 1)) and got[1, "c"] == pytest.approx((s(5.5) - s(3.5), 2))
    assert got[2, "x"] == pytest.approx((0, 2)) and got[2, "c"] == pytest.approx((0, 1))


def test_explanations_move_no_encounters(spark, small):
    plan = insights.local_explanations(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan and "row_id" in plan.split("BroadcastNestedLoopJoin")[0]
    assert "Exchange" not in plan.split("BroadcastNestedLoopJoin")[0]


def test_landed_dashboards(spark, medium):
    got = drops.publish_landed_dashboards(spark, medium).toPandas().set_index("folder")
    audit = drops.drop_file_audit(spark, medium).toPandas().set_index("drop_id")
    active = drops.choose_active_extract(spark, medium).toPandas().set_index("folder")
    metrics = drops.resolve_metrics_source(spark, medium).toPandas().set_index("folder")
    readable = active[audit.loc[active["drop_id"], "readable"].to_numpy()]
    assert set(got.index) == set(readable.index) and len(got)
    assert (got["active_drop_id"] == readable.loc[got.index, "drop_id"]).all()
    assert (got["metrics_drop_id"] == metrics.loc[got.index, "drop_id"]).all()
    scored = drops.score_landed_records(spark, medium).toPandas()
    high = scored[scored["Risk_Label"] == "High Risk"].groupby("drop_id").size()
    records = audit["records"].fillna(0)
    for r in got.itertuples():
        assert r.encounters == records[r.metrics_drop_id] and r.worklist_encounters == high.get(r.active_drop_id, 0)
        assert r.patients <= records[r.active_drop_id]


def test_views_of_a_fitted_model_keep_every_subject(spark, small):
    got = fitted.run_views_with_fitted_model(spark, small).toPandas()
    encounters = pd.read_parquet(os.path.join(small, "hospital_encounters.parquet"))
    entries = pd.read_parquet(os.path.join(small, "risk_scenarios.parquet"))
    assert (got["view"] == "patient").sum() == encounters["PATIENT"].dropna().str.strip().nunique()
    assert (got["view"] == "scenario").sum() == len(entries)
    assert got["Risk_Score"].between(0, 1).all() and ((got["Risk_Score"] >= 0.3) == (got["Risk_Label"] == "High Risk")).all()


def test_saved_models_tell_their_inputs(spark, small):
    got = fitted.infer_model_features(spark, small).orderBy("form", "position").toPandas()
    assert {form: list(g) for form, g in got.groupby("form")["feature"]} == {
        "whole": STANDARD_FEATURES, "separate": STANDARD_FEATURES}


def test_worklist_scores_every_encounter_once(spark, small, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def half(_age):
        scored.add(1)
        return 0.5

    class Counting:
        input_columns = ["AGE"]

        def transform(self, df, output="Risk_Score"):
            return df.withColumn(output, F.udf(half, "double").asNondeterministic()("AGE"))

    importances = spark.createDataFrame([("AGE", 1.0)], "Feature string, Importance double")
    monkeypatch.setattr(fitted, "saved_tree", lambda *_: (Counting(), importances))
    fitted.run_views_with_fitted_model(spark, small)
    assert scored.value == encounters(spark, small).count()

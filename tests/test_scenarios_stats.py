"""Exact medians and modes, form defaults and options, scenario checks."""

import os

import numpy as np
import pandas as pd

from riskloom.operators import scenarios
from riskloom.operators.stats import exact_medians, exact_modes, exact_quantiles
from riskloom.plans import entry_form


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 1001).astype(float)
    b = np.concatenate([rng.normal(size=400), [np.nan] * 5])
    pdf = pd.DataFrame({"a": np.concatenate([a, [np.nan] * 4]), "b": np.concatenate([b, rng.normal(size=600)])})
    df = spark.createDataFrame(pdf)
    got = {r.feature: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["a", "b"], (0.25, 0.5, 0.75)).collect()}
    for c in ["a", "b"]:
        v = pdf[c].dropna().to_numpy()
        want = np.quantile(v, [0.25, 0.5, 0.75])
        assert np.allclose(got[c], want)


def test_medians_even_count_and_all_missing(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)], "a double, b double")
    got = {r.feature: r.median for r in exact_medians(df, ["a", "b"]).collect()}
    assert got == {"a": 2.5}


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "t string")
    assert exact_modes(df, ["t"]).first().mode == "a"


def test_numeric_defaults_fall_back_to_midpoint(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)], "AGE double, BMI double")
    got = {r.field: r.default_value for r in scenarios.numeric_defaults(df).collect()}
    assert got["AGE"] == 2.5 and got["BMI"] == 35.0 and got["Hemoglobin"] == 13.5 and len(got) == 8


def test_category_options_empty_field_and_case(spark):
    df = spark.createDataFrame([(" never ", "x"), ("Never", None)], "Smoking_Status string, GENDER string")
    got = [(r.field, r.position, r.option) for r in scenarios.category_options(df).collect()]
    assert ("Smoking_Status", 1, "Never") in got and ("Smoking_Status", 2, "never") in got
    assert ("GENDER", 1, "x") in got and ("RACE", 1, "") in got


def _py_median(s):
    s = s.dropna()
    return float(np.median(s)) if len(s) else None


def test_manual_entries_match_plain_python(spark, medium):
    import math
    enc = pd.read_parquet(os.path.join(medium, "hospital_encounters.parquet"))
    sc = pd.read_parquet(os.path.join(medium, "risk_scenarios.parquet"))
    terms = pd.read_parquet(os.path.join(medium, "risk_model_terms.parquet"))
    t = terms[terms.model_id == 1]
    defaults = {c: _py_median(enc[c]) for c in scenarios.NUMERIC_FIELDS}
    want = {}
    for r in sc.itertuples():
        z = float(t[t.term == "(intercept)"].weight.sum())
        ok = True
        for term in t[t.term != "(intercept)"].itertuples():
            v = getattr(r, term.term, None) if term.term in sc.columns else None
            if v is None or (isinstance(v, float) and math.isnan(v)):
                v = defaults.get(term.term)
            if v is None or (isinstance(v, float) and math.isnan(v)):
                v = None if pd.isna(term.fill) else term.fill
            if v is None:
                ok = False
                break
            z += term.weight * v
        want[r.scenario_id] = 1 / (1 + math.exp(-z)) if ok else None
    got = {r.scenario_id: r.Risk_Score for r in entry_form.score_manual_entries(spark, medium).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-12


def test_scenario_report_flags_unknown_text(spark):
    scen = spark.createDataFrame([(1, 150.0, " Martian ", "Nowhereton"), (2, 50.0, "F", None)],
                                 "scenario_id long, AGE double, GENDER string, CITY string")
    opts = spark.createDataFrame([("GENDER", "F"), ("CITY", "Boston")], "field string, option string")
    got = {r.scenario_id: (r.violations, list(r.violated_fields), list(r.unknown_fields))
           for r in scenarios.validate_scenarios(scen, opts).collect()}
    assert got == {1: (1, ["AGE"], ["GENDER", "CITY"]), 2: (0, [], [])}


def test_quantiles_from_narrow_brackets_are_exact(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"a": rng.integers(0, 7, 5000).astype(float),
                        "b": rng.lognormal(3, 2, 5000).round(2)})
    df = spark.createDataFrame(pdf)
    probs = (0.1, 0.25, 0.5, 0.75, 0.9)
    for accuracy in (50, 1000, 10_000):
        got = {r.feature: tuple(r[f"q{i}"] for i in range(5))
               for r in exact_quantiles(df.repartition(4), ["a", "b"], probs, accuracy).collect()}
        assert got.keys() == {"a", "b"}
        for k in got:
            assert np.allclose(got[k], np.quantile(pdf[k], probs))

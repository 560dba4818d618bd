"""Approximate jobs within their stated bounds; training reports."""

import os

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import approx
from riskloom.plans import cohorts, entry_form, evaluation, insights, patients


def test_approx_distinct_within_five_percent(spark, medium):
    a = insights.approx_distinct_patients(spark, medium).first().patients
    e = patients.distinct_patient_count(spark, medium).first().patients
    assert abs(a - e) <= 0.05 * e


def test_approx_top_conditions_exact_for_returned(spark, medium):
    got = insights.approx_top_conditions(spark, medium).toPandas().set_index("DESCRIPTION")
    exact = cohorts.readmission_by_top_conditions(spark, medium).toPandas().set_index("DESCRIPTION")
    assert set(got.index) == set(exact.index)
    assert (got.loc[exact.index, "encounters"] == exact.encounters).all()


def test_approx_auc_close_to_exact(spark, medium):
    a = evaluation.approx_roc_auc(spark, medium).first()
    e = evaluation.roc_auc(spark, medium).first()
    assert abs(a.auc - e.auc) < 0.005 and (a.positives, a.negatives) == (e.positives, e.negatives)


def test_approx_medians_rank_bound(spark, medium):
    enc = pd.read_parquet(os.path.join(medium, "hospital_encounters.parquet"))
    for r in entry_form.approx_numeric_defaults(spark, medium).collect():
        v = np.sort(enc[r.field].dropna().to_numpy())
        lo, hi = np.searchsorted(v, r.default_value, "left"), np.searchsorted(v, r.default_value, "right") - 1
        target = (len(v) - 1) / 2
        assert lo - 0.001 * len(v) <= target <= hi + 0.001 * len(v)

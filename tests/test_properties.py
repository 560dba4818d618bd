"""Properties that must hold for any input table (Hypothesis-generated
small encounter tables)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import cohorts
from riskloom.operators.scoring import TermsScorer, ensure_risk, is_high_risk, score

SCHEMA = "row_id long, AGE double, LOS double, clinical_disorder int, GENDER string, READMISSION_30 int"

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.just(float("nan")), st.floats(0, 110)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 3.0, 12.25, 60.0, -1.0])),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from(["F", "M", " F", "female", "U"])),
        st.one_of(st.none(), st.integers(0, 1)),
    ), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, rows):
    return spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], SCHEMA)


def _scorer(spark):
    # A made-up model for the properties: numeric terms with and without fill.
    terms = spark.createDataFrame(
        [(1, "(intercept)", None, -3.0, None), (1, "AGE", None, 0.015625, None),
         (1, "LOS", None, 0.0625, 6.0), (1, "clinical_disorder", None, 1.0, 0.0)],
        "model_id long, term string, level string, weight double, fill double")
    return TermsScorer.from_table(terms, 1)


@SETTINGS
@given(rows=rows_strategy)
def test_distribution_and_worklist_agree_with_kpis(spark, rows):
    s = score(_table(spark, rows), _scorer(spark))
    kpi = cohorts.cohort_kpis(s).first()
    dist = {r.Risk_Level: r.Count for r in cohorts.risk_distribution(s).collect()}
    assert dist["High Risk"] + dist["Low Risk"] == kpi.encounters == len(rows)
    assert s.filter(is_high_risk("Risk_Score")).count() == kpi.high_risk_encounters == dist["High Risk"]


@SETTINGS
@given(rows=rows_strategy)
def test_labelling_is_idempotent(spark, rows):
    scorer = _scorer(spark)
    once = ensure_risk(_table(spark, rows), scorer)
    twice = ensure_risk(once, scorer)
    assert sorted(once.select("row_id", "Risk_Score", "Risk_Label").collect()) == \
        sorted(twice.select("row_id", "Risk_Score", "Risk_Label").collect())


@SETTINGS
@given(rows=rows_strategy)
def test_group_rates_survive_repartitioning(spark, rows):
    df = _table(spark, rows)
    a = sorted(cohorts.readmission_by(df, "GENDER").collect())
    b = sorted(cohorts.readmission_by(df.repartition(3), "GENDER").collect())
    assert a == b

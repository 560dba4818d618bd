"""The terms scorer and risk labelling on hand-made rows."""

import math

from pyspark.sql import functions as F

from riskloom.operators.scoring import TermsScorer, ensure_risk, risk_label, score


def _terms(spark):
    # A made-up model for the test: intercept, two numeric terms (one with a
    # fill value) and two levels of a text term.
    rows = [(9, "(intercept)", None, -1.0, None), (9, "AGE", None, 0.5, None),
            (9, "LOS", None, 0.25, 4.0), (9, "GENDER", "F", 1.0, None),
            (9, "GENDER", "M", -1.0, None), (9, "GENDER", "M", -1.0, None),
            (8, "AGE", None, 100.0, None)]
    return spark.createDataFrame(rows, "model_id long, term string, level string, weight double, fill double")


def _sigmoid(z):
    return 1.0 / (1.0 + math.exp(-z))


def test_terms_score_fill_nan_and_levels(spark):
    scorer = TermsScorer.from_table(_terms(spark), 9)
    df = spark.createDataFrame(
        [(1, 2.0, 1.0, "F"), (2, 2.0, None, "M"), (3, 2.0, float("nan"), " F"),
         (4, None, 1.0, "F"), (5, float("nan"), 1.0, None)],
        "row_id long, AGE double, LOS double, GENDER string")
    got = {r.row_id: r.Risk_Score for r in scorer.transform(df).collect()}
    assert math.isclose(got[1], _sigmoid(-1 + 1 + 0.25 + 1))
    assert math.isclose(got[2], _sigmoid(-1 + 1 + 1.0 - 1))    # LOS filled with 4; repeated term counted once
    assert math.isclose(got[3], _sigmoid(-1 + 1 + 1.0))        # ' F' is not the level 'F'
    assert got[4] is None and got[5] is None                    # AGE has no fill


def test_missing_column_counts_as_missing(spark):
    scorer = TermsScorer.from_table(_terms(spark), 9)
    df = spark.createDataFrame([(1, 2.0)], "row_id long, AGE double")
    s = scorer.transform(df).first().Risk_Score
    assert math.isclose(s, _sigmoid(-1 + 1 + 0.25 * 4.0))


def test_label_threshold_and_missing_scores(spark):
    df = spark.createDataFrame([(0.2999,), (0.30,), (None,), (float("nan"),), (0.9,)], "Risk_Score double")
    got = [r[0] for r in df.select(risk_label("Risk_Score")).collect()]
    assert got == ["Low Risk", "High Risk", "Low Risk", "Low Risk", "High Risk"]


def test_ensure_risk_keeps_stored_scores_and_is_idempotent(spark):
    scorer = TermsScorer.from_table(_terms(spark), 9)
    df = spark.createDataFrame([(1, 0.9, 100.0, 1.0, "F"), (2, float("nan"), 0.0, 0.0, "M")],
                               "row_id long, Risk_Score double, AGE double, LOS double, GENDER string")
    once = ensure_risk(df, scorer)
    twice = ensure_risk(once, scorer)
    a = [(r.row_id, r.Risk_Score, r.Risk_Label) for r in once.orderBy("row_id").collect()]
    b = [(r.row_id, r.Risk_Score, r.Risk_Label) for r in twice.orderBy("row_id").collect()]
    assert a == b == [(1, 0.9, "High Risk"), (2, None, "Low Risk")]
    rescored = score(df, scorer).orderBy("row_id").first().Risk_Score
    assert rescored != 0.9


def test_scoring_is_one_projection(spark):
    scorer = TermsScorer.from_table(_terms(spark), 9)
    df = spark.range(10).select(F.col("id").alias("row_id"), F.lit(1.0).alias("AGE"),
                                F.lit(1.0).alias("LOS"), F.lit("F").alias("GENDER"))
    plan = scorer.transform(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan

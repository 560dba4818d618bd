"""Cohort aggregates and distribution numbers on hand-made rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import cohorts, distributions


def test_risk_distribution_zero_fills(spark):
    df = spark.createDataFrame([(0.1,), (None,)], "Risk_Score double")
    got = [(r.Risk_Level, r.Count) for r in cohorts.risk_distribution(df).collect()]
    assert got == [("High Risk", 0), ("Low Risk", 2)]


def test_age_groups_always_five(spark):
    df = spark.createDataFrame([(40.0, 1), (40.0, None)], "AGE double, READMISSION_30 int")
    got = [(r.Age_Group, r.band_order, r.readmission_rate)
           for r in cohorts.readmission_by_age_group(df).collect()]
    assert got == [("0-30", 1, None), ("31-45", 2, 1.0), ("46-60", 3, None),
                   ("61-75", 4, None), ("76-90", 5, None)]


def test_rate_by_gender_skips_null_outcomes_and_keys(spark):
    df = spark.createDataFrame([("F", 1), ("F", 0), ("F", None), (None, 1), ("X", None)],
                               "GENDER string, READMISSION_30 int")
    got = {r.GENDER: r.readmission_rate for r in cohorts.readmission_by(df, "GENDER").collect()}
    assert got == {"F": 0.5, "X": None}


def test_top_conditions_tie_to_smaller_name(spark):
    rows = [(f"c{i:02d}", 1) for i in range(11) for _ in range(2)] + [("c00", 0)]
    df = spark.createDataFrame(rows, "DESCRIPTION string, READMISSION_30 int")
    got = [r.DESCRIPTION for r in cohorts.readmission_by_top_conditions(df, 10).collect()]
    assert got[0] == "c00" and "c10" not in got and len(got) == 10


def test_box_stats_example(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (4.0, 0), (100.0, 0), (5.0, None)],
                               "LOS double, READMISSION_30 int")
    r = distributions.box_stats(df).first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == \
        (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(1)
    vals = [(float(v), int(i % 2)) for i, v in enumerate(rng.normal(13, 2, 400))]
    df = spark.createDataFrame(vals + [(20.0, 2)], "Hemoglobin double, READMISSION_30 int")
    d = distributions.kernel_density(df).toPandas()
    for g, part in d.groupby("READMISSION_30"):
        part = part.sort_values("point")
        area = np.trapezoid(part.density, part.x)
        assert 0.97 < area < 1.01
    assert set(d.READMISSION_30) == {0, 1}


def test_density_degenerate_group(spark):
    df = spark.createDataFrame([(12.0, 1), (12.0, 1), (13.0, 0)], "Hemoglobin double, READMISSION_30 int")
    got = sorted((r.READMISSION_30, r.point, r.x, r.density) for r in distributions.kernel_density(df).collect())
    assert got == [(0, 0, 13.0, None), (1, 0, 12.0, None)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 1), (0.05, 0), (0.15, 1), (1.0, 1), (None, 1)],
                               "Risk_Score double, READMISSION_30 int")
    h = {r.bin: (r.encounters, r.readmitted) for r in cohorts.score_histogram(df).collect()}
    assert len(h) == 20 and h[0] == (1, 1) and h[1] == (1, 0) and h[3] == (1, 1) and h[19] == (1, 1)

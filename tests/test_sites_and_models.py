"""CSV files with differing columns, date orders, stays, sites, calibrated
scores and model comparison, on rows made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import calibration, cohorts, comparison, outcomes, quality
from riskloom.plans import evaluation
from riskloom.sources.csv_files import read_encounters


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a file+1.csv").write_text('PATIENT,AGE,LOS,DESCRIPTION\np1,41,2.5,"two\nlines, ""quoted"""\n')
    (tmp_path / "in" / "b.csv").write_text("﻿LOS,DESCRIPTION,PATIENT,AGE\n3.5, kept ,p2,52\n4.5,NA,p3,nan\n")
    (tmp_path / "in" / "c.csv").write_text("\n,AGE,Unknown_Column\n0,63,x\n")
    (tmp_path / "in" / "d.csv").write_text("")
    got = read_encounters(spark, str(tmp_path / "in"), multiline=True).collect()
    assert len({r.row_id for r in got}) == 4
    assert sorted(((r.PATIENT, r.AGE, r.LOS, r.DESCRIPTION) for r in got), key=repr) == sorted([
        ("p1", 41.0, 2.5, 'two\nlines, "quoted"'), ("p2", 52.0, 3.5, " kept "), ("p3", None, 4.5, None), (None, 63.0, None, None)], key=repr)
    assert read_encounters(spark, str(tmp_path / "in" / "d.csv")).count() == 0


def test_csv_files_keep_their_own_row_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,AGE\n7,1\n")
    (tmp_path / "b.csv").write_text("AGE,row_id\n2,9\n")
    got = read_encounters(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert sorted((r.row_id, r.AGE) for r in got.collect()) == [(7, 1.0), (9, 2.0)]


def test_date_order_comes_from_unambiguous_dates(spark):
    rows = [("us", "12/31/2020", "2020-12-31"), ("us", "1/2/2020", "2020-01-02"), ("us", "2020-05-01T10:00:00+02:00", "2020-05-01 08:00:00"),
            ("eu", "31/12/2020", "2020-12-31"), ("eu", "01/02/2020", "2020-02-01"),
            ("mixed", "12/31/2020", "2020-12-31"), ("mixed", "31/12/2020", "2020-12-31"), ("mixed", "1/2/2020", None),
            ("none", "1/2/2020", None), ("none", "3/3/2020", "2020-03-03"), ("none", "13/13/2020", None), ("none", "2/30/2020", None),
            ("none", " 1/31/2020", None), ("none", "1/31/20", None), ("none", None, None), (None, "1/31/2020", "2020-01-31")]
    df = spark.createDataFrame(rows, "sender string, START string, want string")
    orders = quality.sender_date_orders(df)
    assert {r.sender: (r.date_order, r.unclear) for r in orders.collect()} == {
        "us": ("month_first", 1), "eu": ("day_first", 1), "mixed": (None, 1), "none": (None, 1), None: ("month_first", 0)}
    got = quality.recover_starts(df, orders).select("sender", "START", F.date_format("START_DT", "yyyy-MM-dd HH:mm:ss").alias("got"), "want")
    assert got.count() == len(rows)
    for r in got.collect():
        assert (r.got or "").removesuffix(" 00:00:00") == (r.want or ""), r


def test_encounters_that_share_a_moment_are_one_stay(spark):
    day = "2020-01-{:02}T00:00:00Z"
    rows = [(1, " a", day.format(1), 2.0), (2, "a", day.format(3), 1.0), (3, "a", day.format(2), 0.0), (4, "a", day.format(5), 0.0),
            (5, "a", day.format(5), 0.0), (6, "b", day.format(1), None), (7, "b", day.format(1), -1.0), (8, "nan", day.format(1), 1.0),
            (9, "c", "2020-01-01T00:00:00Z", 1.0), (10, "c", "2020-03-01T00:00:00Z", float("inf")), (11, "c", "2020-02-02T00:00:00Z", 0.5)]
    got = outcomes.merged_stays(spark.createDataFrame(rows, "row_id long, PATIENT string, START string, LOS double"))
    at = datetime.datetime
    assert sorted(map(tuple, got.collect())) == [
        ("a", at(2020, 1, 1), at(2020, 1, 4), 3, 3.0, 1.0, 1), ("a", at(2020, 1, 5), at(2020, 1, 5), 2, 0.0, None, 0),
        ("c", at(2020, 1, 1), at(2020, 1, 2), 1, 1.0, 31.0, 0), ("c", at(2020, 2, 2), at(2020, 2, 2, 12), 1, 0.5, None, 0)]


def test_expected_readmissions_add_up(spark):
    rows = [("a", 1, 0.2), ("a", 0, 0.2), ("b", 1, 0.8), ("b", 1, 0.8), ("b", None, 0.9), ("c", 0, None), ("d", 0, 0.0)]
    got = {r.site: r for r in cohorts.risk_adjusted_rates(
        spark.createDataFrame(rows, "site string, READMISSION_30 int, Risk_Score double"), "site").collect()}
    assert set(got) == {"a", "b", "d"} and (got["b"].encounters, got["b"].readmitted) == (2, 2)
    assert got["a"].expected == pytest.approx(0.6) and got["b"].expected == pytest.approx(2.4)
    assert got["a"].ratio == pytest.approx(1 / 0.6) and got["a"].z == pytest.approx(0.4 / 0.6 ** 0.5)
    assert got["d"].expected == 0 and got["d"].ratio is None and got["d"].z is None


def pooled(points):
    """Never falling fit by pooling neighbours, from (score, outcome) pairs."""
    blocks = []
    for s in sorted({s for s, _ in points}):
        values = [y for t, y in points if t == s]
        blocks.append([sum(values), len(values), [s]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_calibrated_risks(spark, small):
    got = evaluation.recalibrate_risk_scores(spark, small)
    rows = got.join(spark.read.parquet(f"{small}/hospital_encounters.parquet").select("row_id", "READMISSION_30"), "row_id").toPandas()
    fit = rows.dropna(subset=["Risk_Score", "READMISSION_30"])
    want = pooled(list(zip(fit["Risk_Score"].round(6), fit["READMISSION_30"])))
    assert [want[s] for s in fit["Risk_Score"].round(6)] == pytest.approx(fit["Calibrated_Risk"].tolist())
    assert fit["Calibrated_Risk"].mean() == pytest.approx(fit["READMISSION_30"].mean())
    assert ((rows["Calibrated_Risk"] >= 0.3) == (rows["Risk_Label"] == "High Risk")).all()
    assert rows.sort_values("Risk_Score")["Calibrated_Risk"].dropna().is_monotonic_increasing


def test_calibration_between_and_beyond_fitted_scores(spark):
    scored = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.3, None), (0.1, None), (0.9, None), (None, 1), (float("nan"), None)],
                                   "Risk_Score double, READMISSION_30 int")
    got = calibration.calibrate(scored, calibration.fit_calibration(scored)).collect()
    assert [r.Calibrated_Risk for r in got] == [0.0, 1.0, pytest.approx(0.5), 0.0, 1.0, None, None]
    unknown = scored.withColumn("READMISSION_30", F.lit(None).cast("int"))
    assert calibration.fit_calibration(unknown) is None
    assert {r.Calibrated_Risk for r in calibration.calibrate(unknown, None).collect()} == {None}


def test_comparison_without_one_class_or_rows(spark):
    df = spark.createDataFrame([(1, 0.4, 0.2), (1, 0.1, 0.3), (0, 0.3, None)], "READMISSION_30 int, a double, b double")
    got = {r.model_id: r for r in comparison.compare_models(df, {1: "a", 2: "b"}, 1).collect()}
    assert (got[2].rows, got[2].auc, got[2].high_risk, got[2].relabelled, got[2].gain_error) == (2, None, 1, 2, None)
    got = comparison.compare_models(df.filter("a > 1"), {1: "a", 2: "b"}, 1).collect()
    assert {(r.rows, r.auc, r.brier, r.high_risk) for r in got} == {(0, None, None, 0)}

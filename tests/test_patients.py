"""Patient views on hand-made encounter rows."""

import datetime

from pyspark.sql import functions as F

from riskloom.operators import patients
from riskloom.operators.scoring import score

SCHEMA = ("row_id long, PATIENT string, ENCOUNTER string, START string, AGE double, "
          "LOS double, BMI double, GENDER string, RACE string, DESCRIPTION string, "
          "REASONDESCRIPTION string, Smoking_Status string")


def _df(spark, rows):
    full = [r + (None,) * (12 - len(r)) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_latest_encounter_rules(spark):
    # Made-up patients: a valid date then an unreadable one; only unreadable
    # dates; two rows on the same latest date.
    df = _df(spark, [
        (1, "a", "e1", "2020-01-01T00:00:00Z"), (2, "a", "e2", "garbage"),
        (3, "b", "e3", "bad"), (4, " b\t", "e4", None),
        (5, "c", "e5", "2021-05-01T00:00:00Z"), (6, "c", "e6", "2021-05-01T00:00:00Z"),
        (7, "c", "e7", "2019-01-01T00:00:00Z"), (8, None, "e8", "2022-01-01T00:00:00Z"),
    ])
    got = {r.patient: (r.row_id, r.encounters)
           for r in patients.latest_encounters(df, ["ENCOUNTER"]).collect()}
    assert got == {"a": (1, 2), "b": (4, 2), "c": (6, 3)}


def test_distinct_patient_count_ignores_placeholders(spark):
    df = _df(spark, [(1, "a"), (2, " a "), (3, ""), (4, "nan"), (5, "None"), (6, None), (7, "A")])
    assert patients.distinct_patient_count(df).first().patients == 2


def test_directory_keeps_placeholders_in_first_seen_order(spark):
    df = _df(spark, [(5, "b"), (1, "  "), (2, "a"), (3, "b "), (4, None)])
    got = [(r.patient, r.first_row_id, r.encounters) for r in patients.patient_directory(df).collect()]
    assert got == [("", 1, 1), ("a", 2, 1), ("b", 3, 2)]


def test_summary_card_formats(spark):
    df = _df(spark, [(1, "a", "e", None, 40.0, 3.9, 24.96), (2, "b", "e", None, None, None, None)])
    card = {r.row_id: r for r in patients.summary_card(df).collect()}
    assert (card[1].bmi_text, card[1].los_days) == ("25.0", 3)
    assert (card[2].bmi_text, card[2].los_days, card[2].gender) == ("—", None, "—")


def test_history_splits_hot_patient_consistently(spark):
    # One made-up patient holds most rows; the ordered scan cuts it into
    # segments and must still number and link every row in order.
    rows = [(i, "hot" if i % 10 else f"p{i}", "e", f"2020-01-{1 + i % 28:02d}T00:00:00Z", float(i % 90))
            for i in range(1, 2001)]
    df = _df(spark, rows).withColumn("Risk_Score", F.col("AGE") / 100)
    hist = patients.risk_history(df).toPandas()
    hot = hist[hist.patient == "hot"].sort_values("seq")
    assert list(hot.seq) == list(range(1, len(hot) + 1))
    exp = hot.sort_values(["START_DT", "row_id"])
    assert list(exp.row_id) == list(hot.row_id)
    assert hot.prev_score.iloc[0] != hot.prev_score.iloc[0]  # first row has no previous score
    assert (hot.prev_score.iloc[1:].values == hot.Risk_Score.iloc[:-1].values).all()


def test_requests_as_of(spark):
    enc = _df(spark, [(1, "a", "e1", "2020-01-01T00:00:00Z"), (2, "a", "e2", "2020-03-01T00:00:00Z"),
                      (3, "a", "e3", "2020-03-01T00:00:00Z"), (4, "b", "e4", "bad")])
    enc = enc.withColumn("Risk_Score", F.lit(0.5))
    # Made-up requests: before any encounter, between, at a tie, unknown, blank, repeated.
    reqs = spark.createDataFrame([
        (10, datetime.datetime(2019, 1, 1), "a"), (11, datetime.datetime(2020, 2, 1), " a"),
        (12, datetime.datetime(2020, 3, 1), "a"), (13, datetime.datetime(2021, 1, 1), "b"),
        (14, datetime.datetime(2021, 1, 1), "  "), (12, datetime.datetime(2020, 3, 1), "a")],
        "request_id long, requested_at timestamp, patient_text string")
    got = {r.request_id: r.row_id for r in patients.predictions_as_of(reqs, enc).collect()}
    assert got == {10: None, 11: 1, 12: 3, 13: None, 14: None}

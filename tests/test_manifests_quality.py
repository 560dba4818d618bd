"""Feature manifests, redelivery removal and quarantine."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import quality
from riskloom.sources import manifests


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "manifest_id long, line_no int, line string")


def test_three_manifest_shapes(spark):
    m = _manifest(spark, [
        (1, 0, "features"), (1, 1, "AGE"), (1, 2, "LOS"),
        (2, 0, "0"), (2, 1, "AGE"), (2, 2, ""), (2, 3, "features"),
        (3, 0, "position,features,kind"), (3, 1, "1,AGE,num"), (3, 2, "2,GENDER,cat"),
        (3, 2, "2,GENDER,cat")])
    got = [(r.manifest_id, r.position, r.feature, r.present)
           for r in manifests.resolve_feature_lists(m, ["AGE", "GENDER"]).collect()]
    assert got == [(1, 1, "AGE", True), (1, 2, "LOS", False), (2, 1, "AGE", True),
                   (3, 1, "AGE", True), (3, 2, "GENDER", True)]


def test_select_features_names_every_missing_one(spark):
    df = spark.createDataFrame([(1, 2.0)], "row_id long, AGE double")
    with pytest.raises(manifests.MissingFeaturesError) as err:
        manifests.select_features(df, ["AGE", "Pulse_Oximetry", "LOS"])
    assert "Pulse_Oximetry" in str(err.value) and "LOS" in str(err.value)
    assert manifests.select_features(df, ["AGE"]).columns == ["row_id", "AGE"]


def test_align_features_adds_typed_nulls(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "row_id long, AGE double, extra string")
    out = manifests.align_features(df, ["AGE", "LOS"], {"LOS": "double"})
    assert out.columns == ["row_id", "AGE", "LOS"] and out.first().LOS is None


def test_dedupe_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, "e", float("nan"), None), (2, "e", float("nan"), None),
                                (3, "e", 1.0, None), (4, "e ", float("nan"), None)],
                               "row_id long, ENCOUNTER string, BMI double, GENDER string")
    got = sorted((r.row_id, r.copies) for r in quality.dedupe(df).collect())
    assert got == [(1, 2), (3, 1), (4, 1)]


def test_quarantine_reasons_in_order(spark):
    df = spark.createDataFrame([
        (1, " nan", "", "bad", 150.0), (2, "p", "e", "2020-01-01T00:00:00Z", 50.0),
        (3, "p", None, "2020-01-01 00:00:00", float("nan"))],
        "row_id long, PATIENT string, ENCOUNTER string, START string, AGE double")
    good, bad = quality.split_quarantine(df)
    got = {r.row_id: list(r.reasons) for r in bad.collect()}
    assert got == {1: ["missing_patient", "missing_encounter", "bad_start", "out_of_bounds"],
                   3: ["missing_encounter"]}
    assert [r.row_id for r in good.collect()] == [2]


def test_feature_list_precedence(spark):
    df = spark.createDataFrame([(1, "p", "e", "s", 1.0, 2.0, 1)],
                               "row_id long, PATIENT string, ENCOUNTER string, START string, "
                               "AGE double, LOS double, READMISSION_30 int")

    class Model:
        input_columns = ["LOS"]

    assert manifests.resolve_features(["AGE"], Model(), df) == ["AGE"]
    assert manifests.resolve_features(None, Model(), df) == ["LOS"]
    assert manifests.resolve_features(None, None, df) == ["AGE", "LOS"]
    with pytest.raises(ValueError):
        manifests.resolve_features()

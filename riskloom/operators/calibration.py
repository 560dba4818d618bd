"""Turn model scores into risks that match observed outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null

DECIMALS = 6  # of a score; so a million values at most take part in a fit


def rounded(score: str) -> Column:
    return F.round(nan_to_null(score), DECIMALS)


def fit_calibration(scored: DataFrame, score: str = "Risk_Score", outcome: str = "READMISSION_30") -> IsotonicRegressionModel | None:
    """The never falling function of the score that is closest to the outcomes.

    Rows are first reduced to the mean outcome of each rounded score, weighted by
    their number.  None if no row has both a score and an outcome."""
    means = (scored.select(rounded(score).alias("score"), nan_to_null(outcome).alias("outcome")).dropna()
             .groupBy("score").agg(F.avg("outcome").alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))).checkpoint()
    if means.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(means)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel | None, score: str = "Risk_Score", out: str = "Calibrated_Risk") -> DataFrame:
    """Add the calibrated risk: linear between fitted scores, and that of the
    nearest one beyond them.  Null for a null score, or without a model."""
    if model is None:
        return scored.withColumn(out, F.lit(None).cast("double"))
    known = F.coalesce(rounded(score), F.lit(0.0))
    found = model.copy().setFeaturesCol("_score").setPredictionCol("_risk").transform(scored.withColumn("_score", known))
    return found.withColumn(out, F.when(nan_to_null(score).isNotNull(), F.col("_risk"))).drop("_score", "_risk")

"""Evaluation and importance jobs for the terms model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import calibration, comparison, evaluation, importance
from riskloom.operators.scoring import risk_label, score
from riskloom.plans.common import DEFAULT_MODEL, encounters, scored_sql, terms_scorer
from riskloom.session import job_dir
from riskloom.sources.tables import STANDARD_FEATURES, read_table


def _scored(spark, root, model_id):
    return score(encounters(spark, root), terms_scorer(spark, root, model_id))


def roc_auc(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Exact ROC AUC of the model's scores against the outcome."""
    return evaluation.roc_auc(_scored(spark, root, model_id))


_AUC_BODY = """
x AS (
  SELECT {by} Risk_Score AS s, coalesce(READMISSION_30, 0) AS y FROM scored
  WHERE Risk_Score IS NOT NULL {where}
),
c AS (
  SELECT {by} s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS n
  FROM x GROUP BY {by} s
),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY {part} ORDER BY s
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM c
)
SELECT {by} CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (coalesce(b, 0) + n / 2.0)) / (sum(p)::DOUBLE * sum(n)) END AS auc,
       coalesce(sum(p), 0)::BIGINT AS positives, coalesce(sum(n), 0)::BIGINT AS negatives
FROM r {group}
"""

ROC_AUC_SQL = f"WITH {scored_sql()},\n" + _AUC_BODY.format(by="", where="", part="1",
                                                              group="")
ROC_AUC_BY_GROUP_SQL = f"WITH {scored_sql()},\n" + _AUC_BODY.format(
    by="GENDER,", where="AND GENDER IS NOT NULL", part="GENDER", group="GROUP BY GENDER")


def roc_auc_by_group(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Exact ROC AUC per recorded gender value."""
    s = _scored(spark, root, model_id).filter(F.col("GENDER").isNotNull())
    return evaluation.roc_auc(s, by=["GENDER"])


def approx_roc_auc(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """ROC AUC from scores rounded to five decimals (bounded state)."""
    return evaluation.approx_roc_auc(_scored(spark, root, model_id))


def calibration_by_decile(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predicted risk against observed readmission per score decile."""
    return evaluation.calibration_by_decile(_scored(spark, root, model_id))


CALIBRATION_BY_DECILE_SQL = f"""
WITH {scored_sql()},
x AS (
  SELECT Risk_Score AS s, READMISSION_30::DOUBLE AS y,
         row_number() OVER (ORDER BY Risk_Score, row_id) AS i, count(*) OVER () AS n
  FROM scored WHERE Risk_Score IS NOT NULL AND READMISSION_30 IS NOT NULL
)
SELECT (floor(10 * (i - 1) / n) + 1)::INT AS decile, count(*)::BIGINT AS rows,
       avg(s) AS mean_score, avg(y) AS observed_rate, min(s) AS min_score, max(s) AS max_score
FROM x GROUP BY 1 ORDER BY 1
"""


def recalibrate_risk_scores(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every encounter's score turned into a risk that matches the observed
    readmission rates, so that the fixed threshold means a 30% risk.

    The fitted function is saved to the shared folder for later scoring."""
    scored = _scored(spark, root, model_id).select("row_id", "Risk_Score", "READMISSION_30")
    model = calibration.fit_calibration(scored)
    if model is not None:
        model.write().overwrite().save(os.path.join(job_dir(spark, "calibrations"), f"model_{model_id}"))
    return calibration.calibrate(scored, model).select(
        "row_id", "Risk_Score", "Calibrated_Risk", risk_label("Calibrated_Risk").alias("Risk_Label"))


def compare_candidate_models(spark: SparkSession, root: str, reference: int = DEFAULT_MODEL) -> DataFrame:
    """All models of the terms table on the same encounters: accuracy, workload,
    and whether a gain over the ``reference`` model is more than chance."""
    ids = sorted(r[0] for r in read_table(spark, root, "risk_model_terms").select("model_id").distinct().collect())
    df = encounters(spark, root)
    scored = df.select("READMISSION_30", *[terms_scorer(spark, root, m).score_expr(df.columns).alias(f"score_{m}") for m in ids])
    return comparison.compare_models(scored, {m: f"score_{m}" for m in ids}, reference)


_MODELS = (1, 2, 3)  # of the terms table
COMPARE_CANDIDATE_MODELS_SQL = f"""
WITH {", ".join(f"m{m} AS (WITH {scored_sql(model_id=m)} SELECT row_id, READMISSION_30 AS y, round(Risk_Score, 6) AS s{m} FROM scored)" for m in _MODELS)},
known AS (SELECT row_id, y, s1, s2, s3 FROM m1 JOIN m2 USING (row_id, y) JOIN m3 USING (row_id, y) WHERE s1 + s2 + s3 IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT {m}::BIGINT AS model_id, row_id, y, s{m} AS s, s1 AS c FROM known" for m in _MODELS)}),
won AS (
  SELECT *, CASE WHEN y = 1 THEN (sum(1 - y) OVER up - sum(1 - y) OVER tied / 2.0) / sum(1 - y) OVER everyone
                 ELSE (sum(y) OVER down - sum(y) OVER tied / 2.0) / sum(y) OVER everyone END AS v
  FROM long
  WINDOW up AS (PARTITION BY model_id ORDER BY s), down AS (PARTITION BY model_id ORDER BY s DESC),
         tied AS (PARTITION BY model_id, s), everyone AS (PARTITION BY model_id)
),
gained AS (SELECT w.*, w.v - r.v AS d FROM won w JOIN won r ON r.row_id = w.row_id AND r.model_id = 1)
SELECT model_id, count(*) AS rows, avg(v) FILTER (WHERE y = 1) AS auc, avg((s - y) ** 2) AS brier,
       count(*) FILTER (WHERE s >= 0.3) AS high_risk, count(*) FILTER (WHERE (s >= 0.3) <> (c >= 0.3)) AS relabelled,
       avg(d) FILTER (WHERE y = 1) AS auc_gain,
       sqrt(var_samp(d) FILTER (WHERE y = 1) / count(*) FILTER (WHERE y = 1) + var_samp(d) FILTER (WHERE y = 0) / count(*) FILTER (WHERE y = 0)) AS gain_error
FROM gained GROUP BY model_id
"""


def permutation_importance(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Raw inputs ranked by AUC lost when shuffled (8 seeded repeats),
    location features excluded, top 20."""
    scorer = terms_scorer(spark, root, model_id)
    imp = importance.permutation_importance(encounters(spark, root), scorer, STANDARD_FEATURES)
    return importance.rank_report(imp, 20)


def feature_importance_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, scorer=None) -> DataFrame:
    """Features ranked by the model's own importances, or by permutation
    importance when it has none; location features excluded, top 20.

    ``scorer`` defaults to the terms model, which has none.  ``method`` says
    which way was used."""
    scorer = scorer or terms_scorer(spark, root, model_id)
    df = encounters(spark, root)
    own = importance.own_importance(scorer)
    if own is not None:
        return importance.rank_report(own.withColumn("Std", F.lit(None).cast("double")), 20).withColumn("method", F.lit("model"))
    imp = importance.permutation_importance(df, scorer, STANDARD_FEATURES)
    return importance.rank_report(imp, 20).withColumn("method", F.lit("permutation"))

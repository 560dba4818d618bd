"""Approximate insight jobs, the one-run publication of every cohort
insight, and local explanations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import approx, cohorts, distributions, explain, explanations
from riskloom.operators.scoring import is_high_risk, score
from riskloom.plans.common import DEFAULT_MODEL, encounters, terms_scorer
from riskloom.session import job_dir
from riskloom.sources.tables import STANDARD_FEATURES


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct real patients."""
    return approx.approx_distinct_patients(encounters(spark, root))


def approx_top_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent conditions by bounded-error frequency summaries, with
    exact counts and readmission rates for the ones returned."""
    return approx.approx_top_conditions(encounters(spark, root), 10)


def publish_cohort_insights(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                            out: str | None = None) -> DataFrame:
    """Score the extract once, write the scored table, then compute every
    cohort insight from it and write each as its own table.  Returns one
    row per published table with its path and row count."""
    out = out or job_dir(spark, "cohort_insights")
    scored_path = os.path.join(out, "scored_encounters")
    score(encounters(spark, root), terms_scorer(spark, root, model_id)) \
        .write.mode("overwrite").parquet(scored_path)
    s = spark.read.parquet(scored_path)
    tables = {
        "headline_figures": cohorts.cohort_kpis(s),
        "risk_distribution": cohorts.risk_distribution(s),
        "readmission_by_age_group": cohorts.readmission_by_age_group(s),
        "readmission_by_gender": cohorts.readmission_by(s, "GENDER"),
        "readmission_by_race": cohorts.readmission_by(s, "RACE"),
        "readmission_by_top_conditions": cohorts.readmission_by_top_conditions(s, 10),
        "los_box_stats": distributions.box_stats(s, "LOS"),
        "hemoglobin_density": distributions.kernel_density(s, "Hemoglobin"),
        "high_risk_worklist": s.filter(is_high_risk("Risk_Score"))
        .select("row_id", "PATIENT", "ENCOUNTER", "AGE", "GENDER", "DESCRIPTION",
                "REASONDESCRIPTION", "LOS", "Risk_Score")
        .orderBy(F.desc("Risk_Score"), F.asc("row_id")),
    }
    rows = []
    for name, df in tables.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows long")


def local_explanations(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per encounter and model input: how far the score moves when the input
    is replaced by background or dictionary values."""
    df = encounters(spark, root)
    scorer = terms_scorer(spark, root, model_id)
    imputed = explain.impute_features(df, STANDARD_FEATURES)
    background = explain.background_sample(imputed, 600, 42)
    _num, text = explain.split_numeric(df, STANDARD_FEATURES)
    index = {c: i for i, c in enumerate(STANDARD_FEATURES)}
    dictionary = explain.category_dictionary(df, text, index, 50)
    return explanations.local_explanations(df, scorer, background, dictionary)

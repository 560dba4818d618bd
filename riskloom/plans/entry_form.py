"""Manual-entry jobs: form options and defaults from the population, and
scoring and validation of hand-entered what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import scenarios
from riskloom.operators.scoring import score
from riskloom.plans.common import DEFAULT_MODEL, encounters, scored_sql, terms_scorer, trim_sql
from riskloom.sources.tables import read_table

_BOUNDS = [("AGE", 0, 100), ("BMI", 10, 60), ("Hemoglobin", 5, 22), ("Systolic_BP", 80, 220),
           ("Diastolic_BP", 40, 130), ("Heart_Rate", 40, 180), ("Respiratory_Rate", 8, 40),
           ("LOS", 0, 60)]


def numeric_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Defaults of the numeric entry fields: population median or the
    midpoint of the permitted bounds."""
    return scenarios.numeric_defaults(encounters(spark, root))


NUMERIC_DEFAULTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, coalesce((SELECT median({c}) FROM hospital_encounters
       WHERE {c} IS NOT NULL AND NOT isnan({c})), {(lo + hi) / 2.0}) AS default_value"""
    for c, lo, hi in _BOUNDS)


def approx_numeric_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians for the entry defaults on very large extracts."""
    return scenarios.approx_numeric_defaults(encounters(spark, root))


def category_options(spark: SparkSession, root: str) -> DataFrame:
    """Choice lists of the categorical entry fields."""
    return scenarios.category_options(encounters(spark, root))


CATEGORY_OPTIONS_SQL = "\nUNION ALL\n".join(
    f"""(SELECT '{c}' AS field, row_number() OVER (ORDER BY o)::INT AS position, o AS option
 FROM (SELECT DISTINCT {trim_sql(c)} AS o FROM hospital_encounters WHERE {c} IS NOT NULL)
 UNION ALL SELECT '{c}', 1, '' WHERE NOT EXISTS (SELECT 1 FROM hospital_encounters WHERE {c} IS NOT NULL))"""
    for c in scenarios.TEXT_FIELDS)


def score_manual_entries(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Score hand-entered scenarios; unset fields take population defaults."""
    defaults = scenarios.form_defaults(encounters(spark, root))
    filled = scenarios.fill_scenarios(read_table(spark, root, "risk_scenarios"), defaults)
    model_inputs = filled.select("scenario_id", *scenarios.NUMERIC_FIELDS, *scenarios.TEXT_FIELDS)
    return score(model_inputs, terms_scorer(spark, root, model_id)).select(
        "scenario_id", "Risk_Score", "Risk_Label")


def scenario_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-bounds numbers and never-seen text values of each scenario."""
    options = scenarios.category_options(encounters(spark, root))
    return scenarios.validate_scenarios(read_table(spark, root, "risk_scenarios"), options)


def _filled_scenarios_sql() -> str:
    from riskloom.sources.tables import STANDARD_FEATURES
    num = [c for c, _lo, _hi in _BOUNDS]
    text = list(scenarios.TEXT_FIELDS)
    cols = []
    for c in STANDARD_FEATURES:
        if c in num:
            cols.append(f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, "
                        f"(SELECT median({c}) FROM hospital_encounters WHERE NOT isnan({c}))) AS {c}")
        elif c in text:
            cols.append(f"coalesce({c}, (SELECT min({trim_sql(c)}) FROM hospital_encounters "
                        f"WHERE {c} IS NOT NULL)) AS {c}")
        elif c in ("ETHNICITY", "ZIP"):
            cols.append(f"NULL::VARCHAR AS {c}")
        elif c in ("behavioral_finding", "clinical_disorder", "other_finding", "social_finding"):
            cols.append(f"NULL::INTEGER AS {c}")
        else:
            cols.append(f"NULL::DOUBLE AS {c}")
    return "filled AS (\n  SELECT scenario_id AS row_id,\n    " + ",\n    ".join(cols) + \
        "\n  FROM risk_scenarios\n)"


SCORE_MANUAL_ENTRIES_SQL = f"""
WITH {_filled_scenarios_sql()},
{scored_sql("filled")}
SELECT row_id AS scenario_id, Risk_Score,
       CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
FROM scored
"""


def _scenario_checks_sql() -> str:
    viol = ", ".join(f"CASE WHEN NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi}) THEN '{c}' END"
                     for c, lo, hi in _BOUNDS)
    unknown = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND {trim_sql(c)} NOT IN "
        f"(SELECT option FROM opts WHERE field = '{c}') THEN '{c}' END"
        for c in scenarios.TEXT_FIELDS)
    return f"""
WITH opts AS ({CATEGORY_OPTIONS_SQL}),
chk AS (
  SELECT scenario_id, list_filter([{viol}], lambda x: x IS NOT NULL) AS v,
         list_filter([{unknown}], lambda x: x IS NOT NULL) AS u
  FROM risk_scenarios
)
SELECT scenario_id, len(v)::INT AS violations, v AS violated_fields, u AS unknown_fields FROM chk
"""


SCENARIO_VALIDATION_REPORT_SQL = _scenario_checks_sql()

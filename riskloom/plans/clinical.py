"""Clinical-range jobs over the active extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import clinical
from riskloom.plans.common import encounters


def flag_hemoglobin(spark: SparkSession, root: str) -> DataFrame:
    """Every encounter's hemoglobin against its gender's normal range."""
    return clinical.flag_hemoglobin(encounters(spark, root)).select(
        "row_id", "hb_normal_low", "hb_normal_high", "hb_flag")


_HB_GROUP = """CASE WHEN lower(GENDER) LIKE 'f%' THEN 'female'
                    WHEN lower(GENDER) LIKE 'm%' THEN 'male' ELSE 'other' END"""
_HB = "CASE WHEN isnan(Hemoglobin) THEN NULL ELSE Hemoglobin END"

FLAG_HEMOGLOBIN_SQL = f"""
WITH r AS (
  SELECT row_id, {_HB} AS hb,
         CASE {_HB_GROUP} WHEN 'female' THEN 12.1 WHEN 'male' THEN 13.8 ELSE 12.0 END::DOUBLE AS lo,
         CASE {_HB_GROUP} WHEN 'female' THEN 15.1 WHEN 'male' THEN 17.2 ELSE 17.5 END::DOUBLE AS hi
  FROM hospital_encounters
)
SELECT row_id, lo AS hb_normal_low, hi AS hb_normal_high,
       CASE WHEN hb IS NULL THEN NULL WHEN hb < lo THEN 'low' WHEN hb > hi THEN 'high'
            ELSE 'within' END AS hb_flag
FROM r
"""


def flag_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Below/within/above flags of each encounter's vital signs."""
    return clinical.flag_vitals(encounters(spark, root)).select(
        "row_id", "bmi_flag", "systolic_flag", "diastolic_flag", "heart_rate_flag",
        "respiratory_flag")


def _flag_sql(c: str, lo: float, hi: float) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} < {lo} THEN 'below' "
            f"WHEN {v} > {hi} THEN 'above' ELSE 'within' END")


FLAG_VITALS_SQL = f"""
SELECT row_id, {_flag_sql('BMI', 18.5, 24.9)} AS bmi_flag,
       {_flag_sql('Systolic_BP', 90, 120)} AS systolic_flag,
       {_flag_sql('Diastolic_BP', 60, 80)} AS diastolic_flag,
       {_flag_sql('Heart_Rate', 60, 100)} AS heart_rate_flag,
       {_flag_sql('Respiratory_Rate', 12, 20)} AS respiratory_flag
FROM hospital_encounters
"""


def validate_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per encounter: measurements outside the permitted clinical bounds."""
    return clinical.validate_bounds(encounters(spark, root)).select(
        "row_id", "violations", "violated_fields")


_BOUNDS = [("AGE", 0, 100), ("BMI", 10, 60), ("Hemoglobin", 5, 22), ("Systolic_BP", 80, 220),
           ("Diastolic_BP", 40, 130), ("Heart_Rate", 40, 180), ("Respiratory_Rate", 8, 40),
           ("LOS", 0, 60)]
_VIOL_ARRAY = "list_filter([" + ", ".join(
    f"CASE WHEN NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi}) THEN '{c}' END"
    for c, lo, hi in _BOUNDS) + "], lambda x: x IS NOT NULL)"

VALIDATE_BOUNDS_SQL = f"""
SELECT row_id, len(v)::INT AS violations, v AS violated_fields
FROM (SELECT row_id, {_VIOL_ARRAY} AS v FROM hospital_encounters)
"""


def bound_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Present, missing and out-of-bounds counts of the eight entry fields."""
    return clinical.bound_violation_summary(encounters(spark, root))


BOUND_VIOLATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))::BIGINT AS present,
       count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))::BIGINT AS missing,
       count(*) FILTER (WHERE NOT isnan({c}) AND {c} < {lo})::BIGINT AS below,
       count(*) FILTER (WHERE NOT isnan({c}) AND {c} > {hi})::BIGINT AS above
FROM hospital_encounters""" for c, lo, hi in _BOUNDS)


def vitals_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Encounters below, within, above or missing for each vital sign."""
    return clinical.vitals_flag_summary(encounters(spark, root))


_VITALS = [("BMI", 18.5, 24.9), ("Systolic_BP", 90, 120), ("Diastolic_BP", 60, 80),
           ("Heart_Rate", 60, 100), ("Respiratory_Rate", 12, 20)]

VITALS_FLAG_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, f.flag,
       (SELECT count(*) FROM hospital_encounters
        WHERE coalesce({_flag_sql(c, lo, hi)}, 'missing') = f.flag)::BIGINT AS encounters
FROM (VALUES ('below'), ('within'), ('above'), ('missing')) f(flag)""" for c, lo, hi in _VITALS)


def hemoglobin_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hemoglobin flags counted by the gender range applied."""
    return clinical.hemoglobin_flag_summary(encounters(spark, root))


HEMOGLOBIN_FLAG_SUMMARY_SQL = f"""
WITH flags AS (
  SELECT {_HB_GROUP} AS range_group, coalesce(hb_flag, 'missing') AS flag
  FROM ({FLAG_HEMOGLOBIN_SQL}) x JOIN hospital_encounters USING (row_id)
),
grid AS (
  SELECT g.range_group, f.flag
  FROM (VALUES ('female'), ('male'), ('other')) g(range_group),
       (VALUES ('low'), ('within'), ('high'), ('missing')) f(flag)
)
SELECT grid.range_group, grid.flag, count(flags.flag)::BIGINT AS encounters
FROM grid LEFT JOIN flags USING (range_group, flag)
GROUP BY grid.range_group, grid.flag
"""

"""Cohort-insight jobs: outcome rates by group and distribution numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cohorts, distributions
from riskloom.plans.common import encounters

_Y = "CASE WHEN isnan(READMISSION_30::DOUBLE) THEN NULL ELSE READMISSION_30 END"


def readmission_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per age band, all five bands in order."""
    return cohorts.readmission_by_age_group(encounters(spark, root))


READMISSION_BY_AGE_GROUP_SQL = f"""
WITH bands(Age_Group, band_order, lo, hi) AS (
  VALUES ('0-30', 1, 0.0, 30.0), ('31-45', 2, 30.0, 45.0), ('46-60', 3, 45.0, 60.0),
         ('61-75', 4, 60.0, 75.0), ('76-90', 5, 75.0, 90.0))
SELECT b.Age_Group, b.band_order, avg(CASE WHEN isnan(e.READMISSION_30::DOUBLE) THEN NULL
                                           ELSE e.READMISSION_30 END) AS readmission_rate
FROM bands b LEFT JOIN hospital_encounters e
  ON e.AGE > b.lo AND e.AGE <= b.hi AND NOT isnan(e.AGE)
GROUP BY b.Age_Group, b.band_order ORDER BY b.band_order
"""


def readmission_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per raw recorded gender value."""
    return cohorts.readmission_by(encounters(spark, root), "GENDER")


READMISSION_BY_GENDER_SQL = f"""
SELECT GENDER, avg({_Y}) AS readmission_rate FROM hospital_encounters
WHERE GENDER IS NOT NULL GROUP BY GENDER ORDER BY GENDER
"""


def readmission_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per raw recorded race value."""
    return cohorts.readmission_by(encounters(spark, root), "RACE")


READMISSION_BY_RACE_SQL = f"""
SELECT RACE, avg({_Y}) AS readmission_rate FROM hospital_encounters
WHERE RACE IS NOT NULL GROUP BY RACE ORDER BY RACE
"""


def readmission_by_top_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of the ten most frequent conditions."""
    return cohorts.readmission_by_top_conditions(encounters(spark, root), 10)


READMISSION_BY_TOP_CONDITIONS_SQL = f"""
SELECT DESCRIPTION, count(*)::BIGINT AS encounters, avg({_Y}) AS readmission_rate
FROM hospital_encounters WHERE DESCRIPTION IS NOT NULL
GROUP BY DESCRIPTION ORDER BY encounters DESC, DESCRIPTION LIMIT 10
"""


def los_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length-of-stay box-plot numbers per readmission outcome."""
    return distributions.box_stats(encounters(spark, root), "LOS", "READMISSION_30")


LOS_BOX_STATS_SQL = """
WITH v AS (
  SELECT READMISSION_30, LOS AS v FROM hospital_encounters
  WHERE READMISSION_30 IN (0, 1) AND LOS IS NOT NULL AND NOT isnan(LOS)
),
s AS (
  SELECT READMISSION_30, count(*)::BIGINT AS n,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY READMISSION_30
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM s)
SELECT f.READMISSION_30::INT AS READMISSION_30, f.n, f.q1, f.median, f.q3,
       least(min(v.v) FILTER (WHERE v.v >= f.lo_f), f.q1) AS whisker_low,
       greatest(max(v.v) FILTER (WHERE v.v <= f.hi_f), f.q3) AS whisker_high,
       count(*) FILTER (WHERE v.v < f.lo_f OR v.v > f.hi_f)::BIGINT AS outliers
FROM f JOIN v USING (READMISSION_30)
GROUP BY f.READMISSION_30, f.n, f.q1, f.median, f.q3, f.lo_f, f.hi_f
ORDER BY 1
"""


def approx_los_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length-of-stay quartiles per outcome (bounded memory)."""
    return distributions.approx_box_stats(encounters(spark, root), "LOS", "READMISSION_30")


def hemoglobin_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of hemoglobin per outcome on 100 points."""
    return distributions.kernel_density(encounters(spark, root), "Hemoglobin", "READMISSION_30")


HEMOGLOBIN_DENSITY_SQL = """
WITH v AS (
  SELECT READMISSION_30::INT AS g, Hemoglobin AS v FROM hospital_encounters
  WHERE READMISSION_30 IN (0, 1) AND Hemoglobin IS NOT NULL AND NOT isnan(Hemoglobin)
),
s AS (
  SELECT g, count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx,
         stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h
  FROM v GROUP BY g
),
grid AS (
  SELECT g, n, h, p.point,
         CASE WHEN p.point = 99 THEN mx + 2 * h
              ELSE p.point * ((mx + 2 * h) - (mn - 2 * h)) / 99.0 + (mn - 2 * h) END AS x
  FROM s, (SELECT range::INT AS point FROM range(100)) p
  WHERE n >= 2 AND s > 0
)
SELECT grid.g AS READMISSION_30, grid.point, grid.x,
       sum(exp(-0.5 * ((grid.x - v.v) / grid.h) * ((grid.x - v.v) / grid.h)))
         / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.g = grid.g
GROUP BY grid.g, grid.point, grid.x, grid.n, grid.h
UNION ALL
SELECT g, 0, mn, NULL FROM s WHERE NOT (n >= 2 AND s > 0)
ORDER BY 1, 2
"""


def readmission_by_smoking_status(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per raw recorded smoking status."""
    return cohorts.readmission_by(encounters(spark, root), "Smoking_Status")


READMISSION_BY_SMOKING_STATUS_SQL = f"""
SELECT Smoking_Status, avg({_Y}) AS readmission_rate FROM hospital_encounters
WHERE Smoking_Status IS NOT NULL GROUP BY Smoking_Status ORDER BY Smoking_Status
"""

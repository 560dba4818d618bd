"""Patient-level jobs: directory, latest-encounter predictions, history
and request lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import explanations, patients
from riskloom.operators.quality import dedupe
from riskloom.operators.scoring import is_high_risk, score
from riskloom.plans.common import (DEFAULT_MODEL, encounters, scored_sql, start_dt_sql,
                                   terms_scorer, trim_sql)
from riskloom.sources.tables import ENCOUNTER_COLUMNS, read_table

_DUCK_PREFIX = "SET TimeZone='UTC';\n"


def distinct_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct real patients, ignoring placeholder and missing ids."""
    return patients.distinct_patient_count(encounters(spark, root))


DISTINCT_PATIENT_COUNT_SQL = f"""
SELECT count(DISTINCT p)::BIGINT AS patients
FROM (SELECT {trim_sql('PATIENT')} AS p FROM hospital_encounters)
WHERE p IS NOT NULL AND p NOT IN ('', 'nan', 'None')
"""


def patient_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cleaned patient id in first-seen order."""
    return patients.patient_directory(encounters(spark, root))


PATIENT_DIRECTORY_SQL = f"""
SELECT {trim_sql('PATIENT')} AS patient, min(row_id) AS first_row_id,
       count(*)::BIGINT AS encounters
FROM hospital_encounters WHERE PATIENT IS NOT NULL
GROUP BY 1 ORDER BY first_row_id
"""

_CARD_INPUTS = ["AGE", "GENDER", "RACE", "DESCRIPTION", "REASONDESCRIPTION", "BMI", "LOS",
                "Smoking_Status"]


def latest_scored(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each patient's latest encounter, rescored from its own values."""
    scorer = terms_scorer(spark, root, model_id)
    cols = list(dict.fromkeys(_CARD_INPUTS + ["ENCOUNTER"] + scorer.input_columns))
    latest = patients.latest_encounters(encounters(spark, root), cols)
    return score(latest, scorer)


def predict_latest_per_patient(spark: SparkSession, root: str,
                               model_id: int = DEFAULT_MODEL) -> DataFrame:
    """For every patient: the latest encounter, its summary card and a fresh
    prediction (stored scores are never reused)."""
    card = patients.summary_card(latest_scored(spark, root, model_id))
    return card.select("patient", "row_id", "START_DT", "AGE", "gender", "race", "condition",
                       "reason", "bmi_text", "los_days", "smoking", "Risk_Score", "Risk_Label")


_LATEST_CTE = f"""{scored_sql()},
keyed AS (
  SELECT {trim_sql('PATIENT')} AS patient, {start_dt_sql()} AS START_DT, *
  FROM scored WHERE PATIENT IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient
           ORDER BY (START_DT IS NOT NULL) DESC, START_DT DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY patient) AS n_rows
  FROM keyed
)"""

PREDICT_LATEST_PER_PATIENT_SQL = _DUCK_PREFIX + f"""
WITH {_LATEST_CTE}
SELECT patient, row_id, START_DT, AGE,
       coalesce(GENDER, '—') AS gender, coalesce(RACE, '—') AS race,
       coalesce(DESCRIPTION, '—') AS condition, coalesce(REASONDESCRIPTION, '—') AS reason,
       CASE WHEN BMI IS NULL OR isnan(BMI) THEN '—' ELSE printf('%.1f', BMI) END AS bmi_text,
       CASE WHEN LOS IS NULL OR isnan(LOS) THEN NULL ELSE trunc(LOS)::BIGINT END AS los_days,
       coalesce(Smoking_Status, '—') AS smoking, Risk_Score,
       CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
FROM ranked WHERE rn = 1
"""


def high_risk_patients_latest(spark: SparkSession, root: str,
                              model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Patients whose latest encounter scores high, highest first."""
    latest = latest_scored(spark, root, model_id)
    return (latest.filter(is_high_risk("Risk_Score"))
            .select("patient", "row_id", "ENCOUNTER", "Risk_Score", "encounters")
            .orderBy(F.desc("Risk_Score"), F.asc("patient")))


HIGH_RISK_PATIENTS_LATEST_SQL = _DUCK_PREFIX + f"""
WITH {_LATEST_CTE}
SELECT patient, row_id, ENCOUNTER, Risk_Score, n_rows::BIGINT AS encounters
FROM ranked WHERE rn = 1 AND Risk_Score >= 0.30
ORDER BY Risk_Score DESC, patient
"""


def patient_risk_history(spark: SparkSession, root: str,
                         model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each patient's encounters in time order with scores and the change
    from the previous encounter."""
    scored = score(encounters(spark, root), terms_scorer(spark, root, model_id))
    return patients.risk_history(scored)


PATIENT_RISK_HISTORY_SQL = _DUCK_PREFIX + f"""
WITH {scored_sql()},
keyed AS (
  SELECT {trim_sql('PATIENT')} AS patient, row_id, {start_dt_sql()} AS START_DT, Risk_Score
  FROM scored WHERE PATIENT IS NOT NULL
),
w AS (
  SELECT *, row_number() OVER o AS seq, lag(Risk_Score) OVER o AS prev_score
  FROM keyed WINDOW o AS (PARTITION BY patient ORDER BY START_DT ASC NULLS LAST, row_id)
)
SELECT patient, row_id, seq::BIGINT AS seq, START_DT, Risk_Score, prev_score,
       Risk_Score - prev_score AS delta
FROM w
"""


def explain_newly_high_risk_patients(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Patients who became high risk at their latest encounter, with what each
    model input added to the rise; redelivered rows count once."""
    return explanations.rises_to_high_risk(dedupe(encounters(spark, root)), terms_scorer(spark, root, model_id))


EXPLAIN_NEWLY_HIGH_RISK_PATIENTS_SQL = _DUCK_PREFIX + f"""
WITH {scored_sql(model_id=2)},
visits AS (
  SELECT min(row_id) AS row_id, any_value(Risk_Score) AS score, {trim_sql('PATIENT')} AS person, {start_dt_sql()} AS began
  FROM scored GROUP BY {", ".join(ENCOUNTER_COLUMNS)}
),
w AS (
  SELECT person, row_id, score, lead(row_id) OVER o AS previous_row_id, lead(score) OVER o AS previous_score,
         row_number() OVER o AS place
  FROM visits WHERE person NOT IN ('', 'nan', 'None') AND began IS NOT NULL
  WINDOW o AS (PARTITION BY person ORDER BY began DESC, row_id DESC)
),
parts AS (SELECT row_id, term, sum(c) AS part FROM contrib GROUP BY ALL)
SELECT w.person AS patient, a.term, w.previous_row_id, w.row_id AS latest_row_id, b.part AS before, a.part AS after,
       a.part - b.part AS change
FROM w JOIN parts a ON a.row_id = w.row_id JOIN parts b ON b.row_id = w.previous_row_id AND b.term = a.term
WHERE w.place = 1 AND w.score >= 0.30 AND w.previous_score < 0.30
"""


def patient_request_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct clinician request resolved to the patient's encounter
    count and latest encounter."""
    return patients.request_lookup(read_table(spark, root, "patient_requests"),
                                   encounters(spark, root))


PATIENT_REQUEST_LOOKUP_SQL = _DUCK_PREFIX + f"""
WITH reqs AS (
  SELECT DISTINCT request_id, {trim_sql('patient_text')} AS patient FROM patient_requests
),
enc AS (
  SELECT {trim_sql('PATIENT')} AS patient, row_id, {start_dt_sql()} AS START_DT
  FROM hospital_encounters WHERE PATIENT IS NOT NULL
),
agg AS (
  SELECT patient, count(*) AS n,
         arg_max(row_id, ((START_DT IS NOT NULL)::INT, coalesce(START_DT, TIMESTAMP '1900-01-01'),
                          row_id)) AS latest_row_id
  FROM enc GROUP BY patient
)
SELECT r.request_id, r.patient, coalesce(a.n, 0)::BIGINT AS encounters, a.latest_row_id
FROM reqs r LEFT JOIN agg a ON a.patient = r.patient AND r.patient <> ''
"""


def start_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """How START parses: rows per UTC year, and missing/unreadable counts."""
    return patients.start_parse_quality(encounters(spark, root))


START_PARSE_QUALITY_SQL = _DUCK_PREFIX + f"""
WITH b AS (
  SELECT {start_dt_sql()} AS dt, START,
         CASE WHEN PATIENT IS NOT NULL THEN {trim_sql('PATIENT')} END AS patient
  FROM hospital_encounters
),
y AS (
  SELECT year(dt)::INT AS year, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE START IS NULL)::BIGINT AS missing_text,
         count(*) FILTER (WHERE START IS NOT NULL AND dt IS NULL)::BIGINT AS unparsed
  FROM b GROUP BY 1
),
p AS (
  SELECT count(*)::BIGINT AS n FROM (
    SELECT patient FROM b WHERE patient IS NOT NULL GROUP BY patient
    HAVING count(dt) = 0)
)
SELECT y.year, y.rows, y.missing_text, y.unparsed,
       CASE WHEN y.year IS NULL THEN (SELECT n FROM p) ELSE 0 END::BIGINT
         AS patients_without_valid_start
FROM y ORDER BY y.year NULLS LAST
"""

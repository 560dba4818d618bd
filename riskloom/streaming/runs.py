"""Runs of the streaming jobs over a data folder: a table's files are the stream
source, the job runs until the available data is processed, and its result
table is returned.  Files that land later beside ``<table>.parquet``, named
``<table>*.parquet``, are read by the next run.  With a ``run_id``, a run goes on
where the last one of that name stopped; without one it starts afresh.  Outputs
and checkpoints live under the session's shared folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scoring import score
from riskloom.operators.upsert import deliveries_from_extract
from riskloom.plans.common import DEFAULT_MODEL, encounters, terms_scorer
from riskloom.plans.common import scored_sql as _scored_sql, start_dt_sql as _dt, trim_sql as _trim
from riskloom.session import job_dir
from riskloom.sources import drops as dr
from riskloom.sources.tables import table_path
from riskloom.streaming import jobs
from riskloom.streaming.tables import stream_source


def _source(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    schema = schema or spark.read.parquet(table_path(root, name)).schema
    return stream_source(spark, root, f"{name}*.parquet", schema)


def _dirs(spark: SparkSession, name: str, root: str, run_id: str | None) -> tuple[str, str]:
    """Folders of a run's output and checkpoint: those of an earlier run over
    the data folder with the same ``run_id``, or fresh ones without it."""
    base = job_dir(spark, name, run_id and hashlib.md5(f"{root.rstrip('/')} {run_id}".encode()).hexdigest())
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _run(query) -> None:
    query.awaitTermination()


def stream_score_encounters(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                            run_id: str | None = None) -> DataFrame:
    """Score encounters as they are delivered, appending to the scored table."""
    out, ck = _dirs(spark, "stream_score", root, run_id)
    _run(jobs.start_scoring(_source(spark, root, "hospital_encounters"),
                            terms_scorer(spark, root, model_id), out, ck))
    return jobs.read_scoring(spark, out)


def stream_cohort_kpis(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                       run_id: str | None = None) -> DataFrame:
    """Headline figures kept current while encounters stream in."""
    out, ck = _dirs(spark, "stream_kpis", root, run_id)
    _run(jobs.start_cohort_kpis(_source(spark, root, "hospital_encounters"),
                                terms_scorer(spark, root, model_id), out, ck))
    return jobs.read_cohort_kpis(spark, out)


def stream_high_risk_alerts(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                            run_id: str | None = None) -> DataFrame:
    """One alert per high-risk encounter, redeliveries ignored."""
    out, ck = _dirs(spark, "stream_alerts", root, run_id)
    _run(jobs.start_high_risk_alerts(_source(spark, root, "hospital_encounters"),
                                     terms_scorer(spark, root, model_id), out, ck))
    return jobs.read_high_risk_alerts(spark, out)


def stream_latest_encounter_state(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                                  run_id: str | None = None) -> DataFrame:
    """Each patient's latest encounter and current prediction, upserted as
    encounters stream in."""
    out, ck = _dirs(spark, "stream_latest", root, run_id)
    _run(jobs.start_latest_state(_source(spark, root, "hospital_encounters"),
                                 terms_scorer(spark, root, model_id), out, ck))
    return jobs.read_latest_state(spark, out)


def stream_daily_encounter_counts(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                                  run_id: str | None = None) -> DataFrame:
    """Daily encounter and high-risk counts by start date, late rows included."""
    out, ck = _dirs(spark, "stream_daily", root, run_id)
    _run(jobs.start_daily_counts(_source(spark, root, "hospital_encounters"),
                                 terms_scorer(spark, root, model_id), out, ck))
    return jobs.read_daily_counts(spark, out)


def stream_patient_request_predictions(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                                       run_id: str | None = None) -> DataFrame:
    """Answer each clinician request with the prediction for the patient's
    latest encounter known at the request time."""
    out, ck = _dirs(spark, "stream_requests", root, run_id)
    scored = score(encounters(spark, root), terms_scorer(spark, root, model_id))
    _run(jobs.start_request_predictions(_source(spark, root, "patient_requests"), scored, out, ck))
    return jobs.read_request_predictions(spark, out)


def stream_ingest_encounter_drops(spark: SparkSession, root: str,
                                  run_id: str | None = None) -> DataFrame:
    """Ingest landing files as they arrive into typed records."""
    out, ck = _dirs(spark, "stream_ingest", root, run_id)
    _run(jobs.start_ingest_drops(_source(spark, root, "csv_drops", dr.DROPS_SCHEMA), out, ck))
    records, _quarantine = jobs.read_ingested(spark, out)
    return records


def stream_upsert_scored_encounters(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                                    run_id: str | None = None) -> DataFrame:
    """Merge landed records into the scored encounter table keyed by
    encounter, continuously."""
    out, ck = _dirs(spark, "stream_upsert", root, run_id)
    scorer = terms_scorer(spark, root, model_id)
    base = deliveries_from_extract(encounters(spark, root), scorer)
    _run(jobs.start_upsert(_source(spark, root, "csv_drops", dr.DROPS_SCHEMA), base, scorer,
                           out, ck))
    return jobs.read_upserted(spark, out)


# DuckDB reference texts: the final tables of the streaming runs equal these
# batch queries over the same tables.

STREAM_SCORE_ENCOUNTERS_SQL = f"""
WITH {_scored_sql()}
SELECT row_id, ENCOUNTER, Risk_Score,
       CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
FROM scored
"""

STREAM_COHORT_KPIS_SQL = f"""
WITH {_scored_sql()}
SELECT count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE Risk_Score >= 0.30)::BIGINT AS high_risk_encounters,
       100.0 * avg(READMISSION_30) AS readmission_rate_pct,
       avg(CASE WHEN isnan(LOS) THEN NULL ELSE LOS END) AS mean_los
FROM scored
"""

STREAM_LATEST_ENCOUNTER_STATE_SQL = f"""
SET TimeZone='UTC';
WITH {_scored_sql()},
k AS (SELECT {_trim('PATIENT')} AS patient, row_id, {_dt()} AS START_DT, Risk_Score
      FROM scored WHERE PATIENT IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY patient ORDER BY (START_DT IS NOT NULL) DESC,
                                   START_DT DESC, row_id DESC) AS rn FROM k)
SELECT patient, row_id, START_DT, Risk_Score,
       CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
FROM r WHERE rn = 1
"""

STREAM_DAILY_ENCOUNTER_COUNTS_SQL = f"""
SET TimeZone='UTC';
WITH {_scored_sql()},
d AS (SELECT CAST({_dt()} AS DATE) AS day, Risk_Score FROM scored)
SELECT day, count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE Risk_Score >= 0.30)::BIGINT AS high_risk
FROM d WHERE day IS NOT NULL GROUP BY day ORDER BY day
"""

STREAM_HIGH_RISK_ALERTS_SQL = f"""
WITH {_scored_sql()},
k AS (SELECT {_trim('ENCOUNTER')} AS ENCOUNTER, row_id,
             CASE WHEN PATIENT IS NOT NULL THEN {_trim('PATIENT')} END AS patient, Risk_Score
      FROM scored WHERE ENCOUNTER IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY ENCOUNTER ORDER BY row_id) AS rn
      FROM k WHERE ENCOUNTER <> '')
SELECT ENCOUNTER, row_id, patient, Risk_Score FROM f WHERE rn = 1 AND Risk_Score >= 0.30
"""

STREAM_PATIENT_REQUEST_PREDICTIONS_SQL = f"""
SET TimeZone='UTC';
WITH {_scored_sql()},
reqs AS (SELECT DISTINCT request_id, {_trim('patient_text')} AS patient,
                requested_at::TIMESTAMP AS requested_at FROM patient_requests),
enc AS (SELECT {_trim('PATIENT')} AS patient, row_id, {_dt()} AS START_DT, Risk_Score
        FROM scored WHERE PATIENT IS NOT NULL),
c AS (SELECT r.request_id, e.row_id, e.Risk_Score,
             row_number() OVER (PARTITION BY r.request_id ORDER BY e.START_DT DESC, e.row_id DESC) AS rn
      FROM reqs r JOIN enc e ON e.patient = r.patient AND r.patient <> ''
      WHERE e.START_DT IS NOT NULL AND e.START_DT <= r.requested_at)
SELECT r.request_id, r.patient, c.row_id, c.Risk_Score,
       CASE WHEN c.row_id IS NULL THEN NULL WHEN c.Risk_Score >= 0.30 THEN 'High Risk'
            ELSE 'Low Risk' END AS Risk_Label
FROM reqs r LEFT JOIN c ON c.request_id = r.request_id AND c.rn = 1
"""

"""Data-quality and manifest jobs over the active extract."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift, outcomes, quality
from riskloom.plans.common import encounters, start_dt_sql, trim_sql
from riskloom.plans.drops import current_records, read_drops
from riskloom.session import job_dir
from riskloom.sources import manifests
from riskloom.sources.drops import site_of
from riskloom.sources.tables import STANDARD_FEATURES, read_table


def dedupe_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Remove redelivered records (exact copies apart from row_id), keeping
    the first delivery.  The deduplicated table, with all columns and the
    copy count, is written to the shared folder."""
    path = job_dir(spark, "deduplicated_encounters")
    quality.dedupe(encounters(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("row_id", "ENCOUNTER", "copies")


def quarantine_bad_encounter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split the extract into clean rows and a quarantine with reasons;
    both are written to the shared folder and the quarantine is reported."""
    out = job_dir(spark, "quarantine")
    good, bad = quality.split_quarantine(encounters(spark, root))
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantined"))
    good.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "quarantined")).select("row_id", "reasons")


_BOUNDS = [("AGE", 0, 100), ("BMI", 10, 60), ("Hemoglobin", 5, 22), ("Systolic_BP", 80, 220),
           ("Diastolic_BP", 40, 130), ("Heart_Rate", 40, 180), ("Respiratory_Rate", 8, 40),
           ("LOS", 0, 60)]
_OOB = " OR ".join(f"(NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi}))" for c, lo, hi in _BOUNDS)

QUARANTINE_BAD_ENCOUNTER_ROWS_SQL = f"""
SET TimeZone='UTC';
SELECT row_id, r AS reasons FROM (
  SELECT row_id, list_filter([
      CASE WHEN PATIENT IS NULL OR {trim_sql('PATIENT')} IN ('', 'nan', 'None')
           THEN 'missing_patient' END,
      CASE WHEN ENCOUNTER IS NULL OR {trim_sql('ENCOUNTER')} = '' THEN 'missing_encounter' END,
      CASE WHEN ({start_dt_sql()}) IS NULL THEN 'bad_start' END,
      CASE WHEN coalesce({_OOB}, false) THEN 'out_of_bounds' END], lambda x: x IS NOT NULL) AS r
  FROM hospital_encounters)
WHERE len(r) > 0
"""

_ALL = ", ".join(["PATIENT", "ENCOUNTER", "START"] + STANDARD_FEATURES + ["READMISSION_30"])

DEDUPE_ENCOUNTERS_SQL = f"""
SELECT min(row_id) AS row_id, ENCOUNTER, count(*)::BIGINT AS copies
FROM hospital_encounters
GROUP BY {_ALL}
"""


def audit_recorded_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """The recorded 30-day readmissions, on which rates and models rest,
    against each patient's later encounters; redelivered rows count once."""
    return outcomes.returns_after_stay(quality.dedupe(encounters(spark, root)))


AUDIT_RECORDED_READMISSIONS_SQL = f"""
SET TimeZone='UTC';
WITH visits AS (
  SELECT min(row_id) AS row_id, {trim_sql('PATIENT')} AS person, {start_dt_sql()} AS began, LOS, READMISSION_30
  FROM hospital_encounters GROUP BY {_ALL}
),
known AS (SELECT * FROM visits WHERE person NOT IN ('', 'nan', 'None') AND began IS NOT NULL),
stays AS (
  SELECT *, began + to_seconds(round(LOS * 86400)::BIGINT) AS until FROM known WHERE isfinite(LOS) AND LOS >= 0
),
found AS (
  SELECT s.row_id, s.person AS patient, s.READMISSION_30 AS recorded, arg_min(n.row_id, (n.began, n.row_id)) AS next_row_id,
         epoch_us(min(n.began)) - epoch_us(any_value(s.until)) AS wait
  FROM stays s LEFT JOIN known n ON n.person = s.person AND n.began > s.until AND n.began <= s.until + INTERVAL 30 DAY
  GROUP BY ALL
)
SELECT row_id, patient, (next_row_id IS NOT NULL)::INT AS returned, next_row_id, wait / 86400e6 AS days_to_return,
       recorded, (next_row_id IS NOT NULL)::INT = recorded AS agrees
FROM found
"""


def merge_encounters_into_stays(spark: SparkSession, root: str) -> DataFrame:
    """Continuous hospital stays: overlapping encounters of a patient as one,
    so that transfers count neither as readmissions nor as double bed days."""
    return outcomes.merged_stays(quality.dedupe(encounters(spark, root)))


MERGE_ENCOUNTERS_INTO_STAYS_SQL = f"""
SET TimeZone='UTC';
WITH visits AS (
  SELECT {trim_sql('PATIENT')} AS patient, {start_dt_sql()} AS began, LOS
  FROM hospital_encounters GROUP BY {_ALL}
),
spans AS (
  SELECT patient, began, began + to_seconds(round(LOS * 86400)::BIGINT) AS until FROM visits
  WHERE patient NOT IN ('', 'nan', 'None') AND began IS NOT NULL AND isfinite(LOS) AND LOS >= 0
),
reached AS (
  SELECT *, max(until) OVER (PARTITION BY patient ORDER BY began, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM spans
),
numbered AS (
  SELECT *, sum((before IS NULL OR began > before)::INT)
            OVER (PARTITION BY patient ORDER BY began, until ROWS UNBOUNDED PRECEDING) AS stay
  FROM reached
),
stays AS (
  SELECT patient, min(began) AS stay_start, max(until) AS stay_end, count(*) AS encounters FROM numbered GROUP BY patient, stay
),
followed AS (
  SELECT *, (epoch_us(lead(stay_start) OVER (PARTITION BY patient ORDER BY stay_start)) - epoch_us(stay_end)) / 86400e6 AS days_to_next
  FROM stays
)
SELECT patient, stay_start, stay_end, encounters, (epoch_us(stay_end) - epoch_us(stay_start)) / 86400e6 AS days,
       days_to_next, coalesce(days_to_next <= 30, false)::INT AS readmitted
FROM followed
"""


def recover_start_times(spark: SparkSession, root: str) -> DataFrame:
    """Start times of all deliveries, slash dates included, read by the date
    order that each sender uses.

    Senders are the extract and the sites of the landing folders.  Those with
    ambiguous dates whose order stays unclear are written to a fresh folder."""
    extract = encounters(spark, root).select(
        F.struct(F.lit("extract").alias("source"), F.lit("").alias("site")).alias("sender"),
        F.col("row_id").alias("source_id"), F.lit(0).alias("record_no"), "START")
    sites = read_drops(spark, root).select("drop_id", site_of("folder").alias("site"))
    landed = current_records(spark, root)[0].join(sites, "drop_id").select(
        F.struct(F.lit("drop").alias("source"), "site").alias("sender"), F.col("drop_id").alias("source_id"), "record_no", "START")
    deliveries = extract.unionByName(landed)
    folder = job_dir(spark, "date_orders")
    quality.sender_date_orders(deliveries).write.parquet(os.path.join(folder, "senders"))
    orders = spark.read.parquet(os.path.join(folder, "senders"))
    orders.filter("date_order is null and unclear > 0").write.parquet(os.path.join(folder, "unclear"))
    return quality.recover_starts(deliveries, orders).select("sender.source", "source_id", "record_no", "START_DT", "date_order")


def input_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the newly landed records differ from the active extract in each
    model input, to read before the model is trusted on them."""
    found = drift.input_drift(encounters(spark, root), current_records(spark, root)[0], STANDARD_FEATURES)
    return found.withColumnsRenamed({"one_missing": "extract_missing", "other_missing": "landed_missing"})


def resolve_feature_list(spark: SparkSession, root: str) -> DataFrame:
    """Every feature manifest read into its ordered list of input names,
    with whether the extract has each one."""
    return manifests.resolve_feature_lists(read_table(spark, root, "feature_manifests"),
                                           encounters(spark, root).columns)


def select_features(spark: SparkSession, root: str, manifest_id: int = 5) -> DataFrame:
    """The extract's model inputs named by a manifest, in manifest order;
    fails naming every feature the extract lacks."""
    names = manifests.feature_list(read_table(spark, root, "feature_manifests"), manifest_id)
    return manifests.select_features(encounters(spark, root), names)


RESOLVE_FEATURE_LIST_SQL = """
WITH l AS (SELECT DISTINCT manifest_id, line_no, line FROM feature_manifests),
f AS (SELECT manifest_id, min(line_no) AS first_no FROM l GROUP BY manifest_id),
h AS (
  SELECT l.manifest_id, f.first_no,
         coalesce(list_position(string_split(l.line, ','), 'features'), 0) AS hdr
  FROM l JOIN f ON l.manifest_id = f.manifest_id AND l.line_no = f.first_no
),
n AS (
  SELECT l.manifest_id, l.line_no, h.hdr > 0 AS has_header,
         CASE WHEN h.hdr > 0 THEN
                CASE WHEN l.line_no > h.first_no THEN string_split(l.line, ',')[h.hdr] END
              ELSE string_split(l.line, ',')[1] END AS feature
  FROM l JOIN h USING (manifest_id)
),
k AS (
  SELECT * FROM n
  WHERE feature IS NOT NULL AND feature <> '' AND (has_header OR feature NOT IN ('0', 'features'))
)
SELECT manifest_id, (row_number() OVER (PARTITION BY manifest_id ORDER BY line_no))::INT AS position,
       feature,
       feature IN (SELECT column_name FROM (DESCRIBE hospital_encounters)) AS present
FROM k ORDER BY manifest_id, position
"""

# Manifest 5 lists AGE, LOS, clinical_disorder and GENDER.
SELECT_FEATURES_SQL = """
SELECT row_id, AGE, LOS, clinical_disorder, GENDER FROM hospital_encounters
"""

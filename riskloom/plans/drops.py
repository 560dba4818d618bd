"""Jobs over landed CSV drops: active-file choice, ingest with quarantine,
audit, metrics-source choice, outcome cleaning, scoring and upsert."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions.numeric import clean_outcome, nan_to_null
from riskloom.functions.text import real_id, strip_ws
from riskloom.functions.timeparse import parse_start
from riskloom.operators import cohorts, sketches
from riskloom.operators.scenarios import NUMERIC_FIELDS
from riskloom.operators.scoring import is_high_risk, risk_label
from riskloom.operators.upsert import (
    deliveries_from_drops, deliveries_from_extract, latest_per_encounter, publish_changes, read_published)
from riskloom.plans.common import DEFAULT_MODEL, encounters, terms_scorer
from riskloom.session import job_dir
from riskloom.sources import drops as dr
from riskloom.sources.tables import table_path

RECORD_COLUMNS = ["drop_id", "record_no"] + [f.name for f in dr.RECORD_SCHEMA.fields]


def read_drops(spark: SparkSession, root: str) -> DataFrame:
    """The landed-files table, read with its declared schema."""
    return spark.read.schema(dr.DROPS_SCHEMA).parquet(table_path(root, "csv_drops"))


def choose_active_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder, the file the dashboard would load."""
    return dr.choose_active(read_drops(spark, root))


CHOOSE_ACTIVE_EXTRACT_SQL = """
WITH c AS (
  SELECT folder, drop_id, file_name,
         CASE file_name WHEN 'readmission_test_data.csv' THEN 1 WHEN 'test_dataset.csv' THEN 2
                        WHEN 'dataset.csv' THEN 3 END AS rank
  FROM csv_drops
)
SELECT folder, arg_min(drop_id, rank) AS drop_id, arg_min(file_name, rank) AS file_name,
       min(rank)::INT AS rank, count(*)::INT AS candidates
FROM c WHERE rank IS NOT NULL GROUP BY folder
"""


def parsed_active_records(drops: DataFrame, tokens: DataFrame | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantine) of the folders' active files."""
    tokens = tokens if tokens is not None else dr.tokenize(dr.active_drops(drops))
    records = dr.typed_records(tokens)
    quarantine = (tokens.filter(F.col("reason").isNotNull())
                  .select("drop_id", "reason").distinct())
    return records, quarantine


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_drops(spark: SparkSession, drops: DataFrame, out_dir: str) -> tuple[str, str]:
    """Append the active files' typed records to ``<out_dir>/records`` and
    unreadable active files to ``<out_dir>/quarantine``.  Files already
    recorded in either table are skipped, so rerunning over the same drops
    adds nothing."""
    rec_path, q_path = os.path.join(out_dir, "records"), os.path.join(out_dir, "quarantine")
    # Both outputs come from one tokenising pass over the active files.
    tokens = dr.tokenize(dr.active_drops(drops)).persist()
    records, quarantine = parsed_active_records(drops, tokens)
    seen = [t.select("drop_id") for t in (_read_or_none(spark, rec_path),
                                          _read_or_none(spark, q_path)) if t is not None]
    if seen:
        done = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
        records = records.join(done.distinct(), "drop_id", "left_anti")
        quarantine = quarantine.join(done.distinct(), "drop_id", "left_anti")
    records.select(*RECORD_COLUMNS, "has_score", "has_outcome", "outcome_text") \
        .write.mode("append").parquet(rec_path)
    quarantine.write.mode("append").parquet(q_path)
    tokens.unpersist()
    return rec_path, q_path


# Bump when record typing changes so that tables written earlier are not extended.
TABLE_LAYOUT = "v2"


def _stable_run_id(root: str) -> str:
    return hashlib.md5(root.rstrip("/").encode()).hexdigest()[:16] + "_" + TABLE_LAYOUT


def ingest_encounter_drops(spark: SparkSession, root: str) -> DataFrame:
    """Parse every folder's active CSV file into typed encounter records,
    quarantining unreadable files; the tables live in the shared folder
    and a rerun over the same drops adds nothing."""
    return current_records(spark, root)[0].select(*RECORD_COLUMNS)


def current_records(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Ingested records of the files that are active now, and the folder of
    the tables.  The tables also keep files that a better one has displaced."""
    out = job_dir(spark, "ingest", _stable_run_id(root))
    drops = read_drops(spark, root)
    rec_path, _q = ingest_drops(spark, drops, out)
    return spark.read.parquet(rec_path).join(dr.choose_active(drops).select("drop_id"), "drop_id", "left_semi"), out


def drop_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file: candidate, active, readable, record count, late."""
    return dr.audit(read_drops(spark, root))


def resolve_metrics_source(spark: SparkSession, root: str,
                           metrics_name: str = "dataset.csv") -> DataFrame:
    """Per folder with a candidate: a readable configured export if there is
    one ('configured'), else the folder's active file ('active')."""
    return metrics_sources(read_drops(spark, root), metrics_name)


def metrics_sources(drops: DataFrame, metrics_name: str, tokens: DataFrame | None = None) -> DataFrame:
    """The file behind the headline figures of every folder with a candidate.

    ``tokens`` are those of the files named ``metrics_name`` at least, if parsed already."""
    active = dr.choose_active(drops)
    configured = drops.filter(F.col("file_name") == metrics_name)
    status = dr.file_status(dr.tokenize(configured) if tokens is None else tokens).filter("readable")
    conf = (configured.join(status, "drop_id", "left_semi")
            .groupBy("folder").agg(F.min_by(F.struct("drop_id", "file_name"), "drop_id").alias("c")))
    out = active.join(conf, "folder", "left")
    return out.select(
        "folder",
        F.coalesce(F.col("c.drop_id"), F.col("drop_id")).alias("drop_id"),
        F.coalesce(F.col("c.file_name"), F.col("file_name")).alias("file_name"),
        F.when(F.col("c").isNotNull(), "configured").otherwise("active").alias("source"))


def clean_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    """0/1 outcome labels of landed records whose file has the outcome
    column; unparseable or missing text is 0, numbers are truncated."""
    records, _q = parsed_active_records(read_drops(spark, root))
    return (records.filter("has_outcome")
            .select("drop_id", "record_no", clean_outcome(F.col("outcome_text")).alias("outcome")))


def scored_landed(spark: SparkSession, root: str, records: DataFrame,
                  model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Records with ``Risk_Score`` (stored when the file carries one, never
    refilled; else computed), ``Risk_Label`` and ``stored``."""
    scorer = terms_scorer(spark, root, model_id)
    computed = scorer.score_expr(records.columns)
    s = F.when(F.col("has_score"), nan_to_null("Risk_Score")).otherwise(nan_to_null(computed))
    return (records.withColumn("Risk_Score", s)
            .withColumn("Risk_Label", risk_label("Risk_Score"))
            .withColumn("stored", F.col("has_score")))


def score_landed_records(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Score newly landed records straight after ingest and append them to
    the scored-records table (records already there are skipped)."""
    records, out = current_records(spark, root)
    scored = scored_landed(spark, root, records, model_id)
    # A changed model starts a table of its own.
    model = hashlib.md5(repr(terms_scorer(spark, root, model_id).terms).encode()).hexdigest()[:12]
    scored_path = os.path.join(out, f"scored_model_{model_id}_{model}")
    existing = _read_or_none(spark, scored_path)
    new = scored if existing is None else scored.join(
        existing.select("drop_id").distinct(), "drop_id", "left_anti")
    new.write.mode("append").parquet(scored_path)
    return (spark.read.parquet(scored_path).join(records.select("drop_id").distinct(), "drop_id", "left_semi")
            .select("drop_id", "record_no", "Risk_Score", "Risk_Label", "stored"))


def risk_adjusted_readmissions_by_site(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Readmissions of every site beyond what its patients' risk explains.

    All landed records are scored by one model, whatever their files say."""
    records, _out = current_records(spark, root)
    scored = records.withColumn("Risk_Score", terms_scorer(spark, root, model_id).score_expr(records.columns))
    sites = read_drops(spark, root).select("drop_id", dr.site_of("folder").alias("site"))
    return cohorts.risk_adjusted_rates(scored.join(sites, "drop_id"), "site")


def summarise_landed_sites(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct patients and median measurements of every site, and of
    all sites together, over the active files.

    Each file is parsed once: sketches of it stay in the shared folder, and later
    runs merge them with those of new files.  Unreadable files have no records."""
    table = os.path.join(job_dir(spark, "landed_sketches", _stable_run_id(root)), "files")
    active = dr.active_drops(read_drops(spark, root))
    known = _read_or_none(spark, table)
    new = active if known is None else active.join(known.select("drop_id"), "drop_id", "left_anti")
    found = sketches.sketch_files(dr.typed_records(dr.tokenize(new)), NUMERIC_FIELDS)
    new.select("drop_id", dr.site_of("folder").alias("site")).join(found, "drop_id", "left").write.mode("append").parquet(table)
    current = spark.read.parquet(table).join(active.select("drop_id"), "drop_id", "left_semi")
    return sketches.merge_sketches(current, NUMERIC_FIELDS, "site")


def upsert_scored_encounters(spark: SparkSession, root: str,
                             model_id: int = DEFAULT_MODEL) -> DataFrame:
    """One current scored row per encounter key: the extract's rows, then
    the landed records, the latest delivery winning.  The table has a stable
    place in the shared folder, and only partitions that changed are rewritten;
    the same deliveries change nothing."""
    scorer = terms_scorer(spark, root, model_id)
    records, _q = parsed_active_records(read_drops(spark, root))
    drops = read_drops(spark, root).select("drop_id", "received_at")
    deliveries = deliveries_from_extract(encounters(spark, root), scorer).unionByName(
        deliveries_from_drops(records.join(drops, "drop_id"), scorer))
    current = latest_per_encounter(deliveries).select(
        "ENCOUNTER", "source", "source_id", "record_no", "PATIENT", "Risk_Score", "Risk_Label")
    table = os.path.join(job_dir(spark, "upsert", _stable_run_id(root)), f"model_{model_id}")
    publish_changes(current, table, "ENCOUNTER")
    return read_published(spark, table, "ENCOUNTER")


def publish_landed_dashboards(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                              metrics_name: str = "dataset.csv") -> DataFrame:
    """What the dashboard shows for every landing folder, from its files alone.

    Returns the headline figures of each folder whose active file is readable.
    A fresh folder under the shared one gets the tables ``worklist`` (high-risk
    records by folder, highest score first), ``predictions`` (each patient's
    latest encounter) and ``left_out`` (folders without a readable active file,
    and why)."""
    out = job_dir(spark, "landed_dashboards")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    drops = read_drops(spark, root)
    active_files = dr.choose_active(drops).select("folder", F.col("drop_id").alias("active_drop_id"))
    # Each file is parsed once, for its records and for whether it is readable.
    needed = active_files.select(F.col("active_drop_id").alias("drop_id")).union(
        drops.filter(F.col("file_name") == metrics_name).select("drop_id"))
    tokens = stored(dr.tokenize(drops.join(needed, "drop_id", "left_semi")), "parsed_files")
    folders = active_files.join(
        metrics_sources(drops, metrics_name, tokens).select("folder", F.col("drop_id").alias("metrics_drop_id")), "folder")
    scored = stored(scored_landed(spark, root, dr.typed_records(tokens), model_id), "scored_records")

    files = tokens.groupBy(F.col("drop_id").alias("active_drop_id")).agg(
        F.max("reason").alias("reason"), F.max(F.array_contains("header", "PATIENT")).alias("names_patients"))
    folders = stored(folders.join(files, "active_drop_id"), "folders")
    stored(folders.filter("reason is not null").select("folder", "active_drop_id", "reason"), "left_out")

    active = scored.join(folders.select("folder", F.col("active_drop_id").alias("drop_id")), "drop_id")
    stored(active.filter(is_high_risk("Risk_Score")).orderBy("folder", F.desc("Risk_Score"), "record_no"), "worklist")
    at = parse_start("START")
    stored(active.filter("PATIENT is not null").groupBy("folder", strip_ws("PATIENT").alias("patient")).agg(
        F.max_by(F.struct("record_no", at.alias("START_DT"), "Risk_Score", "Risk_Label"),
                 F.struct(at.isNotNull(), at, "record_no")).alias("latest")).select("folder", "patient", "latest.*"), "predictions")

    high = F.count_if(is_high_risk("Risk_Score"))
    headline = scored.groupBy(F.col("drop_id").alias("metrics_drop_id")).agg(
        F.count(F.lit(1)).alias("encounters"), high.alias("high_risk_encounters"),
        (100 * F.avg("READMISSION_30")).alias("readmission_rate_pct"), F.avg(nan_to_null("LOS")).alias("mean_los"))
    care = scored.groupBy(F.col("drop_id").alias("active_drop_id")).agg(
        F.count(F.lit(1)).alias("records"), high.alias("worklist_encounters"), F.count_distinct(real_id("PATIENT")).alias("known"))
    return (folders.filter("reason is null").join(headline, "metrics_drop_id", "left").join(care, "active_drop_id", "left")
            .withColumn("patients", F.when(F.col("names_patients"), F.col("known")).otherwise(F.col("records")))
            .fillna(0, ["encounters", "high_risk_encounters", "worklist_encounters", "patients"])
            .select("folder", "active_drop_id", "metrics_drop_id", "encounters", "high_risk_encounters",
                    "readmission_rate_pct", "mean_los", "worklist_encounters", "patients"))

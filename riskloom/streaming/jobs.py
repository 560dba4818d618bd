"""Streaming jobs: continuous scoring, running headline figures, alerts,
per-patient latest state, daily counts, request answering, drop ingest
and the scored-encounter upsert.

Each ``start_*`` function takes a streaming DataFrame and folders for the
output and the checkpoint, and returns the started ``StreamingQuery``;
each ``read_*`` function returns the job's current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import strip_ws
from riskloom.functions.timeparse import parse_start, utc_date
from riskloom.operators import cohorts
from riskloom.operators.patients import latest_order_key, predictions_as_of, with_patient_key
from riskloom.operators.scoring import is_high_risk, risk_label, score
from riskloom.operators.upsert import deliveries_from_drops, latest_per_encounter
from riskloom.sources import drops as dr
from riskloom.streaming.tables import latest_per_key, read_batches, write_batch


def _start(stream_df: DataFrame, checkpoint: str, trigger: dict | None, *, mode: str = "append",
           each=None, path: str | None = None):
    w = stream_df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if each is not None:
        return w.foreachBatch(each).start()
    return w.format("parquet").option("path", path).start()


# -- continuous scoring ---------------------------------------------------------------------

def start_scoring(stream: DataFrame, scorer, out: str, checkpoint: str, trigger=None):
    """Score and label every delivered row; append-only parquet sink, which
    with its checkpoint writes each row exactly once."""
    scored = score(stream, scorer).select("row_id", "ENCOUNTER", "Risk_Score", "Risk_Label")
    return _start(scored, checkpoint, trigger, path=out)


def read_scoring(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("row_id", "ENCOUNTER", "Risk_Score", "Risk_Label")


# -- running headline figures -----------------------------------------------------------------

def start_cohort_kpis(stream: DataFrame, scorer, out: str, checkpoint: str, trigger=None):
    """Running encounters, high-risk count, readmission rate and mean stay;
    the one-row result is rewritten after each micro-batch."""
    kpis = cohorts.cohort_kpis(score(stream, scorer))
    return _start(kpis, checkpoint, trigger, mode="complete",
                  each=lambda df, bid: write_batch(df, out, bid))


def read_cohort_kpis(spark: SparkSession, out: str) -> DataFrame:
    log = read_batches(spark, out)
    return latest_per_key(log, []).select("encounters", "high_risk_encounters",
                                          "readmission_rate_pct", "mean_los")


# -- high-risk alerts -----------------------------------------------------------------------

def start_high_risk_alerts(stream: DataFrame, scorer, out: str, checkpoint: str, trigger=None):
    """One alert per encounter key whose first delivery scores high.  Keys
    already seen in earlier batches (alerting or not) never alert again,
    including after a restart; within a batch the smallest row_id is the
    first delivery."""
    spark = stream.sparkSession
    keyed = (score(stream, scorer)
             .select(strip_ws("ENCOUNTER").alias("ENCOUNTER"), "row_id",
                     strip_ws("PATIENT").alias("patient"), "Risk_Score")
             .filter(F.col("ENCOUNTER").isNotNull() & (F.col("ENCOUNTER") != "")))
    seen_path, alert_path = os.path.join(out, "seen"), os.path.join(out, "alerts")

    def each(batch: DataFrame, bid: int):
        firsts = (batch.groupBy("ENCOUNTER")
                  .agg(F.min_by(F.struct("row_id", "patient", "Risk_Score"), "row_id").alias("f"))
                  .select("ENCOUNTER", "f.row_id", "f.patient", "f.Risk_Score"))
        seen = read_batches(spark, seen_path, before=bid)
        if seen is not None:
            firsts = firsts.join(seen.select("ENCOUNTER"), "ENCOUNTER", "left_anti")
        write_batch(firsts.select("ENCOUNTER"), seen_path, bid)
        write_batch(firsts.filter(is_high_risk("Risk_Score")), alert_path, bid)

    return _start(keyed, checkpoint, trigger, each=each)


def read_high_risk_alerts(spark: SparkSession, out: str) -> DataFrame:
    log = read_batches(spark, os.path.join(out, "alerts"))
    if log is None:
        return spark.createDataFrame([], "ENCOUNTER string, row_id long, patient string, "
                                         "Risk_Score double")
    return log.select("ENCOUNTER", "row_id", "patient", "Risk_Score")


# -- latest encounter per patient -----------------------------------------------------------

def start_latest_state(stream: DataFrame, scorer, out: str, checkpoint: str, trigger=None):
    """Keyed per-patient state: the latest encounter by (valid START_DT,
    START_DT, row_id) and its prediction.  The streaming aggregate keeps
    one ``max_by`` per patient; changed patients are upserted each batch."""
    keyed = with_patient_key(score(stream, scorer)).withColumn("START_DT", parse_start("START"))
    agg = (keyed.groupBy("patient")
           .agg(F.max_by(F.struct("row_id", "START_DT", "Risk_Score"), latest_order_key())
                .alias("r"))
           .select("patient", "r.row_id", "r.START_DT", "r.Risk_Score")
           .withColumn("Risk_Label", risk_label("Risk_Score")))
    return _start(agg, checkpoint, trigger, mode="update",
                  each=lambda df, bid: write_batch(df, out, bid))


def read_latest_state(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["patient"]).select(
        "patient", "row_id", "START_DT", "Risk_Score", "Risk_Label")


# -- daily counts ---------------------------------------------------------------------------

def start_daily_counts(stream: DataFrame, scorer, out: str, checkpoint: str, trigger=None):
    """Encounters and high-risk encounters per UTC start date.  No
    watermark: a late row still updates its day (the state is one row per
    day, so it stays small)."""
    s = score(stream, scorer).withColumn("START_DT", parse_start("START"))
    agg = (s.filter(F.col("START_DT").isNotNull())
           .groupBy(utc_date("START_DT").alias("day"))
           .agg(F.count(F.lit(1)).alias("encounters"),
                F.count_if(is_high_risk("Risk_Score")).alias("high_risk")))
    return _start(agg, checkpoint, trigger, mode="update",
                  each=lambda df, bid: write_batch(df, out, bid))


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["day"]).select(
        "day", "encounters", "high_risk").orderBy("day")


# -- clinician requests ---------------------------------------------------------------------

def start_request_predictions(requests: DataFrame, scored_encounters: DataFrame, out: str,
                              checkpoint: str, trigger=None):
    """Answer each request once with the prediction of the patient's latest
    encounter at the request time (an as-of join per micro-batch against
    the scored encounters).  Requests answered in earlier batches are
    skipped, so a logged repeat is answered only once."""
    spark = requests.sparkSession

    def each(batch: DataFrame, bid: int):
        new = batch.dropDuplicates(["request_id"])
        answered = read_batches(spark, out, before=bid)
        if answered is not None:
            new = new.join(answered.select("request_id"), "request_id", "left_anti")
        res = predictions_as_of(new, scored_encounters)
        res = res.withColumn("Risk_Label", F.when(F.col("row_id").isNotNull(),
                                                  risk_label("Risk_Score")))
        write_batch(res, out, bid)

    return _start(requests, checkpoint, trigger, each=each)


def read_request_predictions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).select("request_id", "patient", "row_id", "Risk_Score",
                                           "Risk_Label")


# -- landed drops ---------------------------------------------------------------------------

def _drops_batch(spark: SparkSession, batch: DataFrame, bid: int, out: str):
    """Fold one micro-batch of landed files into the file log and the
    per-folder active choice; parse files that became active.  Returns
    (records of newly active files, drop_ids replaced as active)."""
    files_p, active_p = os.path.join(out, "files"), os.path.join(out, "active")
    rec_p, q_p = os.path.join(out, "records"), os.path.join(out, "quarantine")
    new_files = batch.select("drop_id", "folder", "file_name", "received_at",
                             dr.candidate_rank("file_name").alias("rank"))
    prev_files = read_batches(spark, files_p, before=bid)
    folders = new_files.filter(F.col("rank").isNotNull()).select("folder").distinct()
    cands = new_files if prev_files is None else prev_files.drop("_batch").unionByName(new_files)
    best = (cands.filter(F.col("rank").isNotNull()).join(folders, "folder", "left_semi")
            .groupBy("folder").agg(F.min_by("drop_id", F.struct("rank", "drop_id")).alias("drop_id")))
    prev_log = read_batches(spark, active_p, before=bid)
    prev_active = latest_per_key(prev_log, ["folder"]) if prev_log is not None else None
    changed = best if prev_active is None else best.join(prev_active, ["folder", "drop_id"],
                                                         "left_anti")
    replaced = (spark.createDataFrame([], "drop_id long") if prev_active is None else
                prev_active.join(changed.select("folder"), "folder", "left_semi").select("drop_id"))
    tokens = dr.tokenize(batch.join(changed.select("drop_id"), "drop_id", "left_semi"))
    records = dr.typed_records(tokens)
    quarantine = tokens.filter(F.col("reason").isNotNull()).select("drop_id", "reason").distinct()
    write_batch(new_files, files_p, bid)
    write_batch(changed, active_p, bid)
    write_batch(records, rec_p, bid)
    write_batch(quarantine, q_p, bid)
    return records, replaced


def start_ingest_drops(drops: DataFrame, out: str, checkpoint: str, trigger=None):
    """Ingest landed files as they arrive.  A folder's active file is
    decided over all its files seen so far; when a better candidate lands,
    its records replace those of the earlier choice.  Unreadable active
    files are quarantined."""
    spark = drops.sparkSession
    return _start(drops, checkpoint, trigger,
                  each=lambda batch, bid: _drops_batch(spark, batch, bid, out))


def _current_active(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, os.path.join(out, "active")), ["folder"])


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(records of the current active files, their quarantine)."""
    active = _current_active(spark, out).select("drop_id")
    recs = read_batches(spark, os.path.join(out, "records"))
    quar = read_batches(spark, os.path.join(out, "quarantine"))
    cols = ["drop_id", "record_no"] + [f.name for f in dr.RECORD_SCHEMA.fields]
    records = (recs.join(active, "drop_id", "left_semi").select(*cols) if recs is not None
               else spark.createDataFrame([], dr.RECORD_SCHEMA).select(
                   F.lit(None).cast("long").alias("drop_id"),
                   F.lit(None).cast("int").alias("record_no"), "*"))
    quarantine = quar.join(active, "drop_id", "left_semi").select("drop_id", "reason") \
        if quar is not None else None
    return records, quarantine


# -- scored-encounter upsert ----------------------------------------------------------------

def start_upsert(drops: DataFrame, base_deliveries: DataFrame, scorer, out: str,
                 checkpoint: str, trigger=None):
    """Keep one scored row per encounter key: the extract's deliveries form
    the base, and each micro-batch of landed files merges the records of
    files that became active (retracting the records of files they
    replace).  Only keys touched by the batch are recomputed."""
    spark = drops.sparkSession
    base_p = os.path.join(out, "base")
    state_p = os.path.join(out, "state")
    base_deliveries.write.mode("overwrite").parquet(base_p)

    def each(batch: DataFrame, bid: int):
        new_records, replaced = _drops_batch(spark, batch, bid, out)
        old = read_batches(spark, os.path.join(out, "records"), before=bid)
        touched = new_records.select(strip_ws("ENCOUNTER").alias("ENCOUNTER"))
        if old is not None:
            touched = touched.unionByName(
                old.join(replaced, "drop_id", "left_semi")
                .select(strip_ws("ENCOUNTER").alias("ENCOUNTER")))
        touched = touched.filter(F.col("ENCOUNTER").isNotNull()).distinct()
        active = _current_active(spark, out).select("drop_id")
        files = read_batches(spark, os.path.join(out, "files")).select("drop_id", "received_at")
        recs = read_batches(spark, os.path.join(out, "records")).drop("_batch")
        live = (recs.join(active, "drop_id", "left_semi").join(files, "drop_id")
                .withColumn("_key", strip_ws("ENCOUNTER"))
                .join(touched.withColumnRenamed("ENCOUNTER", "_key"), "_key", "left_semi")
                .drop("_key"))
        base = spark.read.parquet(base_p).join(touched, "ENCOUNTER", "left_semi")
        merged = (latest_per_encounter(base.unionByName(deliveries_from_drops(live, scorer)))
                  .withColumn("_deleted", F.lit(False)))
        # A key whose only deliveries came from a displaced file disappears.
        gone = touched.join(merged.select("ENCOUNTER"), "ENCOUNTER", "left_anti")
        tombstones = gone.select("ENCOUNTER", *[F.lit(None).cast(merged.schema[c].dataType).alias(c)
                                                for c in merged.columns
                                                if c not in ("ENCOUNTER", "_deleted")],
                                 F.lit(True).alias("_deleted"))
        write_batch(merged.unionByName(tombstones), state_p, bid)

    return _start(drops, checkpoint, trigger, each=each)


def read_upserted(spark: SparkSession, out: str) -> DataFrame:
    """Current scored row per encounter key."""
    base = spark.read.parquet(os.path.join(out, "base"))
    state = read_batches(spark, os.path.join(out, "state"))
    cols = ["ENCOUNTER", "source", "source_id", "record_no", "PATIENT", "Risk_Score",
            "Risk_Label"]
    current = latest_per_encounter(base)
    if state is None:
        return current.select(*cols)
    updates = latest_per_key(state, ["ENCOUNTER"])
    return (current.select(*cols).join(updates.select("ENCOUNTER"), "ENCOUNTER", "left_anti")
            .unionByName(updates.filter(~F.col("_deleted")).select(*cols)))

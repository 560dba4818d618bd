"""Streaming jobs over a folder that receives files one by one, stopped
and restarted part-way: the final tables must equal the batch jobs'."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duck
from helpers import rows
from riskloom.operators import cohorts
from riskloom.operators.scoring import score
from riskloom.plans import drops as drop_jobs
from riskloom.plans.common import encounters, terms_scorer
from riskloom.sources import drops as dr
from riskloom.streaming import jobs, runs
from riskloom.streaming.tables import stream_source


def _land(source_file, folder, parts, order):
    """Write the rows of a parquet file as ``parts`` files in ``order`` (one
    slice per file), keeping the column types."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(source_file)
    keys = [(c, "ascending") for c in ([order] if isinstance(order, str) else order)]
    table = table.take(pc.sort_indices(table, sort_keys=keys))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_scoring_and_kpis_survive_restart(spark, small, tmp_path):
    enc = encounters(spark, small)
    folder = str(tmp_path / "landing")
    _land(os.path.join(small, "hospital_encounters.parquet"), folder, 4, "row_id")
    scorer = terms_scorer(spark, small)
    schema = enc.schema

    def stream():
        return stream_source(spark, folder, "*.parquet", schema, max_files_per_trigger=1)

    for start, read, want in [
        (jobs.start_scoring, jobs.read_scoring,
         score(enc, scorer).select("row_id", "ENCOUNTER", "Risk_Score", "Risk_Label")),
        (jobs.start_cohort_kpis, jobs.read_cohort_kpis, cohorts.cohort_kpis(score(enc, scorer))),
        (jobs.start_high_risk_alerts, jobs.read_high_risk_alerts,
         runs.STREAM_HIGH_RISK_ALERTS_SQL),
        (jobs.start_daily_counts, jobs.read_daily_counts, runs.STREAM_DAILY_ENCOUNTER_COUNTS_SQL),
        (jobs.start_latest_state, jobs.read_latest_state, runs.STREAM_LATEST_ENCOUNTER_STATE_SQL),
    ]:
        name = start.__name__
        out, ck = str(tmp_path / name / "out"), str(tmp_path / name / "ck")
        # First run: one micro-batch, then stop.
        q = start(stream_source(spark, folder, "part-000.parquet", schema), scorer, out, ck)
        q.awaitTermination()
        # Restart over the whole folder from the same checkpoint.
        q = start(stream(), scorer, out, ck)
        q.awaitTermination()
        got = read(spark, out).toPandas()
        expected = duck(small, want) if isinstance(want, str) else want.toPandas()
        assert rows(got) == rows(expected)


def test_restart_does_not_double_or_lose_rows(spark, small, tmp_path):
    enc = encounters(spark, small)
    folder = str(tmp_path / "landing")
    _land(os.path.join(small, "hospital_encounters.parquet"), folder, 5, "row_id")
    scorer = terms_scorer(spark, small)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = lambda: stream_source(spark, folder, "*.parquet", enc.schema, max_files_per_trigger=2)
    jobs.start_scoring(src(), scorer, out, ck).awaitTermination()
    jobs.start_scoring(src(), scorer, out, ck).awaitTermination()   # nothing new
    got = jobs.read_scoring(spark, out)
    assert got.count() == enc.count() == got.select("row_id").distinct().count()


def test_alerts_fire_once_per_encounter_across_batches(spark, tmp_path):
    # Made-up deliveries: e1 first scores high, is redelivered in a later
    # batch; e2 first scores low, then high (never alerts).
    from riskloom.operators.scoring import TermsScorer
    terms = spark.createDataFrame([(1, "AGE", None, 1.0, None)],
                                  "model_id long, term string, level string, weight double, fill double")
    scorer = TermsScorer.from_table(terms, 1)
    schema = "row_id long, PATIENT string, ENCOUNTER string, AGE double"
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    pd.DataFrame({"row_id": [1, 2], "PATIENT": ["p", "q"], "ENCOUNTER": ["e1", "e2"],
                  "AGE": [5.0, -5.0]}).to_parquet(os.path.join(folder, "a.parquet"), index=False)
    pd.DataFrame({"row_id": [3, 4], "PATIENT": ["p", "q"], "ENCOUNTER": [" e1", "e2"],
                  "AGE": [5.0, 5.0]}).to_parquet(os.path.join(folder, "b.parquet"), index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = stream_source(spark, folder, "*.parquet", spark.createDataFrame([], schema).schema,
                        max_files_per_trigger=1)
    jobs.start_high_risk_alerts(src, scorer, out, ck).awaitTermination()
    got = [(r.ENCOUNTER, r.row_id) for r in jobs.read_high_risk_alerts(spark, out).collect()]
    assert got == [("e1", 1)]


def test_drop_stream_equals_batch_ingest(spark, medium, tmp_path):
    drops = drop_jobs.read_drops(spark, medium)
    folder = str(tmp_path / "landing")
    _land(os.path.join(medium, "csv_drops.parquet"), folder, 6, ["received_at", "drop_id"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = lambda: stream_source(spark, folder, "*.parquet", dr.DROPS_SCHEMA, max_files_per_trigger=2)
    jobs.start_ingest_drops(stream_source(spark, folder, "part-000.parquet", dr.DROPS_SCHEMA),
                            out, ck).awaitTermination()
    jobs.start_ingest_drops(src(), out, ck).awaitTermination()
    got, _q = jobs.read_ingested(spark, out)
    want, _wq = drop_jobs.parsed_active_records(drops)
    assert rows(got.toPandas()) == rows(want.select(*drop_jobs.RECORD_COLUMNS).toPandas())


def test_upsert_stream_equals_batch_upsert_with_displaced_file(spark, tmp_path):
    # Made-up landing folder: dataset.csv lands first (keys k1, k2), then
    # the higher-precedence test_dataset.csv (key k1 only) displaces it.
    import datetime
    from riskloom.operators.scoring import TermsScorer
    from riskloom.operators.upsert import deliveries_from_drops, deliveries_from_extract, latest_per_encounter
    terms = spark.createDataFrame([(1, "AGE", None, 0.1, 0.0)],
                                  "model_id long, term string, level string, weight double, fill double")
    scorer = TermsScorer.from_table(terms, 1)
    extract = spark.createDataFrame([(1, "p", "k0", 10.0)], "row_id long, PATIENT string, ENCOUNTER string, AGE double")
    base = deliveries_from_extract(extract, scorer)
    t0 = datetime.datetime(2024, 1, 1)
    first = pd.DataFrame({"drop_id": [1], "folder": ["f"], "file_name": ["dataset.csv"],
                          "received_at": [t0], "content": ["PATIENT,ENCOUNTER,AGE\np,k1,1\np,k2,2\n"]})
    second = pd.DataFrame({"drop_id": [2], "folder": ["f"], "file_name": ["test_dataset.csv"],
                           "received_at": [t0 + datetime.timedelta(days=1)],
                           "content": ["PATIENT,ENCOUNTER,AGE\np,k1,30\n"]})
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    import pyarrow as pa
    import pyarrow.parquet as pq
    for i, pdf in enumerate([first, second]):
        tbl = pa.Table.from_pandas(pdf, preserve_index=False).cast(pa.schema([
            ("drop_id", pa.int64()), ("folder", pa.string()), ("file_name", pa.string()),
            ("received_at", pa.timestamp("us", tz="UTC")), ("content", pa.string())]))
        pq.write_table(tbl, os.path.join(folder, f"part-{i}.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = stream_source(spark, folder, "*.parquet", dr.DROPS_SCHEMA, max_files_per_trigger=1)
    jobs.start_upsert(src, base, scorer, out, ck).awaitTermination()
    got = {r.ENCOUNTER: (r.source, r.source_id) for r in jobs.read_upserted(spark, out).collect()}
    assert got == {"k0": ("extract", 1), "k1": ("drop", 2)}


def test_request_stream_answers_once_across_restart(spark, small, tmp_path):
    folder = str(tmp_path / "requests")
    _land(os.path.join(small, "patient_requests.parquet"), folder, 3, "requested_at")
    scored = score(encounters(spark, small), terms_scorer(spark, small))
    schema = spark.read.parquet(os.path.join(small, "patient_requests.parquet")).schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.start_request_predictions(stream_source(spark, folder, "part-000.parquet", schema),
                                   scored, out, ck).awaitTermination()
    # The same first file is listed again after the restart, with the rest.
    jobs.start_request_predictions(stream_source(spark, folder, "*.parquet", schema,
                                                 max_files_per_trigger=1),
                                   scored, out, ck).awaitTermination()
    got = jobs.read_request_predictions(spark, out).toPandas()
    assert rows(got) == rows(duck(small, runs.STREAM_PATIENT_REQUEST_PREDICTIONS_SQL))


@pytest.mark.parametrize("name,table,order", [
    ("stream_score_encounters", "hospital_encounters", "row_id"), ("stream_cohort_kpis", "hospital_encounters", "row_id"),
    ("stream_high_risk_alerts", "hospital_encounters", "row_id"), ("stream_latest_encounter_state", "hospital_encounters", "row_id"),
    ("stream_daily_encounter_counts", "hospital_encounters", "row_id"), ("stream_patient_request_predictions", "patient_requests", "request_id"),
    ("stream_ingest_encounter_drops", "csv_drops", "received_at"), ("stream_upsert_scored_encounters", "csv_drops", "received_at")])
def test_runs_resume_by_name(spark, small, tmp_path, name, table, order):
    """Three runs, each with one more file, end at the result of a single run
    over all files; the files of earlier runs are not read again."""
    folder, parts = str(tmp_path / "data"), str(tmp_path / "parts")
    os.makedirs(folder)
    for other in ("hospital_encounters", "patient_requests", "csv_drops", "risk_model_terms"):
        if other != table:
            os.symlink(os.path.join(small, f"{other}.parquet"), os.path.join(folder, f"{other}.parquet"))
    _land(os.path.join(small, f"{table}.parquet"), parts, 3, order)
    run = getattr(runs, name)
    for i in range(3):
        os.symlink(os.path.join(parts, f"part-{i:03d}.parquet"), os.path.join(folder, f"{table}{f'-{i}' if i else ''}.parquet"))
        resumed = rows(run(spark, folder, run_id="nightly").toPandas())
        again = rows(run(spark, folder, run_id="nightly").toPandas())
        assert again == resumed
    assert resumed == rows(run(spark, small).toPandas())


@pytest.mark.parametrize("job", [
    runs.stream_cohort_kpis, runs.stream_high_risk_alerts, runs.stream_upsert_scored_encounters,
    runs.stream_daily_encounter_counts,
    runs.stream_ingest_encounter_drops,
    runs.stream_latest_encounter_state,
    runs.stream_patient_request_predictions,
    runs.stream_score_encounters,
])
def test_tables_stored_as_folders_give_the_same_rows(spark, small, tmp_path, job):
    for name in ("hospital_encounters", "patient_requests", "csv_drops", "risk_model_terms"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = rows(job(spark, small).toPandas())
    assert want and rows(job(spark, str(tmp_path)).toPandas()) == want

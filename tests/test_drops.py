"""Landed CSV files: tokenising, typing, active-file choice and the ingest
job against a plain-Python reading of the same files."""

import csv
import datetime
import io
import os
import re

import pandas as pd
import pytest

from riskloom.plans import drops as jobs
from riskloom.sources import drops as dr
from riskloom.sources.tables import ENCOUNTER_SCHEMA


def _drops(spark, files):
    t = datetime.datetime(2024, 1, 1)
    rows = [(i, folder, name, t + datetime.timedelta(days=d), content)
            for i, (folder, name, d, content) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, dr.DROPS_SCHEMA)


def test_tokenize_and_type_odd_files(spark):
    # Made-up landed files: BOM and CRLF, quoted commas and doubled quotes,
    # missing-value tokens, an unnamed index column, a cut-off file, junk and
    # an empty file.
    good = ("﻿,PATIENT,AGE,DESCRIPTION,clinical_disorder,READMISSION_30\r\n"
            '0,p1,NA,"Fall, ""bad""",1.0,1\r\n'
            "1,p2,41.5,#N/A,2.9,x\r\n")
    files = [("f1", "dataset.csv", 0, good),
             ("f2", "test_dataset.csv", 0, "PATIENT,AGE\np1,1\np2\n"),
             ("f3", "dataset.csv", 0, "\x00\x01garbage\nmore"),
             ("f4", "readmission_test_data.csv", 0, "")]
    tokens = dr.tokenize(_drops(spark, files))
    status = {r.drop_id: (r.readable, r.reason, r.records) for r in dr.file_status(tokens).collect()}
    assert status == {1: (True, None, 2), 2: (False, "field_count_mismatch", None),
                      3: (False, "no_known_columns", None), 4: (False, "empty", None)}
    recs = {r.record_no: r for r in dr.typed_records(tokens).collect()}
    assert recs[1].AGE is None and recs[1].DESCRIPTION == 'Fall, "bad"'
    assert recs[1].clinical_disorder == 1 and recs[1].READMISSION_30 == 1
    assert recs[2].AGE == 41.5 and recs[2].DESCRIPTION is None
    assert recs[2].clinical_disorder == 2 and recs[2].READMISSION_30 is None
    assert recs[2].START is None and recs[2].has_outcome


def test_active_file_precedence(spark):
    files = [("a", "dataset.csv", 0, "x"), ("a", "test_dataset.csv", 0, "x"),
             ("b", "dataset.csv", 0, "x"), ("b", "other.csv", 0, "x"), ("c", "other.csv", 0, "x")]
    got = {r.folder: (r.drop_id, r.rank, r.candidates) for r in dr.choose_active(_drops(spark, files)).collect()}
    assert got == {"a": (2, 2, 2), "b": (3, 3, 1)}


TOKENS = set(dr.MISSING_TOKENS)


def _python_ingest(drops: pd.DataFrame) -> pd.DataFrame:
    """Plain-Python reading of the active files, for comparison."""
    rank = {n: i for i, n in enumerate(dr.CANDIDATES)}
    drops = drops[drops.file_name.isin(rank)].copy()
    drops["r"] = drops.file_name.map(rank)
    active = drops.sort_values("r").groupby("folder").head(1)
    known = set(dr.KNOWN_COLUMNS)
    out = []
    for drop_id, text in zip(active.drop_id, active.content):
        text = text[1:] if text.startswith("﻿") else text
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not rows or not any(h in known for h in rows[0]):
            continue
        header, recs = rows[0], rows[1:]
        if any(len(r) != len(header) for r in recs):
            continue
        for i, rec in enumerate(recs, start=1):
            row = {"drop_id": int(drop_id), "record_no": i}
            for f in list(ENCOUNTER_SCHEMA.fields) + [dr.RECORD_SCHEMA["Risk_Score"]]:
                raw = rec[header.index(f.name)] if f.name in header else None
                if raw is None or raw in TOKENS:
                    row[f.name] = None
                    continue
                if f.dataType.typeName() in ("double", "integer"):
                    try:
                        v = float(raw)
                        v = None if v != v else v
                    except ValueError:
                        v = None
                    if f.dataType.typeName() == "integer" and v is not None:
                        v = int(v)
                    row[f.name] = v
                else:
                    row[f.name] = raw
            out.append(row)
    return pd.DataFrame(out)


def test_ingest_matches_plain_python(spark, medium):
    from helpers import rows
    drops = pd.read_parquet(os.path.join(medium, "csv_drops.parquet"))
    want = _python_ingest(drops)
    records, _q = jobs.parsed_active_records(jobs.read_drops(spark, medium))
    got = records.select(*jobs.RECORD_COLUMNS).toPandas()
    assert rows(got) == rows(want[jobs.RECORD_COLUMNS])


def test_ingest_is_idempotent(spark, small, tmp_path):
    drops = jobs.read_drops(spark, small)
    out = str(tmp_path / "ingest")
    rec, q = jobs.ingest_drops(spark, drops, out)
    n1 = spark.read.parquet(rec).count(), spark.read.parquet(q).count()
    jobs.ingest_drops(spark, drops, out)
    n2 = spark.read.parquet(rec).count(), spark.read.parquet(q).count()
    assert n1 == n2 and n1[0] > 0


def _python_files(drops: pd.DataFrame) -> dict:
    """drop_id -> (readable, records, header) by a plain-Python reading."""
    known = set(dr.KNOWN_COLUMNS)
    out = {}
    for drop_id, text in zip(drops.drop_id, drops.content):
        text = text[1:] if text.startswith("﻿") else text
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        ok = bool(rows) and any(h in known for h in rows[0]) and \
            all(len(r) == len(rows[0]) for r in rows[1:])
        out[int(drop_id)] = (ok, len(rows) - 1 if ok else None, rows[0] if rows else [])
    return out


def test_audit_matches_plain_python(spark, medium):
    drops = pd.read_parquet(os.path.join(medium, "csv_drops.parquet"))
    files = _python_files(drops)
    rank = {n: i for i, n in enumerate(dr.CANDIDATES)}
    cand = drops[drops.file_name.isin(rank)].assign(r=lambda d: d.file_name.map(rank))
    active = set(cand.sort_values("r").groupby("folder").head(1).drop_id)
    first = drops.groupby("folder").received_at.transform("min")
    want = pd.DataFrame({
        "drop_id": drops.drop_id, "candidate": drops.file_name.isin(rank),
        "active": drops.drop_id.isin(active),
        "readable": [files[int(d)][0] for d in drops.drop_id],
        "records": [files[int(d)][1] for d in drops.drop_id],
        "late": drops.received_at > first + pd.Timedelta(days=1)})
    got = jobs.drop_file_audit(spark, medium).toPandas()
    from helpers import rows
    assert rows(got) == rows(want)


def test_metrics_source_prefers_readable_configured_file(spark, medium):
    drops = pd.read_parquet(os.path.join(medium, "csv_drops.parquet"))
    files = _python_files(drops)
    active = {r.folder: (r.drop_id, r.file_name)
              for r in jobs.choose_active_extract(spark, medium).collect()}
    want = {}
    for folder, (did, name) in active.items():
        conf = drops[(drops.folder == folder) & (drops.file_name == "dataset.csv")]
        conf = [int(d) for d in conf.drop_id if files[int(d)][0]]
        want[folder] = (conf[0], "dataset.csv", "configured") if conf else (did, name, "active")
    got = {r.folder: (r.drop_id, r.file_name, r.source)
           for r in jobs.resolve_metrics_source(spark, medium).collect()}
    assert got == want


def test_outcome_labels_and_landed_scores(spark, medium):
    drops = pd.read_parquet(os.path.join(medium, "csv_drops.parquet"))
    files = _python_files(drops)
    labels = {(r.drop_id, r.record_no): r.outcome for r in jobs.clean_outcome_labels(spark, medium).collect()}
    recs, _q = jobs.parsed_active_records(jobs.read_drops(spark, medium))
    for r in recs.filter("has_outcome").select("drop_id", "record_no", "outcome_text").collect():
        t = r.outcome_text
        try:
            v = float(t) if t is not None else float("nan")
        except ValueError:
            v = float("nan")
        assert labels[(r.drop_id, r.record_no)] == (0 if v != v else int(v))
    assert all("READMISSION_30" in files[d][2] for d, _n in labels)
    scored = jobs.scored_landed(spark, medium, recs).toPandas()
    stored = scored[scored.has_score]
    assert (stored.stored).all() and not scored[~scored.has_score].stored.any()
    raw = recs.toPandas().set_index(["drop_id", "record_no"])
    s2 = stored.set_index(["drop_id", "record_no"])
    assert ((s2.Risk_Score.fillna(-1) == raw.loc[s2.index, "Risk_Score"].fillna(-1))).all()


def test_files_are_read_in_batches_of_bounded_size():
    pa = pytest.importorskip("pyarrow")
    content = "PATIENT,AGE\n" + "p,1\n" * 700
    files = pa.RecordBatch.from_pydict({"drop_id": list(range(10)), "content": [content] * 9 + [""]})
    parts = list(dr.token_reader(most=1_000)(iter([files])))
    assert [p.num_rows for p in parts] == [1_000] * 6 + [301]
    assert parts[-1].to_pylist()[-1] == {"drop_id": 9, "record_no": None, "header": None, "fields": None, "reason": "empty"}


def test_every_field_is_looked_up_once(spark):
    records = dr.typed_records(dr.tokenize(_drops(spark, [("a", "dataset.csv", 0, "AGE\n1\n")])))
    plan = records.select("AGE", "START", "READMISSION_30", "outcome_text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(") == 3


def test_typing_runs_as_compiled_code(spark, capsys):
    # The JVM leaves methods of more than 8,000 bytes uncompiled.
    dr.typed_records(dr.tokenize(_drops(spark, [("a", "dataset.csv", 0, "AGE\n1\n")]))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000

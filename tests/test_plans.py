"""Plan checks: jobs stay on the JVM (no row-at-a-time Python UDFs, and
Arrow-batched Python only where a job needs it), and scans read only the
columns a job uses."""

import importlib

import pytest

JOBS = [
    ("riskloom.plans.scoring", "high_risk_worklist"),
    ("riskloom.plans.scoring", "risk_score_histogram"),
    ("riskloom.plans.patients", "predict_latest_per_patient"),
    ("riskloom.plans.patients", "patient_request_lookup"),
    ("riskloom.plans.clinical", "vitals_flag_summary"),
    ("riskloom.plans.cohorts", "hemoglobin_density"),
    ("riskloom.plans.cohorts", "readmission_by_top_conditions"),
    ("riskloom.plans.entry_form", "scenario_validation_report"),
    ("riskloom.plans.explain", "category_dictionary"),
    ("riskloom.plans.quality", "quarantine_bad_encounter_rows"),
    ("riskloom.plans.drops", "drop_file_audit"),
    ("riskloom.plans.insights", "approx_top_conditions"),
]
PYTHON_ALLOWED = {"drop_file_audit"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS)
def test_no_row_at_a_time_python(spark, small, mod, name):
    plan = _plan(getattr(importlib.import_module(mod), name)(spark, small))
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_used_columns(spark, small):
    from riskloom.plans import cohorts
    plan = _plan(cohorts.readmission_by_gender(spark, small))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<GENDER:string,READMISSION_30:int>" in scan


def test_first_values_are_limited_before_the_shuffle(spark, small):
    from riskloom.plans import explain
    plan = _plan(explain.category_dictionary(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_encounter_combines_map_side(spark, small):
    from riskloom.plans import patients
    plan = _plan(patients.predict_latest_per_patient(spark, small))
    assert "partial_max_by" in plan

"""Every job that has DuckDB reference SQL beside it must return the same
rows (rounded to 6 places, order-insensitive) as that SQL."""

import importlib
import os

import pytest

from helpers import data_root, duck
from helpers import assert_same

MODULES = ["riskloom.plans.scoring", "riskloom.plans.patients", "riskloom.plans.clinical",
           "riskloom.plans.cohorts", "riskloom.plans.entry_form", "riskloom.plans.explain",
           "riskloom.plans.drops", "riskloom.plans.evaluation", "riskloom.plans.quality",
           "riskloom.streaming.runs"]


def _pairs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(mod)
        for attr in dir(m):
            if attr.endswith("_SQL") and hasattr(m, attr[:-4].lower()):
                out.append((mod, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("mod,name", _pairs())
def test_job_matches_reference_sql(spark, mod, name, scale):
    root = os.path.join(data_root(), scale)
    m = importlib.import_module(mod)
    got = getattr(m, name)(spark, root).toPandas()
    want = duck(root, getattr(m, name.upper() + "_SQL"))
    assert_same(got, want)


def test_every_module_has_reference_sql():
    assert len(_pairs()) >= 40


@pytest.mark.parametrize("model_id", [1, 2, 3])
def test_every_terms_model_matches_reference_scoring(spark, model_id):
    from riskloom.plans import scoring
    from riskloom.plans.common import scored_sql
    root = os.path.join(data_root(), "sf0.01")
    got = scoring.score_encounter_table(spark, root, model_id).toPandas()
    want = duck(root, f"""WITH {scored_sql(model_id=model_id)}
        SELECT row_id, ENCOUNTER, Risk_Score,
               CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
        FROM scored""")
    assert_same(got, want)

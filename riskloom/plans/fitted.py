"""The dashboard's views driven by a fitted, saved model, and the inputs that
such a model asks for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators import learning, patients, scenarios
from riskloom.operators.scoring import is_high_risk, score
from riskloom.plans.common import encounters
from riskloom.plans.learning import saved_tree
from riskloom.session import job_dir
from riskloom.sources import manifests
from riskloom.sources.tables import read_table


def run_views_with_fitted_model(spark: SparkSession, root: str) -> DataFrame:
    """Score each patient's latest encounter and every manual entry with the
    saved tree model.

    A fresh folder under the shared one gets the ``worklist`` (every high-risk
    encounter, highest score first) and the model's own ``importances``."""
    model, importances = saved_tree(spark, root)
    features = model.input_columns
    df = encounters(spark, root)
    types = {f.name: f.dataType for f in df.schema.fields}

    def scored(rows: DataFrame, key: str) -> DataFrame:
        return score(learning.prepare(manifests.align_features(rows, features, types, keep=(key, "row_id")), features), model)

    out = job_dir(spark, "fitted_views")
    # Sorting reads its input twice, so the scores are kept first.
    high = scored(df, "ENCOUNTER").filter(is_high_risk("Risk_Score")).select("row_id", "ENCOUNTER", "Risk_Score").checkpoint()
    high.orderBy(F.desc("Risk_Score"), "row_id").write.parquet(os.path.join(out, "worklist"))
    importances.write.parquet(os.path.join(out, "importances"))

    latest = scored(patients.latest_encounters(df, features), "patient")
    entries = scenarios.fill_scenarios(read_table(spark, root, "risk_scenarios"), scenarios.form_defaults(df))
    entered = scored(entries, "scenario_id").withColumn("row_id", F.lit(None).cast("long"))
    views = [view.select(F.lit(name).alias("view"), F.col(key).cast("string").alias("subject"), "row_id", "Risk_Score", "Risk_Label")
             for name, view, key in (("patient", latest, "patient"), ("scenario", entered, "scenario_id"))]
    return views[0].unionByName(views[1])


def infer_model_features(spark: SparkSession, root: str, manifest_id: int = 1) -> DataFrame:
    """The input columns of a saved model, read back from what was saved.

    A classifier on a manifest's features is saved as one object and as
    preprocessor and classifier apart; each form's list is then read from its
    own folder, in the order in which the model was given its features."""
    names = list(dict.fromkeys(manifests.feature_list(read_table(spark, root, "feature_manifests"), manifest_id)))
    data = learning.prepare(encounters(spark, root).filter(nan_to_null(learning.LABEL).isNotNull()), names)
    # The stages, and so the list, are the same for any rows.
    model = learning.logistic_pipeline(data, names, max_iter=5).fit(learning.bounded_sample(data, 20_000))
    out = job_dir(spark, "model_inputs")
    saved = {"whole": learning.save_model(model, os.path.join(out, "whole"), names),
             "separate": learning.save_separately(model, os.path.join(out, "separate"))}
    rows = [(form, place, name) for form, path in saved.items()
            for place, name in enumerate(learning.load_scorer(path).input_columns, start=1)]
    return spark.createDataFrame(rows, "form string, position int, feature string")

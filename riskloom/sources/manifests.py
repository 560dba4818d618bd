"""Feature manifests: ordered lists of model input names stored as CSV
lines, in three shapes -- one column with a ``features`` header, several
columns one of which is ``features``, or no header at all (first column,
with ``0`` and ``features`` lines dropped)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_feature_lists(manifests: DataFrame, table_columns: list[str] | None = None) -> DataFrame:
    """``manifest_id, position, feature[, present]`` for every manifest.

    Lines are split on commas.  When the first line has a field exactly
    ``features`` it is a header and later lines give the field at that
    position; otherwise every line gives its first field, dropping ``0``
    and ``features``.  Empty names are dropped; names are kept as written.
    ``present`` says whether ``table_columns`` holds the name exactly."""
    lines = (manifests.dropDuplicates(["manifest_id", "line_no"])
             .withColumn("fields", F.split("line", ",", -1)))
    first = (lines.groupBy("manifest_id")
             .agg(F.min_by("fields", "line_no").alias("first_fields"),
                  F.min("line_no").alias("first_no"))
             .withColumn("hdr", F.array_position("first_fields", F.lit("features")).cast("int")))
    joined = lines.join(first, "manifest_id")
    has_header = F.col("hdr") > 0
    name = F.when(has_header & (F.col("line_no") > F.col("first_no")),
                  F.element_at("fields", F.col("hdr")))
    name = F.when(~has_header, F.element_at("fields", 1)).otherwise(name)
    keep = (F.col("feature").isNotNull() & (F.col("feature") != "") &
            (has_header | ~F.col("feature").isin("0", "features")))
    named = joined.withColumn("feature", name).filter(keep)
    # A manifest lists one model's inputs, so each window holds a bounded list.
    w = Window.partitionBy("manifest_id").orderBy("line_no")
    out = named.select("manifest_id", F.row_number().over(w).cast("int").alias("position"),
                       "feature")
    if table_columns is not None:
        cols = manifests.sparkSession.createDataFrame([(c,) for c in table_columns], "feature string")
        cols = cols.withColumn("present", F.lit(True))
        out = (out.join(F.broadcast(cols), "feature", "left")
               .select("manifest_id", "position", "feature",
                       F.coalesce("present", F.lit(False)).alias("present")))
    return out.orderBy("manifest_id", "position")


def feature_list(manifests: DataFrame, manifest_id: int, bound: int = 100_000) -> list[str]:
    """The ordered names of one manifest (collected: a model's input list)."""
    rows = (resolve_feature_lists(manifests.filter(F.col("manifest_id") == manifest_id))
            .limit(bound + 1).collect())
    if len(rows) > bound:
        raise ValueError("manifest too long")
    return [r.feature for r in sorted(rows, key=lambda r: r.position)]


class MissingFeaturesError(ValueError):
    """The table lacks model inputs named by the feature list."""


def select_features(df: DataFrame, features: list[str], keep=("row_id",)) -> DataFrame:
    """Project ``keep`` then the features in list order, unchanged; raise
    naming every feature the table lacks."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise MissingFeaturesError("table lacks features: " + ", ".join(missing))
    return df.select(*keep, *features)


def align_features(df: DataFrame, features: list[str], types: dict | None = None,
                   keep=("row_id",)) -> DataFrame:
    """Conform partial records to a feature list: absent features become
    typed nulls and columns outside the list (and ``keep``) are dropped."""
    types = types or {}
    cols = [F.col(f) if f in df.columns else F.lit(None).cast(types.get(f, "string")).alias(f)
            for f in features]
    return df.select(*[k for k in keep if k in df.columns], *cols)


# Columns never used as model inputs when the feature list falls back to
# the table itself: keys, the raw start time, the outcome and derived columns.
NON_FEATURES = ("row_id", "PATIENT", "ENCOUNTER", "START", "START_DT", "READMISSION_30",
                "Risk_Score", "Risk_Label", "Age_Group")


def resolve_features(features: list[str] | None = None, model=None,
                     df: DataFrame | None = None) -> list[str]:
    """The model input list: a manifest's names when given, else the
    model's own input columns, else the table's columns without keys,
    outcome and derived columns.  Raises when none is available."""
    if features:
        return list(features)
    if model is not None:
        cols = list(getattr(model, "input_columns", []) or [])
        if cols:
            return cols
    if df is not None:
        return [c for c in df.columns if c not in NON_FEATURES]
    raise ValueError("no feature list: give a manifest, a model or a table")

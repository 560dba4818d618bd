"""Feature importance: permutation importance (AUC lost when one input is
shuffled) and a model's own importances, with the location exclusion and
top-k report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import clean_outcome
from riskloom.operators.evaluation import roc_auc
from riskloom.operators.scoring import TermsScorer, pipeline_stages
from riskloom.operators.trees import encoded_inputs
from riskloom.session import shared_dir

# Location inputs hidden from importance reports (matched anywhere in the
# name, ignoring case -- so ETHNICITY, which contains "city", goes too).
LOCATION_PATTERN = r"(?i)(city|zip)"


def rank_report(imp: DataFrame, top: int = 20, exclude: str | None = LOCATION_PATTERN) -> DataFrame:
    """Drop excluded names (a null name is kept), then keep the ``top``
    highest Importance, ties by Feature ascending; no renormalising."""
    if exclude:
        imp = imp.filter(~F.coalesce(F.col("Feature").rlike(exclude), F.lit(False)))
    return imp.orderBy(F.desc("Importance"), F.asc("Feature")).limit(top)


def _permuted(df: DataFrame, cols: list[str], key: str, repeats: int, seed: int) -> DataFrame:
    """Each row once per repeat, with ``_next`` holding ``cols`` of the next
    row in md5('<seed>:<repeat>:<key>') order (the last row takes the
    first's).

    The hash is spread evenly, so its first three digits cut that order into
    stretches of about equal size.  Rows are shuffled once, by stretch; the last
    row of one takes the first of the next from a table of first rows.  A row
    moves with its key and is hashed again there: hashes don't compress."""
    reps = df.withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("_r").cast("string"), F.lit(":"),
                       F.col(key).cast("string")))
    stretch = F.coalesce(F.conv(F.substring(h, 1, 3), 16, 10).cast("int"), F.lit(-1))  # rows without a key come first
    place = {"_part": stretch, "_h": F.unhex(h)}  # bytes: in the same order as the text, at half its size
    values = F.struct(*cols)
    order = Window.partitionBy("_r").orderBy("_part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = (reps.withColumns(place).groupBy("_r", "_part").agg(F.min_by(values, F.struct("_h", *cols)).alias("_first"))
              .select("_r", "_part", F.coalesce(F.lead("_first").over(order), F.first("_first").over(whole)).alias("_after")))
    within = Window.partitionBy("_r", "_part").orderBy("_h", *cols)
    # Column by column, as the sort would hold a struct beside the columns that it copies.
    following = F.when(F.lead(F.lit(True)).over(within), F.struct(*[F.lead(c).over(within).alias(c) for c in cols]))
    return (reps.repartition("_r", stretch).withColumns(place)
            .withColumn("_next", following).join(F.broadcast(firsts), ["_r", "_part"])
            .withColumn("_next", F.coalesce("_next", "_after")).drop("_part", "_h", "_after"))


def permutation_importance(df: DataFrame, scorer, features: list[str],
                           label: str = "READMISSION_30", key: str = "row_id",
                           repeats: int = 8, seed: int = 42) -> DataFrame:
    """Mean and population standard deviation over repeats of
    AUC(unchanged) - AUC(feature moved to the next row's value), for every
    feature.  Features the model does not read score exactly 0.

    A :class:`TermsScorer` rescoring is one expression per feature over the
    permuted rows; any other scorer gets one variant table per feature
    passed through its ``transform``."""
    spark = df.sparkSession
    used = [f for f in features if f in scorer.input_columns]
    unused = [f for f in features if f not in used]
    base_cols = [c for c in dict.fromkeys([key, label, *scorer.input_columns]) if c in df.columns]
    base = df.select(*base_cols)
    rows = []
    if used:
        perm = _permuted(base, used, key, repeats, seed)
        y = clean_outcome(label).alias("_y")
        # A number stands for a feature's repeat, as every score carries it through
        # several shuffles.  The unchanged table is one more group (-1), so a
        # single grouped AUC serves the baseline and every variant.
        unchanged = scorer.transform(base).select(F.lit(-1).alias("_g"), y, "Risk_Score")
        if isinstance(scorer, TermsScorer):
            variants = perm.select(y, F.inline(F.array(*[
                F.struct((F.lit(i * repeats) + F.col("_r")).alias("_g"),
                         scorer.score_expr(perm.columns, {f: F.col("_next")[f]}).alias("Risk_Score"))
                for i, f in enumerate(used)])))
        else:
            shared_dir(spark)  # checkpoints need the shared folder configured
            perm = perm.checkpoint()  # read once for every feature
            parts = [scorer.transform(perm.withColumn(f, F.col("_next")[f]))
                     .select(y, (F.lit(i * repeats) + F.col("_r")).alias("_g"), "Risk_Score") for i, f in enumerate(used)]
            variants = parts[0]
            for p in parts[1:]:
                variants = variants.unionByName(p)
        aucs = roc_auc(variants.unionByName(unchanged.select(*variants.columns)), "Risk_Score", "_y",
                       by=["_g"])
        # One number: the AUC of the unchanged table.
        base_auc = aucs.filter(F.col("_g") == -1).first()["auc"]
        feature = F.element_at(F.array(*map(F.lit, used)), F.floor(F.col("_g") / repeats).cast("int") + 1)
        per_repeat = aucs.filter(F.col("_g") >= 0).withColumn("Feature", feature)
        imp = (per_repeat.withColumn("d", F.lit(base_auc).cast("double") - F.col("auc"))
               .groupBy("Feature").agg(F.avg("d").alias("Importance"),
                                       F.stddev_pop("d").alias("Std")))
        rows.append(imp)
    if unused:
        rows.append(spark.createDataFrame([(f, 0.0, 0.0) for f in unused],
                                          "Feature string, Importance double, Std double"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def native_importance(model, names: list[str] | None = None) -> DataFrame | None:
    """A tree model's own importances, one row per encoded input, named
    from the assembled vector's metadata; ``None`` for a model without
    importances.  Inputs without a name are called f0, f1, ... by position."""
    from pyspark.sql import SparkSession
    stages = list(pipeline_stages(model))
    clf = next((s for s in reversed(stages) if hasattr(s, "featureImportances")), None)
    if clf is None:
        return None
    values = clf.featureImportances.toArray().tolist()
    names = list(names or [])
    names = [names[i] if i < len(names) and names[i] else f"f{i}" for i in range(len(values))]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)],
                                 "Feature string, Importance double")


def own_importance(scorer) -> DataFrame | None:
    """The importances of a scorer's fitted trees by table column; None for any
    other model."""
    model = getattr(scorer, "model", None)
    if native_importance(model) is None:
        return None
    return native_importance(model, [i.column for i in encoded_inputs(model)])

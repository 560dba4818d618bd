"""Manual-entry support: form choice lists and defaults from the encounter
population, scoring of hand-entered what-if records, and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clinical import PERMITTED_BOUNDS
from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import strip_ws
from riskloom.operators.ordered import ordered_scan
from riskloom.operators.stats import collect_small, exact_medians

NUMERIC_FIELDS = list(PERMITTED_BOUNDS)
TEXT_FIELDS = ["GENDER", "RACE", "Smoking_Status", "DESCRIPTION", "REASONDESCRIPTION", "CITY"]


def numeric_defaults(df: DataFrame, bounds=PERMITTED_BOUNDS) -> DataFrame:
    """``field, default_value``: exact median of each entry field over the
    population, or the midpoint of its permitted bounds when the field has
    no value (or the table lacks it)."""
    spark = df.sparkSession
    present = [c for c in bounds if c in df.columns]
    rows = [(c, float(lo + hi) / 2.0, i) for i, (c, (lo, hi)) in enumerate(bounds.items())]
    spine = spark.createDataFrame(rows, "field string, midpoint double, pos int")
    if not present:
        return spine.select("field", F.col("midpoint").alias("default_value"))
    med = exact_medians(df, present).withColumnRenamed("feature", "field")
    return (spine.join(F.broadcast(med), "field", "left")
            .select("field", F.coalesce("median", "midpoint").alias("default_value"), "pos")
            .orderBy("pos").drop("pos"))


def approx_numeric_defaults(df: DataFrame, bounds=PERMITTED_BOUNDS,
                            accuracy: int = 100_000) -> DataFrame:
    """Like :func:`numeric_defaults` with ``percentile_approx`` medians
    (bounded memory; rank error about n/accuracy)."""
    spark = df.sparkSession
    rows = [(c, float(lo + hi) / 2.0, i) for i, (c, (lo, hi)) in enumerate(bounds.items())]
    spine = spark.createDataFrame(rows, "field string, midpoint double, pos int")
    present = [c for c in bounds if c in df.columns]
    if not present:
        return spine.select("field", F.col("midpoint").alias("default_value"))
    items = F.array(*[F.struct(F.lit(c).alias("field"), nan_to_null(c).alias("v")) for c in present])
    med = (df.select(F.inline(items)).filter(F.col("v").isNotNull())
           .groupBy("field").agg(F.percentile_approx("v", 0.5, accuracy).alias("median")))
    return (spine.join(F.broadcast(med), "field", "left")
            .select("field", F.coalesce("median", "midpoint").alias("default_value"), "pos")
            .orderBy("pos").drop("pos"))


def category_options(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """``field, position, option``: sorted distinct trimmed values of each
    entry category (case kept); a field with no value gives one empty
    option.  Positions come from an ordered scan, so a field with very many
    distinct values is still split across tasks."""
    spark = df.sparkSession
    present = [c for c in fields if c in df.columns]
    items = F.array(*[F.struct(F.lit(c).alias("field"), strip_ws(c).alias("option"))
                      for c in present])
    opts = (df.select(F.inline(items)).filter(F.col("option").isNotNull()).distinct())
    ranked = ordered_scan(opts, ["field"], [F.col("option").asc()], position="position")
    order = spark.createDataFrame([(c, i) for i, c in enumerate(fields)], "field string, fpos int")
    empty = (order.join(ranked.select("field").distinct(), "field", "left_anti")
             .select("field", F.lit(1).cast("long").alias("position"), F.lit("").alias("option")))
    out = ranked.select("field", "position", "option").unionByName(empty)
    return (out.join(F.broadcast(order), "field")
            .select("field", F.col("position").cast("int").alias("position"), "option", "fpos")
            .orderBy("fpos", "position").drop("fpos"))


def form_defaults(population: DataFrame) -> dict:
    """Default of every entry field for an unset value: the exact median of
    a numeric field, the smallest distinct trimmed value of a text field.
    One value per field, collected (a bound of 14 values)."""
    nums = [c for c in NUMERIC_FIELDS if c in population.columns]
    texts = [c for c in TEXT_FIELDS if c in population.columns]
    out = {}
    if nums:
        out.update(collect_small(exact_medians(population, nums), "feature", "median", len(nums)))
    if texts:
        mins = population.agg(*[F.min(strip_ws(c)).alias(c) for c in texts]).collect()[0]
        out.update({c: mins[c] for c in texts})
    return out


def fill_scenarios(scenarios: DataFrame, defaults: dict) -> DataFrame:
    """Unset (null or NaN) entry fields take their default; set values are
    used as given, even when out of bounds."""
    cols = {}
    for c in NUMERIC_FIELDS:
        if c in scenarios.columns:
            cols[c] = F.coalesce(nan_to_null(c), F.lit(defaults.get(c)).cast("double"))
        else:
            cols[c] = F.lit(defaults.get(c)).cast("double")
    for c in TEXT_FIELDS:
        base = F.col(c) if c in scenarios.columns else F.lit(None).cast("string")
        cols[c] = F.coalesce(base, F.lit(defaults.get(c)).cast("string"))
    return scenarios.withColumns(cols)


def validate_scenarios(scenarios: DataFrame, options: DataFrame, bounds=PERMITTED_BOUNDS) -> DataFrame:
    """Per scenario: set numbers outside permitted bounds, and set text
    values (trimmed) that are not among the population's options.

    Unknown-value checks are one left join of the scenarios' (field, value)
    pairs against the distinct options -- no per-row lookups."""
    viol = []
    for c, (lo, hi) in bounds.items():
        if c in scenarios.columns:
            v = nan_to_null(c)
            viol.append(F.when((v < lo) | (v > hi), F.lit(c)))
    base = scenarios.select(
        "scenario_id",
        F.filter(F.array(*viol), lambda x: x.isNotNull()).alias("violated_fields"))
    present = [c for c in TEXT_FIELDS if c in scenarios.columns]
    pos = {c: i for i, c in enumerate(TEXT_FIELDS)}
    items = F.array(*[F.struct(F.lit(c).alias("field"), F.lit(pos[c]).alias("fpos"),
                               strip_ws(c).alias("option")) for c in present])
    entries = scenarios.select("scenario_id", F.inline(items)).filter(F.col("option").isNotNull())
    known = options.select("field", "option").distinct().withColumn("_known", F.lit(True))
    unknown = (entries.join(known, ["field", "option"], "left")
               .filter(F.col("_known").isNull())
               .groupBy("scenario_id")
               .agg(F.array_sort(F.collect_list(F.struct("fpos", "field"))).alias("_u")))
    out = base.join(unknown, "scenario_id", "left")
    return out.select(
        "scenario_id", F.size("violated_fields").cast("int").alias("violations"),
        "violated_fields",
        F.coalesce(F.transform("_u", lambda s: s["field"]),
                   F.array().cast("array<string>")).alias("unknown_fields"))

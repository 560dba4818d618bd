"""Local explanations of single risk scores by perturbation.

For each encounter and each model input, ``samples`` perturbed copies of
the row replace that input with a value taken from the imputed background
sample (numbers) or from the category dictionary (text); the explanation
of the input is how far the score moves on average.  What each replacement
adds to the linear predictor is worked out once and held as a small array,
so the copies are averaged inside the row and no encounter is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import real_id
from riskloom.functions.timeparse import parse_start
from riskloom.operators.ordered import ordered_scan
from riskloom.operators.scoring import TermsScorer, is_high_risk


def replacement_parts(scorer: TermsScorer, inputs: list[str], background: DataFrame,
                      dictionary: DataFrame, key: str) -> DataFrame:
    """One row with an array per input: the parts of the linear predictor
    that its replacement values give, in a fixed order."""
    def listed(order: str, part: Column, wanted: Column) -> Column:
        found = F.collect_list(F.when(wanted, F.struct(F.col(order), part.alias("part"))))
        return F.transform(F.array_sort(found), lambda x: x["part"])

    # Feature names of the dictionary: one per text input.
    text = {r.feature for r in dictionary.select("feature").distinct().collect()}
    numbers = background.agg(F.count(F.lit(1)).alias("_rows"), *[
        listed(key, scorer.contribution(c, F.col(c)), F.lit(True)).alias(f"_parts_{c}")
        for c in inputs if c not in text])
    levels = dictionary.agg(F.count(F.lit(1)).alias("_levels"), *[
        listed("rank", scorer.contribution(c, F.col("value")), F.col("feature") == c).alias(f"_parts_{c}")
        for c in inputs if c in text])
    return numbers.crossJoin(levels).drop("_rows", "_levels")  # one row each


def local_explanations(df: DataFrame, scorer: TermsScorer, background: DataFrame,
                       dictionary: DataFrame, samples: int = 32, seed: int = 42,
                       key: str = "row_id") -> DataFrame:
    """Per encounter and model input: ``effect`` = score minus the mean
    score of the perturbed copies, and ``rank`` by absolute effect.

    ``background`` and ``dictionary`` are samples of a fixed size.  An input
    without any replacement value keeps its own, with an effect of zero."""
    inputs = [c for c in scorer.input_columns if c in df.columns]
    parts = replacement_parts(scorer, inputs, background, dictionary, key)
    # Broadcast: a single row of arrays of bounded length.
    rows = (df.select(key, *inputs).crossJoin(F.broadcast(parts))
            .withColumn("_z", scorer.linear_predictor(inputs))
            .withColumn("Risk_Score", scorer.score_expr(inputs))
            .withColumn("_draws", F.transform(F.sequence(F.lit(0), F.lit(samples - 1)),
                                              lambda j: F.xxhash64(F.lit(seed), F.col(key), j))))
    effects = []
    for c in inputs:
        held, own = F.col(f"_parts_{c}"), scorer.contribution(c, F.col(c))
        others = F.col("_z") - own
        choices = F.greatest(F.size(held), F.lit(1))
        moved = F.aggregate("_draws", F.lit(0.0), lambda total, draw: total + 1 / (
            1 + F.exp(-(others + F.coalesce(F.get(held, F.pmod(draw, choices).cast("int")), own)))))
        effects.append(F.struct(F.lit(c).alias("Feature"), (moved / samples).alias("perturbed_mean")))
    effect = F.col("Risk_Score") - F.col("e.perturbed_mean")
    ranked = F.array_sort(F.transform(F.array(*effects), lambda e: F.struct(
        (-F.abs(F.col("Risk_Score") - e["perturbed_mean"])).alias("order"), e["Feature"].alias("Feature"),
        e["perturbed_mean"].alias("perturbed_mean"))))
    return (rows.select(key, "Risk_Score", F.posexplode(ranked).alias("place", "e"))
            .select(key, "e.Feature", "Risk_Score", "e.perturbed_mean", effect.alias("effect"),
                    (F.col("place") + 1).cast("int").alias("rank")))


def rises_to_high_risk(df: DataFrame, scorer: TermsScorer) -> DataFrame:
    """Patients whose latest encounter is high risk and whose previous one was
    not, with what each model input added to the linear predictor.

    Encounters without a real patient or a readable START take no part, nor do
    patients whose previous encounter has no score.  The changes of a patient
    add up to the rise of the linear predictor."""
    inputs = scorer.input_columns
    parts = F.array(*[scorer.contribution(c, F.col(c) if c in df.columns else None) for c in inputs])
    visits = df.select(real_id("PATIENT").alias("patient"), parse_start("START").alias("at"), "row_id",
                       scorer.score_expr(df.columns).alias("score"), parts.alias("parts")).dropna(subset=["patient", "at"])
    in_order = ordered_scan(visits, ["patient"], [F.col("at").asc(), F.col("row_id").asc()], position=None,
                            lag_cols=["row_id", "score", "parts"])
    latest = in_order.groupBy("patient").agg(
        F.max_by(F.struct("row_id", "score", "parts", "_prev"), F.struct("at", "row_id")).alias("last"))
    risen = latest.filter(is_high_risk("last.score") & F.col("last._prev.score").isNotNull() & ~is_high_risk("last._prev.score"))
    names = F.array(*map(F.lit, inputs))
    return (risen.select("patient", F.col("last._prev.row_id").alias("previous_row_id"), F.col("last.row_id").alias("latest_row_id"),
                         F.inline(F.arrays_zip(names.alias("term"), F.col("last._prev.parts").alias("before"),
                                               F.col("last.parts").alias("after"))).alias("term", "before", "after"))
            .select("patient", "term", "previous_row_id", "latest_row_id", "before", "after",
                    (F.col("after") - F.col("before")).alias("change")))

"""Compare several models on the same rows, with the error of a gain in AUC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.calibration import rounded
from riskloom.operators.ordered import ordered_scan
from riskloom.operators.scoring import is_high_risk


def _variance(rows: Column, total: Column, squares: Column) -> Column:
    """Sample variance from counted values; null for fewer than two."""
    return F.when(rows > 1, F.greatest(squares - total * total / rows, F.lit(0.0)) / (rows - 1))


def compare_models(df: DataFrame, scores: dict[int, str], reference: int, outcome: str = "READMISSION_30") -> DataFrame:
    """One row per model on the rows that have an outcome and every score.

    ``scores`` maps a model's id to its score column.  ``auc_gain`` is over the
    ``reference`` model, and ``gain_error`` its standard error for scores of the
    same rows (DeLong's method).  It needs, for each row, the share of the other
    class that scores lower or higher; rows are counted by their pair of scores
    first, and shares looked up per distinct score."""
    known = df.select(nan_to_null(outcome).alias("y"), *[rounded(c).alias(f"s{m}") for m, c in scores.items()]).dropna()
    pairs = (known.select("y", F.col(f"s{reference}").alias("s_ref"), F.inline(F.array(*[
        F.struct(F.lit(m).cast("long").alias("model_id"), F.col(f"s{m}").alias("s")) for m in scores])))
        .groupBy("model_id", "s", "s_ref", "y").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    counts = pairs.groupBy("model_id", "s").agg(*[
        F.sum(F.when(F.col("y") == y, F.col("rows")).otherwise(0)).alias(n) for n, y in (("p", 1), ("n", 0))])
    line = ordered_scan(counts, ["model_id"], [F.col("s").asc()], position=None, running_sums={"p_to": F.col("p"), "n_to": F.col("n")})
    totals = pairs.filter(F.col("model_id") == reference).agg(
        *[F.sum(F.when(F.col("y") == y, F.col("rows")).otherwise(0)).alias(n) for n, y in (("all_p", 1), ("all_n", 0))])
    # One row of totals, so the cross join only adds columns.
    shares = line.crossJoin(F.broadcast(totals)).select(
        "model_id", "s", ((F.col("n_to") - F.col("n") / 2) / F.nullif("all_n", F.lit(0))).alias("lower"),
        ((F.col("all_p") - F.col("p_to") + F.col("p") / 2) / F.nullif("all_p", F.lit(0))).alias("higher")).checkpoint()
    of_reference = shares.filter(F.col("model_id") == reference).select(
        F.col("s").alias("s_ref"), F.col("lower").alias("lower_ref"), F.col("higher").alias("higher_ref"))
    rows, won = F.col("rows"), F.when(F.col("y") == 1, F.col("lower")).otherwise(F.col("higher"))
    gain = won - F.when(F.col("y") == 1, F.col("lower_ref")).otherwise(F.col("higher_ref"))
    sums = [F.sum(F.when(F.col("y") == y, value)).alias(name + str(y)) for y in (0, 1) for name, value in (
        ("rows", rows), ("won", rows * won), ("gain", rows * gain), ("squares", rows * gain * gain))]
    high, high_ref = is_high_risk("s"), is_high_risk("s_ref")
    found = pairs.join(shares, ["model_id", "s"]).join(of_reference, "s_ref").groupBy("model_id").agg(
        F.sum("rows").alias("rows"), (F.sum(rows * (F.col("s") - F.col("y")) ** 2) / F.sum("rows")).alias("brier"),
        F.sum(F.when(high, rows).otherwise(0)).alias("high_risk"),
        F.sum(F.when(high != high_ref, rows).otherwise(0)).alias("relabelled"), *sums)
    error = F.sqrt(sum(_variance(F.col(f"rows{y}"), F.col(f"gain{y}"), F.col(f"squares{y}")) / F.col(f"rows{y}") for y in (0, 1)))
    both = F.col("rows0").isNotNull()
    models = df.sparkSession.createDataFrame([(m,) for m in scores], "model_id long")
    return (models.join(found, "model_id", "left").fillna(0, ["rows", "high_risk", "relabelled"])
            .select("model_id", "rows", F.when(both, F.col("won1") / F.col("rows1")).alias("auc"), "brier", "high_risk", "relabelled",
                    F.when(both, F.col("gain1") / F.col("rows1")).alias("auc_gain"), error.alias("gain_error")))

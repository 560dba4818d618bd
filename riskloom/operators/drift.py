"""How far two tables differ in the distribution of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.ordered import ordered_scan
from riskloom.session import shared_dir


def input_drift(one: DataFrame, other: DataFrame, features: list[str]) -> DataFrame:
    """``feature, one_missing, other_missing, distance`` for every feature.

    The shares of missing (null or NaN) values are null for an empty table.
    ``distance`` goes from 0 (same distribution) to 1 (nothing in common): for
    numbers the largest difference between the shares of values up to some
    number, for text half the summed differences of the values' shares.  It is
    null if a table has no value.

    Values are counted per distinct value before they are moved, so a frequent
    one costs a row per task.  The counts are checkpointed to the shared folder,
    as shares, numbers and texts each read them: the tables are read once."""
    shared_dir(one.sparkSession)  # checkpoints need the shared folder configured
    numeric = {f.name for f in one.schema.fields if isinstance(f.dataType, T.NumericType)}
    items = F.array(*[F.struct(
        F.lit(f).alias("feature"), (nan_to_null(f) if f in numeric else F.lit(None).cast("double")).alias("number"),
        (F.lit(None) if f in numeric else F.col(f)).cast("string").alias("text")) for f in features])
    values = (one.select(F.inline(items)).withColumn("first", F.lit(True))
              .unionByName(other.select(F.inline(items)).withColumn("first", F.lit(False))))
    counts = values.groupBy("feature", "number", "text").agg(F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b")).checkpoint()
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), F.coalesce(F.sum(F.when(present, F.col("a"))), F.lit(0)).alias("in_a"),
        F.coalesce(F.sum(F.when(present, F.col("b"))), F.lit(0)).alias("in_b"))
    up_to = ordered_scan(counts.filter("number is not null"), ["feature"], [F.col("number").asc()], position=None,
                         running_sums={"up_to_a": F.col("a"), "up_to_b": F.col("b")})
    # Broadcast: one row per feature.
    totals = F.broadcast(totals)
    apart = F.abs(F.try_divide("up_to_a", "in_a") - F.try_divide("up_to_b", "in_b"))
    by_number = up_to.join(totals, "feature").groupBy("feature").agg(F.max(apart).alias("distance"))
    apart = F.abs(F.try_divide("a", "in_a") - F.try_divide("b", "in_b"))
    by_text = (counts.filter("text is not null").join(totals, "feature")
               .groupBy("feature").agg((F.sum(apart) / 2).alias("distance")))
    spine = one.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return spine.join(totals, "feature", "left").join(by_number.unionByName(by_text), "feature", "left").select(
        "feature", (1 - F.try_divide("in_a", "rows_a")).alias("one_missing"),
        (1 - F.try_divide("in_b", "rows_b")).alias("other_missing"), "distance")

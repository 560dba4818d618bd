"""Approximate aggregates with stated error bounds and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import real_id


def approx_distinct_patients(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct real patients (relative standard
    deviation ``rsd``), with placeholders and missing ids left out."""
    return df.agg(F.approx_count_distinct(real_id("PATIENT"), rsd).cast("long").alias("patients"))


def approx_top_conditions(df: DataFrame, k: int = 10, counters: int = 3000) -> DataFrame:
    """The ``k`` most frequent conditions as estimated by a frequency sketch
    of ``counters`` values, then the exact frequency and readmission rate of
    just those ``k`` (a second pass filtered by at most ``k`` values)."""
    known = df.filter(F.col("DESCRIPTION").isNotNull())
    found = known.agg(F.expr(f"approx_top_k(DESCRIPTION, {int(k)}, {int(counters)})").alias("top")).first()["top"]
    top = [r["item"] for r in found or []]
    if not top:
        return df.sparkSession.createDataFrame(
            [], "DESCRIPTION string, encounters long, readmission_rate double")
    return (df.filter(F.col("DESCRIPTION").isin(*top))
            .groupBy("DESCRIPTION")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.avg(nan_to_null("READMISSION_30")).alias("readmission_rate"))
            .orderBy(F.desc("encounters"), F.asc("DESCRIPTION")))

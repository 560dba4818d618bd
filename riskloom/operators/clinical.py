"""Clinical range checks: hemoglobin and vital-sign flags, permitted
bounds, and their profiles.  All are projections or one global aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clinical import (HEMOGLOBIN_RANGES, PERMITTED_BOUNDS, VITAL_RANGES,
                                         bound_violations, hemoglobin_group, hemoglobin_range,
                                         range_flag)
from riskloom.functions.numeric import nan_to_null

VITAL_FLAG_COLUMNS = {
    "BMI": "bmi_flag",
    "Systolic_BP": "systolic_flag",
    "Diastolic_BP": "diastolic_flag",
    "Heart_Rate": "heart_rate_flag",
    "Respiratory_Rate": "respiratory_flag",
}


def flag_hemoglobin(df: DataFrame) -> DataFrame:
    """Adds the gender's normal hemoglobin range and a low/within/high flag
    (null flag for a missing value)."""
    low, high = hemoglobin_range("GENDER")
    return (df.withColumn("hb_normal_low", low)
            .withColumn("hb_normal_high", high)
            .withColumn("hb_flag", range_flag(F.col("Hemoglobin"), F.col("hb_normal_low"),
                                              F.col("hb_normal_high"), "low", "within", "high")))


def flag_vitals(df: DataFrame, ranges=VITAL_RANGES) -> DataFrame:
    """Adds below/within/above flags for BMI, blood pressures, heart rate
    and respiratory rate."""
    return df.withColumns({VITAL_FLAG_COLUMNS.get(c, f"{c}_flag"): range_flag(F.col(c), lo, hi)
                           for c, (lo, hi) in ranges.items()})


def validate_bounds(df: DataFrame, bounds=PERMITTED_BOUNDS) -> DataFrame:
    """Adds ``violated_fields`` (fields outside their permitted bounds, in
    bounds order) and ``violations`` (its length)."""
    arr = bound_violations(bounds, present=set(df.columns))
    return (df.withColumn("violated_fields", arr)
            .withColumn("violations", F.size("violated_fields").cast("int")))


def bound_violation_summary(df: DataFrame, bounds=PERMITTED_BOUNDS) -> DataFrame:
    """Per field: present, missing, below-minimum and above-maximum counts,
    from one global aggregate."""
    aggs, rows = [], []
    for i, (name, (lo, hi)) in enumerate(bounds.items()):
        v = nan_to_null(name)
        aggs += [F.count(v).alias(f"p{i}"), F.count_if(v.isNull()).alias(f"m{i}"),
                 F.count_if(v < lo).alias(f"b{i}"), F.count_if(v > hi).alias(f"a{i}")]
        rows.append(F.struct(F.lit(name).alias("field"), F.col(f"p{i}").alias("present"),
                             F.col(f"m{i}").alias("missing"), F.col(f"b{i}").alias("below"),
                             F.col(f"a{i}").alias("above")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


_FLAGS = ("below", "within", "above", "missing")


def vitals_flag_summary(df: DataFrame, ranges=VITAL_RANGES) -> DataFrame:
    """Encounters per vital sign and flag (below, within, above, missing);
    all twenty combinations appear."""
    aggs, rows = [], []
    for i, (name, (lo, hi)) in enumerate(ranges.items()):
        flag = F.coalesce(range_flag(F.col(name), lo, hi), F.lit("missing"))
        for j, f in enumerate(_FLAGS):
            aggs.append(F.count_if(flag == f).alias(f"c{i}_{j}"))
            rows.append(F.struct(F.lit(name).alias("field"), F.lit(f).alias("flag"),
                                 F.col(f"c{i}_{j}").alias("encounters")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def hemoglobin_flag_summary(df: DataFrame) -> DataFrame:
    """Encounters per gender range group and hemoglobin flag (low, within,
    high, missing); all twelve combinations appear."""
    flagged = flag_hemoglobin(df).select(
        hemoglobin_group("GENDER").alias("g"),
        F.coalesce(F.col("hb_flag"), F.lit("missing")).alias("f"))
    aggs, rows = [], []
    for i, grp in enumerate(HEMOGLOBIN_RANGES):
        for j, f in enumerate(("low", "within", "high", "missing")):
            aggs.append(F.count_if((F.col("g") == grp) & (F.col("f") == f)).alias(f"c{i}_{j}"))
            rows.append(F.struct(F.lit(grp).alias("range_group"), F.lit(f).alias("flag"),
                                 F.col(f"c{i}_{j}").alias("encounters")))
    return flagged.agg(*aggs).select(F.inline(F.array(*rows)))

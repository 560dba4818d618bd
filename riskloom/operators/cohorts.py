"""Cohort aggregates behind the headline cards and the insight charts.

Every operator here is one partial/final aggregate (map-side combine), so
the shuffle carries at most one row per group per task.  Grouped results
leave out a null key and means skip null (and NaN) values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clinical import AGE_BANDS, age_band
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.scoring import HIGH, LOW, HIGH_RISK_THRESHOLD, is_high_risk

OUTCOME = "READMISSION_30"


def _mean_or_null(df: DataFrame, column: str) -> Column:
    if column in df.columns:
        return F.avg(nan_to_null(column))
    return F.lit(None).cast("double")


def cohort_kpis(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """One row: encounters, high-risk encounters, readmission rate in
    percent and mean length of stay, over a scored table (``Risk_Score``).
    A mean is null when its column is absent or holds no value."""
    return df.agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(is_high_risk("Risk_Score", threshold)).alias("high_risk_encounters"),
        (F.lit(100.0) * _mean_or_null(df, OUTCOME)).alias("readmission_rate_pct"),
        _mean_or_null(df, "LOS").alias("mean_los"),
    )


def risk_distribution(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Encounters per risk label: always two rows, High then Low."""
    high = is_high_risk("Risk_Score", threshold)
    counts = df.agg(F.count_if(high).alias("h"), F.count_if(~high).alias("l"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(HIGH).alias("Risk_Level"), F.col("h").alias("Count")),
        F.struct(F.lit(LOW).alias("Risk_Level"), F.col("l").alias("Count")))))


def readmission_by_age_group(df: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Mean outcome per age band; every band appears, in order, with a null
    rate when it is empty.  One global aggregate, then one row per band."""
    band = age_band("AGE", bands)
    y = nan_to_null(OUTCOME)
    aggs = [F.avg(F.when(band == label, y)).alias(f"b{i}")
            for i, (_lo, _hi, label) in enumerate(bands, start=1)]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("Age_Group"), F.lit(i).alias("band_order"),
                 F.col(f"b{i}").alias("readmission_rate"))
        for i, (_lo, _hi, label) in enumerate(bands, start=1)])))


def readmission_by(df: DataFrame, key: str) -> DataFrame:
    """Mean outcome per raw (untrimmed, case-sensitive) value of ``key``;
    null keys are left out.  Sorted by key."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.avg(nan_to_null(OUTCOME)).alias("readmission_rate"))
            .orderBy(key))


def readmission_by_top_conditions(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw conditions (ties to the smaller name) with
    their frequency and mean outcome.  One aggregate, then a top-k."""
    return (df.filter(F.col("DESCRIPTION").isNotNull())
            .groupBy("DESCRIPTION")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.avg(nan_to_null(OUTCOME)).alias("readmission_rate"))
            .orderBy(F.desc("encounters"), F.asc("DESCRIPTION"))
            .limit(k))


def high_risk_rate_by_age_group(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD,
                                bands=AGE_BANDS) -> DataFrame:
    """Share of encounters called high risk per age band; all bands."""
    band = age_band("AGE", bands)
    high = is_high_risk("Risk_Score", threshold)
    aggs = []
    for i, (_lo, _hi, label) in enumerate(bands, start=1):
        aggs.append(F.count_if(band == label).alias(f"n{i}"))
        aggs.append(F.count_if((band == label) & high).alias(f"h{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("Age_Group"),
                 F.col(f"n{i}").alias("encounters"),
                 F.col(f"h{i}").alias("high_risk"),
                 F.when(F.col(f"n{i}") > 0,
                        F.col(f"h{i}") / F.col(f"n{i}")).alias("high_risk_share"))
        for i, (_lo, _hi, label) in enumerate(bands, start=1)])))


def score_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Scores in ``bins`` equal-width bins over [0, 1]; bin b holds
    [b/bins, (b+1)/bins) and the last bin also holds 1.0.  Every bin
    appears.  ``readmitted`` counts outcome 1 in the bin."""
    spark: SparkSession = df.sparkSession
    s = nan_to_null("Risk_Score")
    raw = F.floor(s * bins).cast("int")
    # Correct the float product so that the bin agrees with comparing the
    # score against the bin edges b/bins themselves.
    b = (F.when(s < raw / F.lit(float(bins)), raw - 1)
         .when(s >= (raw + 1) / F.lit(float(bins)), raw + 1)
         .otherwise(raw))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    in_range = (s >= 0.0) & (s <= 1.0)
    counts = (df.select(F.when(in_range, b).alias("bin"),
                        (nan_to_null(OUTCOME) == 1).alias("y"))
              .filter(F.col("bin").isNotNull())
              .groupBy("bin")
              .agg(F.count(F.lit(1)).alias("encounters"),
                   F.count_if(F.col("y")).alias("readmitted")))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                    F.coalesce("encounters", F.lit(0)).cast("long").alias("encounters"),
                    F.coalesce("readmitted", F.lit(0)).cast("long").alias("readmitted"))
            .orderBy("bin"))


def confusion_counts(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """tp, fp, tn, fn of the threshold rule; rows with no outcome left out."""
    y = nan_to_null(OUTCOME)
    pos = is_high_risk("Risk_Score", threshold)
    return (df.filter(y.isNotNull())
            .agg(F.count_if(pos & (y == 1)).alias("tp"),
                 F.count_if(pos & (y == 0)).alias("fp"),
                 F.count_if(~pos & (y == 0)).alias("tn"),
                 F.count_if(~pos & (y == 1)).alias("fn")))


def risk_by_condition(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Per raw condition: encounters, share scored high risk and observed
    readmission rate, to set model risk beside observed outcomes."""
    return (df.filter(F.col("DESCRIPTION").isNotNull())
            .groupBy("DESCRIPTION")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.avg(is_high_risk("Risk_Score", threshold).cast("double")).alias("high_risk_share"),
                 F.avg(nan_to_null(OUTCOME)).alias("readmission_rate"))
            .orderBy(F.desc("encounters"), F.asc("DESCRIPTION")))


def score_by_month(df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Per UTC month of the encounter start: encounters, mean score,
    high-risk share and observed readmission rate (rows without a readable
    start are left out)."""
    from riskloom.functions.timeparse import parse_start, utc_date
    day = utc_date(parse_start("START"))
    month = F.trunc(day, "month")
    return (df.withColumn("month", month).filter(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.avg(nan_to_null("Risk_Score")).alias("mean_score"),
                 F.avg(is_high_risk("Risk_Score", threshold).cast("double")).alias("high_risk_share"),
                 F.avg(nan_to_null(OUTCOME)).alias("readmission_rate"))
            .orderBy("month"))


def risk_adjusted_rates(df: DataFrame, by: str, outcome: str = "READMISSION_30", score: str = "Risk_Score") -> DataFrame:
    """Observed against expected outcomes per value of ``by``.

    Scores are scaled so that all groups together expect what was observed.
    ``z`` tells a small group's chance from a real excess.  Rows without an
    outcome or a score take no part; ``ratio`` and ``z`` are null where nothing
    is expected."""
    known = df.select(by, nan_to_null(outcome).alias("y"), nan_to_null(score).alias("s")).dropna(subset=["y", "s"])
    groups = known.groupBy(by).agg(F.count(F.lit(1)).alias("encounters"), F.sum("y").alias("observed"), F.sum("s").alias("risk"))
    # One row of totals, so the cross join only adds columns.
    total = groups.agg((F.sum("observed") / F.nullif(F.sum("risk"), F.lit(0.0))).alias("scale"))
    expected = F.col("risk") * F.coalesce("scale", F.lit(0.0))
    excess = F.col("observed") - F.col("expected")
    return (groups.crossJoin(F.broadcast(total)).withColumn("expected", expected)
            .select(by, "encounters", F.col("observed").cast("long").alias("readmitted"), "expected",
                    F.when(F.col("expected") > 0, F.col("observed") / F.col("expected")).alias("ratio"),
                    F.when(F.col("expected") > 0, excess / F.sqrt("expected")).alias("z")))

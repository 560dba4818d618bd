"""Numbers behind the distribution charts: box-plot statistics and a
Gaussian kernel density per outcome group, exact and approximate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.stats import exact_quantiles

OUTCOME = "READMISSION_30"
LABELS = (0, 1)


def _group_values(df: DataFrame, value: str, by: str, labels=LABELS) -> DataFrame:
    """(group, v) for rows whose group is one of ``labels`` and whose value
    is present.  Restricting groups to the label set bounds every per-group
    table by ``len(labels)`` rows, which is what makes broadcasting it safe."""
    return (df.select(F.col(by).cast("int").alias(by), nan_to_null(value).alias("v"))
            .filter(F.col(by).isin(*labels) & F.col("v").isNotNull()))


def box_stats(df: DataFrame, value: str = "LOS", by: str = OUTCOME, labels=LABELS) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers (most
    extreme values within 1.5 IQR of the box, never inside the box) and the
    number of outliers beyond them."""
    vals = _group_values(df, value, by, labels)
    # One column per outcome label, so the exact quantile routine (which
    # never holds a group's distinct values in one task) does all groups.
    names = {f"_g{i}": lab for i, lab in enumerate(labels)}
    wide = vals.select(*[F.when(F.col(by) == lab, F.col("v")).alias(c) for c, lab in names.items()])
    q = exact_quantiles(wide, list(names), (0.25, 0.5, 0.75))
    label_of = F.create_map(*[x for c, lab in names.items() for x in (F.lit(c), F.lit(lab))])
    stats = (q.select(label_of[F.col("feature")].cast("int").alias(by), "n",
                      F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
             .withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
             .withColumn("hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    joined = vals.join(F.broadcast(stats), by)
    out = joined.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("wl"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("wh"),
        F.count_if(F.col("v") < F.col("lo_f")).alias("out_lo"),
        F.count_if(F.col("v") > F.col("hi_f")).alias("out_hi"))
    return out.select(
        by, "n", "q1", "median", "q3",
        F.least(F.col("wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("wh"), F.col("q3")).alias("whisker_high"),
        (F.col("out_lo") + F.col("out_hi")).alias("outliers")).orderBy(by)


def approx_box_stats(df: DataFrame, value: str = "LOS", by: str = OUTCOME, labels=LABELS,
                     accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx`` (bounded memory per group, rank
    error about 1/accuracy of n); n is exact.  Each quartile is an observed
    value."""
    vals = _group_values(df, value, by, labels)
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")).orderBy(by))


def kernel_density(df: DataFrame, value: str = "Hemoglobin", by: str = OUTCOME,
                   labels=LABELS, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` even grid points from
    min - 2h to max + 2h, with Scott's bandwidth h = s * n^(-1/5).

    The per-group statistics (one row per label, a proven bound) are
    collected, the grid (``points`` rows per group) is built from them and
    broadcast, and values are counted per distinct value first; the work is
    distinct values x grid points, spread over all tasks.  A group with
    fewer than two values or no spread gives one row with a null density.
    """
    spark = df.sparkSession
    vals = _group_values(df, value, by, labels)
    stats = (vals.groupBy(by)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("mn"), F.max("v").alias("mx"))
             .limit(len(labels) + 1).collect())
    grid_rows, flat_rows = [], []
    for r in stats:
        g, n, s, mn, mx = r[by], r["n"], r["s"], r["mn"], r["mx"]
        if n >= 2 and s is not None and s > 0:
            h = s * float(n) ** -0.2
            start, stop = mn - 2 * h, mx + 2 * h
            step = (stop - start) / float(points - 1)
            for k in range(points):
                x = stop if k == points - 1 else k * step + start
                grid_rows.append((g, k, x, n, h))
        else:
            flat_rows.append((g, 0, mn, None))
    schema = f"{by} int, point int, x double, density double"
    flat = spark.createDataFrame(flat_rows, schema)
    if not grid_rows:
        return flat.orderBy(by, "point")
    grid = spark.createDataFrame(grid_rows, f"{by} int, point int, x double, n long, h double")
    counts = vals.groupBy(by, "v").agg(F.count(F.lit(1)).alias("cnt"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = (counts.join(F.broadcast(grid), by)
            .groupBy(by, "point", "x", "n", "h")
            .agg(F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("k"))
            .select(by, "point", "x",
                    (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
                    .alias("density")))
    return dens.unionByName(flat).orderBy(by, "point")

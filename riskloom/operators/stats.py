"""Exact column statistics that stay distributed on high-cardinality data.

``percentile``/``median`` aggregates hold every distinct value of a column
in one task's memory; fine for a blood pressure, not for a cost column with
a distinct value per encounter.  Here values near the wanted ranks are
counted (a partial aggregate), then ordered with :func:`ordered_scan`, and
the order statistic is read from the running counts -- every step is
partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.ordered import ordered_scan


def _long_values(df: DataFrame, cols: list[str], cast: str, clean) -> DataFrame:
    """(feature, value) rows of several columns: one ``inline`` per row."""
    items = F.array(*[F.struct(F.lit(c).alias("feature"), clean(c).cast(cast).alias("value"))
                      for c in cols])
    return df.select(F.inline(items)).filter(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], probs=(0.5,), accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position ``(n-1)p`` from 0) of non-null, non-NaN values, per column:
    rows ``feature, n, q0, q1, ...`` (one q per probability).  Columns with
    no value give no row.

    ``percentile_approx`` misses a rank by at most ``n/accuracy``, so it gives
    a narrow bracket of values around each target.  Only values inside a
    bracket are told apart; the others count under the bracket edge below
    them, which leaves the running counts at the targets as they are."""
    if not cols:
        raise ValueError("no columns")
    values = _long_values(df, cols, "double", nan_to_null)
    margin = 3.0 / accuracy
    edges = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    brackets = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                             F.percentile_approx("value", edges, accuracy).alias("edges"))
    value = F.col("value")
    inside = F.col("n") <= accuracy  # so few that ranks next to a target could lie outside
    for i in range(len(probs)):
        inside |= value.between(F.col("edges")[2 * i], F.col("edges")[2 * i + 1])
    below = F.array_max(F.filter("edges", lambda edge: edge <= value))
    # Broadcast: one row per column of the table.
    counts = (values.join(F.broadcast(brackets), "feature")
              .select("feature", "n", F.when(inside, value).otherwise(below).alias("value"))
              .groupBy("feature", "n", "value").agg(F.count(F.lit(1)).alias("cnt")))
    scanned = ordered_scan(counts, ["feature"], [value.asc_nulls_first()], position=None,
                           running_sums={"cum": F.col("cnt")})
    before = F.col("cum") - F.col("cnt")
    ends, quantiles = [], []
    for i, p in enumerate(probs):
        rank = (F.col("n") - 1) * F.lit(float(p))
        for name, at in ((f"_lo{i}", F.floor(rank)), (f"_hi{i}", F.ceil(rank))):
            ends.append(F.max(F.when((before <= at) & (at < F.col("cum")), value)).alias(name))
        low, high, part = F.col(f"_lo{i}"), F.col(f"_hi{i}"), rank - F.floor(rank)
        quantiles.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(f"q{i}"))
    return scanned.groupBy("feature", "n").agg(*ends).select("feature", "n", *quantiles)


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """``feature, median`` of non-null, non-NaN values (mean of the two
    middle values when their number is even)."""
    q = exact_quantiles(df, cols, (0.5,))
    lo_hi = q.select("feature", F.col("q0").alias("median"))
    return lo_hi


def exact_modes(df: DataFrame, cols: list[str], trim=None) -> DataFrame:
    """``feature, mode``: most frequent non-null value per column, ties to
    the smallest in code-point order.  Counted per (column, value) with a
    partial aggregate first, so a dominant value costs one row per task."""
    clean = trim or (lambda c: F.col(c))
    counts = (_long_values(df, cols, "string", clean)
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.groupBy("feature").agg(
        F.min_by("value", F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v")))
        .alias("mode"))


def collect_small(df: DataFrame, key: str, value: str, bound: int) -> dict:
    """Collect a key/value result known to hold at most ``bound`` rows (one
    per column of a table); refuses anything larger."""
    rows = df.select(key, value).limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} rows")
    return {r[0]: r[1] for r in rows}

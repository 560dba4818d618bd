"""Inputs for local explanations: an imputed table, a seeded background
sample and a dictionary of category values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.stats import collect_small, exact_medians, exact_modes

UNKNOWN = "Unknown"


def split_numeric(df: DataFrame, cols: list[str]) -> tuple[list[str], list[str]]:
    """Numeric and text columns among ``cols``, by the table's types."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    missing = [c for c in cols if c not in types]
    if missing:
        raise ValueError(f"table lacks feature columns: {', '.join(missing)}")
    num = [c for c in cols if isinstance(types[c], T.NumericType)]
    return num, [c for c in cols if c not in num]


def fill_values(df: DataFrame, cols: list[str]) -> dict:
    """Imputation values: the exact median of each numeric column and the
    most frequent value (ties to the smallest) of each text column, or
    'Unknown' for a text column with no value.  One value per column, so
    the collected result is bounded by the number of columns."""
    num, text = split_numeric(df, cols)
    fills = {}
    if num:
        fills.update(collect_small(exact_medians(df, num), "feature", "median", len(num)))
    if text:
        modes = collect_small(exact_modes(df, text), "feature", "mode", len(text))
        fills.update({c: modes.get(c, UNKNOWN) for c in text})
    return fills


def impute_features(df: DataFrame, cols: list[str], keep=("row_id",)) -> DataFrame:
    """Every missing model input filled: numbers (null or NaN) with the
    column median, as DOUBLE; text with its mode.  An all-missing numeric
    column stays null.  Present values are unchanged."""
    num, _text = split_numeric(df, cols)
    fills = fill_values(df, cols)
    out = []
    for c in cols:
        if c in num:
            fill = fills.get(c)
            out.append(F.coalesce(nan_to_null(c), F.lit(fill).cast("double")).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(fills[c])).alias(c))
    return df.select(*keep, *out)


def background_sample(imputed: DataFrame, n: int = 600, seed: int = 42,
                      key: str = "row_id") -> DataFrame:
    """The ``n`` rows whose md5 of ``'<seed>:<key>'`` is smallest (every row
    if there are no more).  A top-k: each task keeps its own best ``n``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return imputed.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")


def category_dictionary(df: DataFrame, text_cols: list[str], feature_index: dict,
                        cap: int = 50, order_col: str = "row_id") -> DataFrame:
    """For each text feature: its index in the feature list and its first
    ``cap`` distinct raw values in order of first appearance.  The per-group
    limit is planned as a top-k per task before the shuffle."""
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in text_cols])
    firsts = (df.select(order_col, F.inline(items))
              .filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.min(order_col).alias("first_row_id")))
    w = Window.partitionBy("feature").orderBy("first_row_id")
    # Filtering on the row number itself lets Spark keep only the first
    # ``cap`` rows per feature in every task before the shuffle.
    ranked = (firsts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap)
              .withColumn("rank", (F.col("_rn") - 1).cast("int")).drop("_rn"))
    idx = F.create_map(*[x for c in text_cols for x in (F.lit(c), F.lit(int(feature_index[c])))])
    return ranked.select("feature", idx[F.col("feature")].cast("int").alias("feature_index"),
                         "rank", "value", "first_row_id").orderBy("feature_index", "rank")

"""Data-quality operators: redelivery removal and row quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clinical import PERMITTED_BOUNDS, bound_violations
from riskloom.functions.text import PLACEHOLDER_IDS, strip_ws
from riskloom.functions.timeparse import parse_start, slash_date, utc_midnight


def dedupe(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One row per group of exact copies (every column but ``order_col``
    equal; nulls equal nulls, NaN equals NaN), keeping the first delivery's
    ``order_col`` and the group size as ``copies``.  A partial aggregate:
    a group holding a large share of rows is combined map-side."""
    cols = [c for c in df.columns if c != order_col]
    return (df.groupBy(*cols)
            .agg(F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies"))
            .select(order_col, *cols, "copies"))


QUARANTINE_REASONS = ("missing_patient", "missing_encounter", "bad_start", "out_of_bounds")


def quarantine_reasons(df: DataFrame, bounds=PERMITTED_BOUNDS) -> DataFrame:
    """Adds ``reasons``: why a row is unusable, in a fixed order -- missing
    or placeholder patient, missing encounter, unreadable start time,
    measurements outside permitted bounds.  Empty for a usable row."""
    pid = strip_ws("PATIENT")
    checks = [
        F.when(F.col("PATIENT").isNull() | pid.isin(*PLACEHOLDER_IDS), F.lit("missing_patient")),
        F.when(F.col("ENCOUNTER").isNull() | (strip_ws("ENCOUNTER") == ""),
               F.lit("missing_encounter")),
        F.when(parse_start("START").isNull(), F.lit("bad_start")),
        F.when(F.size(bound_violations(bounds, set(df.columns))) > 0, F.lit("out_of_bounds")),
    ]
    return df.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``)."""
    tagged = quarantine_reasons(df)
    bad = tagged.filter(F.size("reasons") > 0)
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return good, bad


def sender_date_orders(df: DataFrame, sender: str = "sender", text: str = "START") -> DataFrame:
    """How each sender writes slash dates: ``month_first``, ``day_first`` or null.

    Only dates that are valid in one order alone count as evidence, and a sender
    with both kinds has none.  ``unclear`` counts the dates valid in both orders."""
    month, day = slash_date(text, month_first=True), slash_date(text, month_first=False)
    found = df.groupBy(sender).agg(
        F.count_if(month.isNotNull() & day.isNull()).alias("by_month"), F.count_if(day.isNotNull() & month.isNull()).alias("by_day"),
        F.count_if(month != day).alias("unclear"))
    order = (F.when((F.col("by_month") > 0) & (F.col("by_day") == 0), "month_first")
             .when((F.col("by_day") > 0) & (F.col("by_month") == 0), "day_first"))
    return found.select(sender, order.alias("date_order"), "unclear")


def recover_starts(df: DataFrame, orders: DataFrame, sender: str = "sender", text: str = "START") -> DataFrame:
    """Add ``START_DT`` and the sender's ``date_order``.

    ISO 8601 text is read as always; a slash date gives midnight UTC of the one
    date that it can mean, or of the one in the sender's order."""
    month, day = slash_date(text, month_first=True), slash_date(text, month_first=False)
    meant = (F.when(month.isNull() | day.isNull() | (month == day), F.coalesce(month, day))
             .when(F.col("date_order") == "month_first", month).when(F.col("date_order") == "day_first", day))
    return (df.join(orders.select(sender, "date_order"), sender, "left")
            .withColumn("START_DT", F.coalesce(parse_start(text), utc_midnight(meant))))

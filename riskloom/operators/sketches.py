"""Summaries of files that can be merged later, without the files.

A file's patients are kept as a HyperLogLog sketch and each of its numeric
columns as a KLL sketch.  Both stay small however long the file is, so counts
and medians over any set of files come from a few kilobytes a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import real_id

PATIENT_BITS = 14  # estimates are within 2.5% in 99 of 100 cases
RANK_DETAIL = 8000  # medians are within a thousandth of the middle rank


def sketch_files(records: DataFrame, fields: list[str], file: str = "drop_id") -> DataFrame:
    """One row per ``file``: ``records``, a ``patients`` sketch and a sketch of
    the values of each field, null where the file has none."""
    def sketch(field: str) -> Column:
        value = nan_to_null(field).cast("double")
        return F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, RANK_DETAIL)).alias(field)

    return records.groupBy(file).agg(F.count(F.lit(1)).alias("records"),
                                     F.hll_sketch_agg(real_id("PATIENT"), PATIENT_BITS).alias("patients"),
                                     *[sketch(f) for f in fields])


def merge_sketches(sketches: DataFrame, fields: list[str], by: str) -> DataFrame:
    """Files, records, distinct patients and medians for every ``by``, and over
    all files in a row where it is null and ``everything`` is true.

    A patient with records in several files counts once.  Fields without a value
    have a null median."""
    def median(field: str) -> Column:
        merged = F.kll_merge_agg_double(F.col(field), RANK_DETAIL)
        return F.when(F.count(field) > 0, F.kll_sketch_get_quantile_double(merged, F.lit(0.5))).alias(f"median_{field}")

    return sketches.rollup(by).agg(
        (F.grouping(by) == 1).alias("everything"), F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).alias("patients"),
        *[median(f) for f in fields])

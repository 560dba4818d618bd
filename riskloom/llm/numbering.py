"""Gapless positions within a key, however many rows one key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

PART = "_number_part"
ROW = "_number_row"


def number_within(rows: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Add ``position``: 0, 1, 2, ... within each value of ``key``.

    Rows are counted per partition first, so a key that holds a third of the
    table is numbered by as many tasks as it has partitions; only the counts,
    one row per key and partition, meet in one place.  The order within a key
    is the order of the partitions.  The rows are checkpointed to the shared
    folder so that a recomputed task finds the same partitions.  ``key`` must
    not be null; an empty table gives an empty result.
    """
    shared_dir(rows.sparkSession)
    fixed = (rows.withColumn(PART, F.spark_partition_id())
             .withColumn(ROW, F.monotonically_increasing_id())
             .checkpoint())
    earlier = (Window.partitionBy(key).orderBy(PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (fixed.groupBy(key, PART).agg(F.count(F.lit(1)).alias("_number_n"))
               .select(key, PART,
                       F.coalesce(F.sum("_number_n").over(earlier), F.lit(0)).alias("_number_before")))
    local = F.row_number().over(Window.partitionBy(key, PART).orderBy(ROW)) - 1
    return (fixed.withColumn("_number_local", local)
            .join(offsets, [key, PART])
            .withColumn(position, F.col("_number_before") + F.col("_number_local"))
            .drop(PART, ROW, "_number_local", "_number_before"))

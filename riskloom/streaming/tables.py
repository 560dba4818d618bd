"""Sinks for ``foreachBatch`` that make a replayed micro-batch harmless.

Every write lands in the partition ``_batch=<batch id>`` with dynamic
partition overwrite: if a batch is replayed after a failure its partition
is simply rewritten.  Readers look only at batches before the one being
written, so a replay never sees its own earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "_batch"


def stream_source(spark: SparkSession, folder: str, pattern: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over what matches ``pattern`` in ``folder``: parquet files,
    and folders of parquet files; new files become new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces, a plain name is a pattern too: only those may match files.
    return reader.parquet(os.path.join(folder, f"{{{pattern}}}"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) one micro-batch's rows."""
    (df.withColumn(BATCH, F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only batches before ``before``);
    None when nothing was written yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of a keyed upsert log: each key's row from its latest
    batch."""
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
            .select(*keys, *[F.col("_r")[c].alias(c) for c in cols]))

"""Keep one current scored row per encounter key from ordered deliveries.

A delivery is a scored row with an ordering struct (source rank, landing
time, source id, record number).  The current row of a key is the
``max_by`` over that struct -- a partial aggregate, so a key delivered
many times costs one row per task, and applying the same deliveries
again yields the same table (the reduction is idempotent).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import strip_ws
from riskloom.operators.scoring import risk_label

STATE_COLUMNS = ["ENCOUNTER", "source", "source_id", "record_no", "PATIENT", "Risk_Score",
                 "Risk_Label", "_order"]


def _delivery(df: DataFrame, scorer, source: str, rank: int, ts, source_id, record_no) -> DataFrame:
    score = nan_to_null(scorer.score_expr(df.columns))
    out = df.select(
        strip_ws("ENCOUNTER").alias("ENCOUNTER"), F.lit(source).alias("source"),
        source_id.cast("long").alias("source_id"), record_no.cast("int").alias("record_no"),
        F.col("PATIENT"), score.alias("Risk_Score"),
        F.struct(F.lit(rank).alias("rank"), ts.cast("timestamp").alias("ts"),
                 source_id.cast("long").alias("id"),
                 F.coalesce(record_no.cast("int"), F.lit(0)).alias("rec")).alias("_order"))
    out = out.withColumn("Risk_Label", risk_label("Risk_Score"))
    return out.filter(F.col("ENCOUNTER").isNotNull() & (F.col("ENCOUNTER") != "")).select(*STATE_COLUMNS)


def deliveries_from_extract(extract: DataFrame, scorer) -> DataFrame:
    """Extract rows as deliveries, ordered by row_id before any drop."""
    return _delivery(extract, scorer, "extract", 0, F.lit(None), F.col("row_id"), F.lit(None))


def deliveries_from_drops(records: DataFrame, scorer) -> DataFrame:
    """Landed records (with ``received_at``) as deliveries, ordered by
    landing time, drop_id and record number."""
    return _delivery(records, scorer, "drop", 1, F.col("received_at"), F.col("drop_id"),
                     F.col("record_no"))


def latest_per_encounter(deliveries: DataFrame) -> DataFrame:
    """The last delivery of each encounter key."""
    cols = [c for c in STATE_COLUMNS if c != "ENCOUNTER"]
    return (deliveries.groupBy("ENCOUNTER")
            .agg(F.max_by(F.struct(*cols), F.col("_order")).alias("r"))
            .select("ENCOUNTER", *[F.col("r")[c].alias(c) for c in cols]))


BUCKET = "bucket"


def publish_changes(rows: DataFrame, path: str, key: str, buckets: int = 256) -> int:
    """Make the table at ``path`` equal to ``rows``, rewriting only what changed.

    The table is partitioned by a hash of its ``key``.  Each partition is compared
    by row count and checksum, and those that differ are replaced; so a run that
    brings nothing new writes nothing, and one that was cut short is completed by
    the next.  Returns the number of partitions written.  Read the table with
    :func:`read_published`."""
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c != key]
    kept = rows.select(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET), key, *columns).checkpoint()

    def state(table: DataFrame) -> dict[int, tuple]:
        sums = table.groupBy(BUCKET).agg(F.count(key), F.sum(F.xxhash64(key, *columns).cast("decimal(38,0)")))
        return {b: (n, total) for b, n, total in sums.collect() if n}  # one row a bucket

    try:
        before = state(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = None
    after = state(kept)
    changed = [b for b in sorted((before or {}) | after) if (before or {}).get(b) != after.get(b)]
    if before is None and not after:
        changed = [0]  # an empty table has a file too
    if not changed:
        return 0
    # A partition that lost all its rows keeps one without a key.
    emptied = spark.createDataFrame([(b,) for b in changed if b not in after], f"{BUCKET} int")
    new = kept.filter(F.col(BUCKET).isin(*changed)).unionByName(emptied, allowMissingColumns=True)
    new.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    return len(changed)


def read_published(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A table that :func:`publish_changes` keeps."""
    return spark.read.parquet(path).filter(F.col(key).isNotNull()).drop(BUCKET)

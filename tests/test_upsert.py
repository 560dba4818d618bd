"""A published table of which only changed partitions are rewritten; rows are
made up for the test."""

import os

from pyspark.sql import functions as F

from riskloom.operators.upsert import publish_changes, read_published


def test_only_changed_partitions_are_written(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.range(5000).select(F.concat(F.lit("e"), "id").alias("key"), (F.col("id") % 7).alias("value"))
    assert publish_changes(first, path, "key", buckets=64) == 64
    assert publish_changes(first.repartition(3), path, "key", buckets=64) == 0

    def written():
        return {d: os.stat(os.path.join(path, d)).st_mtime_ns for d in os.listdir(path) if d.startswith("bucket=")}

    before = written()
    second = first.withColumn("value", F.when(F.col("key") == "e17", None).otherwise(F.col("value"))).union(
        spark.createDataFrame([("new", 1)], "key string, value long"))
    assert 1 <= publish_changes(second, path, "key", buckets=64) <= 2
    assert 1 <= sum(before[d] != t for d, t in written().items()) <= 2
    got = read_published(spark, path, "key")
    assert got.columns == ["key", "value"] and got.exceptAll(second).isEmpty() and second.exceptAll(got).isEmpty()


def test_partitions_may_lose_all_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(str(i), i) for i in range(20)], "key string, value long")
    publish_changes(rows, path, "key", buckets=50)
    publish_changes(rows.filter("value = 3"), path, "key", buckets=50)
    assert [tuple(r) for r in read_published(spark, path, "key").collect()] == [("3", 3)]
    assert publish_changes(rows.filter("value = 3"), path, "key", buckets=50) == 0
    publish_changes(rows.limit(0), path, "key", buckets=50)
    assert read_published(spark, path, "key").count() == 0


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_changes(spark.createDataFrame([], "key string, value long"), path, "key")
    assert read_published(spark, path, "key").count() == 0

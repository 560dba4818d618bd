"""CSV extracts of encounters read into the typed encounter schema.

Everything is read as text first (no inference: one ``NA`` would turn a
numeric column into text, and ``02139`` would lose its zero), then
missing-value tokens become null and each known column is cast to its
declared type.  Header names match columns exactly; an unnamed column is
dropped and an absent column is null.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import parse_double, parse_int
from riskloom.sources.drops import MISSING_TOKENS, RECORD_SCHEMA


def files_by_header(spark: SparkSession, path) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their first line that isn't blank.

    Files of a group can be read with one schema.  The text is scanned once
    for it; only file names and header lines reach the driver."""
    lines = spark.read.text(path).filter(F.trim("value") != "").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    groups: dict[str, list[str]] = {}
    for name, header in lines.groupBy("file").agg(F.min_by("value", "place")).collect():
        groups.setdefault(header.rstrip("\r"), []).append(unquote(name))
    return [sorted(groups[header]) for header in sorted(groups)]


def read_encounters(spark: SparkSession, path, schema: T.StructType = RECORD_SCHEMA,
                    multiline: bool = False, order_col: str = "row_id") -> DataFrame:
    """Typed encounter rows of one or more CSV files with a header.

    ``path`` is a file, a folder or a list of them.  Columns are found by name,
    so every file may have its own selection and order.  ``multiline`` allows
    quoted line breaks (files are then read whole, one task per file).  Unless
    all files carry ``order_col``, one is derived at the scan: unique, and
    increasing in file order within each file split.  Files without any text
    give no rows."""
    texts = [_read_alike(spark, files, multiline) for files in files_by_header(spark, path)]
    if not texts:
        return spark.createDataFrame([], T.StructType([T.StructField(order_col, T.LongType()), *schema.fields]))
    numbered = all(order_col in t.columns for t in texts)
    typed = [t.select(*([F.col(order_col).try_cast("long").alias(order_col)] if numbered else []),
                      *[_typed(t, f) for f in schema.fields]) for t in texts]
    rows = reduce(DataFrame.unionByName, typed)
    return rows if numbered else rows.select(F.monotonically_increasing_id().alias(order_col), "*")


def _read_alike(spark: SparkSession, files: list[str], multiline: bool) -> DataFrame:
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multiline).option("mode", "PERMISSIVE")
           .option("inferSchema", False).csv(files))
    return raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])


def _typed(raw: DataFrame, field: T.StructField) -> Column:
    """A column of ``raw`` as the declared type; null where the files lack it."""
    if field.name not in raw.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    # Missing-value tokens do not parse as numbers either.  Looking for them in every
    # column would also make the generated method too long for the JVM to compile.
    if isinstance(field.dataType, T.DoubleType):
        value = parse_double(field.name)
    elif isinstance(field.dataType, T.IntegerType):
        value = parse_int(field.name)
    else:
        value = F.when(~F.col(field.name).isin(*MISSING_TOKENS), F.col(field.name))
    return value.cast(field.dataType).alias(field.name)


def read_first_available(spark: SparkSession, paths, reader=None) -> DataFrame:
    """Read the first of ``paths`` that is there and readable (later ones are fallbacks);
    ``reader`` defaults to parquet."""
    reader = reader or (lambda p: spark.read.parquet(p))
    errors = []
    for p in paths:
        try:
            return reader(p)
        except (PySparkException, Py4JJavaError) as exc:  # missing, or not a readable file
            errors.append(f"{p}: {str(exc).splitlines()[0]}")
    raise FileNotFoundError("no readable source among: " + "; ".join(errors))

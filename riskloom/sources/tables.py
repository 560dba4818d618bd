"""Parquet tables of a data folder, and the typed encounter schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed columns of an encounter record (everything but the file position),
# in the order of the active extract.
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_INT = T.IntegerType()
ENCOUNTER_SCHEMA = T.StructType([
    T.StructField("PATIENT", _STRING),
    T.StructField("ENCOUNTER", _STRING),
    T.StructField("START", _STRING),
    T.StructField("AGE", _DOUBLE),
    T.StructField("LOS", _DOUBLE),
    T.StructField("BMI", _DOUBLE),
    T.StructField("Heart_Rate", _DOUBLE),
    T.StructField("Systolic_BP", _DOUBLE),
    T.StructField("Diastolic_BP", _DOUBLE),
    T.StructField("Respiratory_Rate", _DOUBLE),
    T.StructField("Hemoglobin", _DOUBLE),
    T.StructField("BASE_ENCOUNTER_COST", _DOUBLE),
    T.StructField("TOTAL_CLAIM_COST", _DOUBLE),
    T.StructField("PAYER_COVERAGE", _DOUBLE),
    T.StructField("HEALTHCARE_EXPENSES", _DOUBLE),
    T.StructField("HEALTHCARE_COVERAGE", _DOUBLE),
    T.StructField("TOTAL_MED_COST", _DOUBLE),
    T.StructField("INCOME", _DOUBLE),
    T.StructField("GENDER", _STRING),
    T.StructField("RACE", _STRING),
    T.StructField("ETHNICITY", _STRING),
    T.StructField("CITY", _STRING),
    T.StructField("ZIP", _STRING),
    T.StructField("DESCRIPTION", _STRING),
    T.StructField("REASONDESCRIPTION", _STRING),
    T.StructField("Smoking_Status", _STRING),
    T.StructField("behavioral_finding", _INT),
    T.StructField("clinical_disorder", _INT),
    T.StructField("other_finding", _INT),
    T.StructField("social_finding", _INT),
    T.StructField("READMISSION_30", _INT),
])
ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTER_SCHEMA.fields]

# The 27 model inputs of the standard feature manifest, in manifest order.
STANDARD_FEATURES = [
    "AGE", "LOS", "BMI", "Heart_Rate", "Systolic_BP", "Diastolic_BP",
    "Respiratory_Rate", "Hemoglobin", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST",
    "PAYER_COVERAGE", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE",
    "TOTAL_MED_COST", "INCOME", "GENDER", "RACE", "ETHNICITY", "CITY", "ZIP",
    "DESCRIPTION", "REASONDESCRIPTION", "Smoking_Status", "behavioral_finding",
    "clinical_disorder", "other_finding", "social_finding",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def files_version(table: DataFrame) -> int:
    """A number that changes when a file behind the table does."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0] or 0

"""Explanation-input jobs: imputed features, background sample and the
category dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import explain
from riskloom.plans.common import encounters
from riskloom.sources.tables import STANDARD_FEATURES


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """All 27 model inputs with missing values filled (median / mode)."""
    return explain.impute_features(encounters(spark, root), STANDARD_FEATURES)


def background_sample(spark: SparkSession, root: str) -> DataFrame:
    """600 imputed rows chosen by a seeded hash, as an explanation background."""
    imputed = explain.impute_features(encounters(spark, root), STANDARD_FEATURES)
    return explain.background_sample(imputed, 600, 42)


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Index and first 50 distinct values of each text model input."""
    df = encounters(spark, root)
    _num, text = explain.split_numeric(df, STANDARD_FEATURES)
    index = {c: i for i, c in enumerate(STANDARD_FEATURES)}
    return explain.category_dictionary(df, text, index, 50)


_TEXT = ["GENDER", "RACE", "ETHNICITY", "CITY", "ZIP", "DESCRIPTION", "REASONDESCRIPTION",
         "Smoking_Status"]

CATEGORY_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, {STANDARD_FEATURES.index(c)} AS feature_index,
       (row_number() OVER (ORDER BY first_row_id) - 1)::INT AS rank, value, first_row_id
FROM (SELECT {c} AS value, min(row_id) AS first_row_id FROM hospital_encounters
      WHERE {c} IS NOT NULL GROUP BY 1)
QUALIFY rank < 50""" for c in _TEXT)

_NUM = [c for c in STANDARD_FEATURES if c not in _TEXT]


def _impute_select() -> str:
    parts = []
    for c in STANDARD_FEATURES:
        if c in _TEXT:
            parts.append(f"coalesce({c}, (SELECT coalesce((SELECT {c} FROM hospital_encounters "
                         f"WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), "
                         f"'Unknown'))) AS {c}")
        else:
            v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
            parts.append(f"coalesce({v}, (SELECT median({v}) FROM hospital_encounters)) AS {c}")
    return ",\n       ".join(parts)


IMPUTE_FEATURES_SQL = f"""
SELECT row_id,
       {_impute_select()}
FROM hospital_encounters
"""

BACKGROUND_SAMPLE_SQL = f"""
SELECT * FROM ({IMPUTE_FEATURES_SQL}) i
ORDER BY md5('42:' || row_id::VARCHAR) LIMIT 600
"""

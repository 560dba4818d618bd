"""Inputs shared by the jobs: tables of a data folder and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scoring import TermsScorer
from riskloom.sources.tables import STANDARD_FEATURES, read_table

DEFAULT_MODEL = 1


def encounters(spark: SparkSession, root: str) -> DataFrame:
    """The active encounter extract."""
    return read_table(spark, root, "hospital_encounters")


def terms_scorer(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> TermsScorer:
    """The linear-logistic model ``model_id``, as the model-terms table has it now."""
    return TermsScorer.from_table(read_table(spark, root, "risk_model_terms"), model_id)


def _num(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def scored_sql(table: str = "hospital_encounters", model_id: int = DEFAULT_MODEL,
               features=tuple(STANDARD_FEATURES)) -> str:
    """DuckDB CTEs ``terms`` and ``scored`` (every column of ``table`` plus
    ``Risk_Score``) for a terms model; the reference text for scoring."""
    unions = "\n      UNION ALL ".join(
        f"SELECT row_id, '{c}' AS term, {_num(c) if c not in _TEXT else 'NULL::DOUBLE'} AS num, "
        f"CAST({c} AS VARCHAR) AS txt FROM {table}" for c in features)
    return f"""terms AS (
      SELECT DISTINCT term, level, weight,
             CASE WHEN isnan(fill) THEN NULL ELSE fill END AS fill
      FROM risk_model_terms WHERE model_id = {model_id}
    ),
    vals AS (
      {unions}
    ),
    contrib AS (
      SELECT v.row_id, t.term, t.level, t.weight,
             CASE WHEN t.level IS NULL THEN t.weight * coalesce(v.num, t.fill)
                  WHEN v.txt = t.level THEN t.weight ELSE 0 END AS c
      FROM vals v JOIN terms t ON t.term = v.term AND t.term <> '(intercept)'
    ),
    zsum AS (
      SELECT row_id,
             list_reduce(list_prepend((SELECT coalesce(sum(weight), 0) FROM terms
                                       WHERE term = '(intercept)'),
                                      list(c ORDER BY term, level NULLS FIRST, weight)),
                         lambda a, b: a + b) AS z
      FROM contrib GROUP BY row_id
    ),
    scored AS (
      SELECT e.*,
             1.0 / (1.0 + exp(-(CASE WHEN zsum.row_id IS NULL
                                     THEN (SELECT coalesce(sum(weight), 0) FROM terms
                                           WHERE term = '(intercept)')
                                     ELSE zsum.z END))) AS Risk_Score
      FROM {table} e LEFT JOIN zsum USING (row_id)
    )"""


_TEXT = {"GENDER", "RACE", "ETHNICITY", "CITY", "ZIP", "DESCRIPTION",
         "REASONDESCRIPTION", "Smoking_Status"}

# DuckDB text for the trimmed value of a column: Unicode white space (and
# the information separators) removed at both ends.
_WS_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


def start_dt_sql(col: str = "START") -> str:
    """DuckDB text for START read as ISO 8601 in UTC (session zone UTC)."""
    return (f"CASE WHEN regexp_matches({col}, "
            r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') "
            f"THEN try_cast({col} AS TIMESTAMPTZ)::TIMESTAMP END")

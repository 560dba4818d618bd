"""Scoring jobs over the active extract and the metrics export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cohorts
from riskloom.operators.scoring import TermsScorer, ensure_risk, is_high_risk, score
from riskloom.plans.common import DEFAULT_MODEL, encounters, scored_sql, start_dt_sql, terms_scorer
from riskloom.session import job_dir
from riskloom.sources.csv_files import read_encounters, read_first_available
from riskloom.sources.tables import ENCOUNTER_SCHEMA, read_table


def scored_encounters(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every encounter row with ``Risk_Score`` and ``Risk_Label``; the
    extract carries no stored score, so every row is scored."""
    return score(encounters(spark, root), terms_scorer(spark, root, model_id))


def write_scored_table(scored: DataFrame, path: str) -> str:
    """Write a scored table (input columns plus score and label)."""
    scored.write.mode("overwrite").parquet(path)
    return path


def score_encounter_table(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Score and label every encounter, write the scored table to the shared
    folder and report row_id, ENCOUNTER, Risk_Score, Risk_Label from it."""
    path = write_scored_table(scored_encounters(spark, root, model_id),
                              job_dir(spark, "scored_encounters"))
    return spark.read.parquet(path).select("row_id", "ENCOUNTER", "Risk_Score", "Risk_Label")


SCORE_ENCOUNTER_TABLE_SQL = f"""
WITH {scored_sql()}
SELECT row_id, ENCOUNTER, Risk_Score,
       CASE WHEN Risk_Score >= 0.30 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Label
FROM scored
"""


def score_csv_extract(spark: SparkSession, csv_path, model: DataFrame, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Load the active extract from CSV files, whatever the column order of
    each, score it and write the scored table to the shared folder.

    ``model`` is a terms table.  Scores in the files are ignored."""
    extract = read_encounters(spark, csv_path, ENCOUNTER_SCHEMA, multiline=True)
    path = write_scored_table(score(extract, TermsScorer.from_table(model, model_id)), job_dir(spark, "scored_csv_extract"))
    return spark.read.parquet(path)


def high_risk_worklist(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every encounter scoring at or above 0.30, highest score first (ties
    by row_id); repeated deliveries each appear and nothing is capped."""
    s = scored_encounters(spark, root, model_id)
    return (s.filter(is_high_risk("Risk_Score"))
            .select("row_id", "PATIENT", "ENCOUNTER", "AGE", "GENDER", "DESCRIPTION",
                    "REASONDESCRIPTION", "LOS", "Risk_Score")
            .orderBy(F.desc("Risk_Score"), F.asc("row_id")))


HIGH_RISK_WORKLIST_SQL = f"""
WITH {scored_sql()}
SELECT row_id, PATIENT, ENCOUNTER, AGE, GENDER, DESCRIPTION, REASONDESCRIPTION, LOS, Risk_Score
FROM scored WHERE Risk_Score >= 0.30
ORDER BY Risk_Score DESC, row_id
"""


def cohort_kpis_active(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Headline figures over the active extract, scored first."""
    return cohorts.cohort_kpis(scored_encounters(spark, root, model_id))


COHORT_KPIS_ACTIVE_SQL = f"""
WITH {scored_sql()}
SELECT count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE Risk_Score >= 0.30)::BIGINT AS high_risk_encounters,
       100.0 * avg(CASE WHEN isnan(READMISSION_30::DOUBLE) THEN NULL ELSE READMISSION_30 END)
         AS readmission_rate_pct,
       avg(CASE WHEN isnan(LOS) THEN NULL ELSE LOS END) AS mean_los
FROM scored
"""


def cohort_headline_figures(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The four headline cards over the metrics export when it exists (its
    stored scores are used, never recomputed), else over the active extract
    (scored).  All rows count, exact repeats included."""
    from riskloom.sources.tables import table_path
    df = read_first_available(spark, [table_path(root, "metrics_encounters"),
                                      table_path(root, "hospital_encounters")])
    scorer = None if "Risk_Score" in df.columns else terms_scorer(spark, root, model_id)
    return cohorts.cohort_kpis(ensure_risk(df, scorer))


COHORT_HEADLINE_FIGURES_SQL = """
SELECT count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE Risk_Score >= 0.30 AND NOT isnan(Risk_Score))::BIGINT
         AS high_risk_encounters,
       100.0 * avg(CASE WHEN isnan(READMISSION_30) THEN NULL ELSE READMISSION_30 END)
         AS readmission_rate_pct,
       avg(CASE WHEN isnan(LOS) THEN NULL ELSE LOS END) AS mean_los
FROM metrics_encounters
"""


def label_stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """Label the metrics export from its stored scores; nothing is rescored
    and every row (exact repeats included) is kept."""
    df = read_table(spark, root, "metrics_encounters")
    return ensure_risk(df).select("ENCOUNTER", "Risk_Score", "Risk_Label")


LABEL_STORED_SCORES_SQL = """
SELECT ENCOUNTER,
       CASE WHEN isnan(Risk_Score) THEN NULL ELSE Risk_Score END AS Risk_Score,
       CASE WHEN Risk_Score >= 0.30 AND NOT isnan(Risk_Score) THEN 'High Risk' ELSE 'Low Risk' END
         AS Risk_Label
FROM metrics_encounters
"""


def risk_distribution(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Encounters per risk label, both labels always present."""
    return cohorts.risk_distribution(scored_encounters(spark, root, model_id))


RISK_DISTRIBUTION_SQL = f"""
WITH {scored_sql()}
SELECT 'High Risk' AS Risk_Level, count(*) FILTER (WHERE Risk_Score >= 0.30)::BIGINT AS Count FROM scored
UNION ALL
SELECT 'Low Risk', count(*) FILTER (WHERE NOT coalesce(Risk_Score >= 0.30, false))::BIGINT FROM scored
"""


def high_risk_rate_by_age_group(spark: SparkSession, root: str,
                                model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Share of encounters called high risk in each of the five age bands."""
    return cohorts.high_risk_rate_by_age_group(scored_encounters(spark, root, model_id))


AGE_BANDS_SQL = """bands(Age_Group, band_order, lo, hi) AS (
      VALUES ('0-30', 1, 0.0, 30.0), ('31-45', 2, 30.0, 45.0), ('46-60', 3, 45.0, 60.0),
             ('61-75', 4, 60.0, 75.0), ('76-90', 5, 75.0, 90.0))"""

HIGH_RISK_RATE_BY_AGE_GROUP_SQL = f"""
WITH {scored_sql()}, {AGE_BANDS_SQL}
SELECT b.Age_Group, count(s.row_id)::BIGINT AS encounters,
       count(s.row_id) FILTER (WHERE s.Risk_Score >= 0.30)::BIGINT AS high_risk,
       CASE WHEN count(s.row_id) > 0
            THEN (count(s.row_id) FILTER (WHERE s.Risk_Score >= 0.30))::DOUBLE / count(s.row_id) END
         AS high_risk_share
FROM bands b LEFT JOIN scored s ON s.AGE > b.lo AND s.AGE <= b.hi AND NOT isnan(s.AGE)
GROUP BY b.Age_Group, b.band_order ORDER BY b.band_order
"""


def risk_score_histogram(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Scores of the active extract in twenty equal-width bins."""
    return cohorts.score_histogram(scored_encounters(spark, root, model_id), bins=20)


RISK_SCORE_HISTOGRAM_SQL = f"""
WITH {scored_sql()},
bins AS (SELECT range::INT AS bin FROM range(20)),
binned AS (
  SELECT least(19, (SELECT max(bin) FROM bins WHERE bin / 20.0 <= Risk_Score)) AS bin,
         READMISSION_30
  FROM scored WHERE Risk_Score IS NOT NULL AND Risk_Score >= 0 AND Risk_Score <= 1
)
SELECT b.bin, b.bin / 20.0 AS lower, (b.bin + 1) / 20.0 AS upper,
       count(x.bin)::BIGINT AS encounters,
       count(x.bin) FILTER (WHERE x.READMISSION_30 = 1)::BIGINT AS readmitted
FROM bins b LEFT JOIN binned x ON x.bin = b.bin
GROUP BY b.bin ORDER BY b.bin
"""


def threshold_confusion_counts(spark: SparkSession, root: str,
                               model_id: int = DEFAULT_MODEL) -> DataFrame:
    """tp, fp, tn, fn of the 0.30 threshold against the observed outcome."""
    return cohorts.confusion_counts(scored_encounters(spark, root, model_id))


THRESHOLD_CONFUSION_COUNTS_SQL = f"""
WITH {scored_sql()},
x AS (SELECT coalesce(Risk_Score >= 0.30, false) AS p, READMISSION_30 AS y
      FROM scored WHERE READMISSION_30 IS NOT NULL)
SELECT count(*) FILTER (WHERE p AND y = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE p AND y = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE NOT p AND y = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE NOT p AND y = 1)::BIGINT AS fn
FROM x
"""


def high_risk_share_by_condition(spark: SparkSession, root: str,
                                 model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per condition: encounters, share the model calls high risk and the
    observed readmission rate."""
    return cohorts.risk_by_condition(scored_encounters(spark, root, model_id))


HIGH_RISK_SHARE_BY_CONDITION_SQL = f"""
WITH {scored_sql()}
SELECT DESCRIPTION, count(*)::BIGINT AS encounters,
       avg(CASE WHEN Risk_Score >= 0.30 THEN 1.0 ELSE 0.0 END) AS high_risk_share,
       avg(READMISSION_30) AS readmission_rate
FROM scored WHERE DESCRIPTION IS NOT NULL
GROUP BY DESCRIPTION ORDER BY encounters DESC, DESCRIPTION
"""


def score_drift_by_month(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per UTC month of encounter start: volume, mean score, high-risk share
    and observed readmission rate, to watch the model over time."""
    return cohorts.score_by_month(scored_encounters(spark, root, model_id))


SCORE_DRIFT_BY_MONTH_SQL = "SET TimeZone='UTC';\n" + f"""
WITH {scored_sql()},
m AS (SELECT date_trunc('month', CAST({start_dt_sql()} AS DATE)) AS month, Risk_Score,
             READMISSION_30 FROM scored)
SELECT CAST(month AS DATE) AS month, count(*)::BIGINT AS encounters, avg(Risk_Score) AS mean_score,
       avg(CASE WHEN Risk_Score >= 0.30 THEN 1.0 ELSE 0.0 END) AS high_risk_share,
       avg(READMISSION_30) AS readmission_rate
FROM m WHERE month IS NOT NULL GROUP BY 1 ORDER BY 1
"""

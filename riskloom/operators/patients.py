"""Patient-level views: directory, counts, latest encounter, summaries,
score history and request lookup.

Per-patient reductions use aggregates (``max_by`` on an ordering struct,
``min``, ``count``) rather than windows, so Spark combines map-side and a
patient holding a large share of the rows costs one row per task in the
shuffle.  The per-row history uses :func:`ordered_scan`, which splits a hot
patient into ordered segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import real_id, strip_ws
from riskloom.functions.timeparse import parse_start, utc_date
from riskloom.operators.ordered import ordered_scan

MISSING = "—"  # the em dash shown for a missing summary field


def with_patient_key(df: DataFrame, out: str = "patient") -> DataFrame:
    """Adds the trimmed patient id (placeholders kept) and drops rows
    without a PATIENT value."""
    return df.filter(F.col("PATIENT").isNotNull()).withColumn(out, strip_ws("PATIENT"))


def latest_order_key() -> Column:
    """Ordering struct for "latest encounter": a valid START_DT beats none,
    then the greatest START_DT, then the greatest row_id."""
    return F.struct(F.col("START_DT").isNotNull().alias("valid"),
                    F.col("START_DT").alias("ts"), F.col("row_id").alias("rid"))


def patient_encounters(df: DataFrame, patients) -> DataFrame:
    """All rows whose trimmed PATIENT equals a requested id (case-sensitive).
    ``patients`` is a list of ids or a DataFrame with a ``patient`` column;
    a table of ids is applied as a semi join."""
    keyed = with_patient_key(df, "_pid")
    if isinstance(patients, DataFrame):
        ids = patients.select(strip_ws("patient").alias("_pid")).distinct()
        return keyed.join(ids, "_pid", "left_semi").drop("_pid")
    wanted = [p.strip() for p in patients if p is not None]
    return keyed.filter(F.col("_pid").isin(*wanted)).drop("_pid")


def distinct_patient_count(df: DataFrame) -> DataFrame:
    """Distinct real patients: trimmed ids, leaving out null and the
    placeholders '', 'nan' and 'None'.  Row count without a PATIENT column."""
    if "PATIENT" not in df.columns:
        return df.agg(F.count(F.lit(1)).alias("patients"))
    return df.agg(F.count_distinct(real_id("PATIENT")).alias("patients"))


def patient_directory(df: DataFrame) -> DataFrame:
    """Distinct trimmed ids (placeholders kept, nulls out) in first-seen
    order, with their first row_id and number of rows."""
    return (with_patient_key(df)
            .groupBy("patient")
            .agg(F.min("row_id").alias("first_row_id"),
                 F.count(F.lit(1)).alias("encounters"))
            .orderBy("first_row_id"))


def latest_encounters(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trimmed patient: its latest encounter (see
    :func:`latest_order_key`) with ``columns``, ``START_DT`` and the
    patient's number of rows as ``encounters``."""
    keyed = with_patient_key(df).withColumn("START_DT", parse_start("START"))
    cols = list(dict.fromkeys(["row_id", "START_DT", *columns]))
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), latest_order_key())
    return (keyed.groupBy("patient")
            .agg(picked.alias("_latest"), F.count(F.lit(1)).alias("encounters"))
            .select("patient", *[F.col("_latest")[c].alias(c) for c in cols], "encounters"))


def _text_or_dash(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(MISSING))


def summary_card(df: DataFrame) -> DataFrame:
    """Summary-card fields of a latest-encounter table: raw categories or a
    dash, BMI to one decimal, stay truncated to whole days."""
    bmi = nan_to_null("BMI")
    bmi_text = F.when(bmi.isNotNull(), F.regexp_replace(F.format_number(bmi, 1), ",", ""))
    return (df.withColumn("gender", _text_or_dash("GENDER"))
            .withColumn("race", _text_or_dash("RACE"))
            .withColumn("condition", _text_or_dash("DESCRIPTION"))
            .withColumn("reason", _text_or_dash("REASONDESCRIPTION"))
            .withColumn("bmi_text", F.coalesce(bmi_text, F.lit(MISSING)))
            .withColumn("los_days", nan_to_null("LOS").try_cast("long"))
            .withColumn("smoking", _text_or_dash("Smoking_Status")))


def risk_history(scored: DataFrame) -> DataFrame:
    """Each patient's rows in START_DT order (nulls last, then row_id) with
    a sequence number, the previous row's score and the change."""
    keyed = (with_patient_key(scored)
             .select("patient", "row_id", parse_start("START").alias("START_DT"), "Risk_Score"))
    seq = ordered_scan(keyed, ["patient"],
                       [F.col("START_DT").asc_nulls_last(), F.col("row_id").asc()],
                       position="seq", lag_cols=["Risk_Score"])
    prev = F.col("_prev")["Risk_Score"]
    return seq.select("patient", "row_id", "seq", "START_DT", "Risk_Score",
                      prev.alias("prev_score"),
                      (F.col("Risk_Score") - prev).alias("delta"))


def request_lookup(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Resolve each distinct request to the requested patient's rows: how
    many there are and the latest one.  Text that is null or trims to empty
    matches nothing.  Encounters are first cut to requested patients (semi
    join), then reduced to one row per patient, so the join is one-to-one."""
    reqs = (requests.dropDuplicates(["request_id"])
            .select("request_id", strip_ws("patient_text").alias("patient")))
    wanted = reqs.filter(F.col("patient") != "").select("patient").distinct()
    enc = (with_patient_key(encounters)
           .join(wanted, "patient", "left_semi")
           .withColumn("START_DT", parse_start("START"))
           .groupBy("patient")
           .agg(F.count(F.lit(1)).alias("encounters"),
                F.max_by(F.col("row_id"), latest_order_key()).alias("latest_row_id")))
    matched = reqs.join(enc, (reqs["patient"] == enc["patient"]) & (reqs["patient"] != ""), "left")
    return matched.select("request_id", reqs["patient"],
                          F.coalesce(enc["encounters"], F.lit(0)).cast("long").alias("encounters"),
                          enc["latest_row_id"])


def start_parse_quality(df: DataFrame) -> DataFrame:
    """Rows per UTC year of START_DT, plus a null-year row with the missing
    and unreadable START counts and the number of patients none of whose
    rows has a readable START."""
    dt = parse_start("START")
    base = df.select(F.year(utc_date(dt)).alias("year"), F.col("START").isNull().alias("missing"),
                     (F.col("START").isNotNull() & dt.isNull()).alias("bad"),
                     F.when(F.col("PATIENT").isNotNull(), strip_ws("PATIENT")).alias("patient"),
                     dt.isNotNull().alias("valid"))
    by_year = (base.groupBy("year")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if("missing").alias("missing_text"),
                    F.count_if("bad").alias("unparsed")))
    without_valid = (base.filter(F.col("patient").isNotNull())
                     .groupBy("patient").agg(F.max("valid").alias("any_valid"))
                     .agg(F.count_if(~F.col("any_valid")).alias("patients_without_valid_start"))
                     .withColumn("year", F.lit(None).cast("int")))
    out = by_year.join(without_valid, by_year["year"].eqNullSafe(without_valid["year"]), "left")
    return out.select(by_year["year"], "rows", "missing_text", "unparsed",
                      F.coalesce("patients_without_valid_start", F.lit(0))
                      .cast("long").alias("patients_without_valid_start")).orderBy("year")


def predictions_as_of(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """For each request (request_id, patient_text, requested_at): the
    requested patient's latest encounter with a valid START_DT at or before
    the request time (ties to the greater row_id), with its score.

    An as-of join without pairing requests with encounters: both are put on
    one time line per patient (encounters before requests at equal times)
    and each request reads the running maximum of the encounters before it.
    :func:`ordered_scan` keeps a hot patient's time line in several tasks."""
    reqs = (requests.dropDuplicates(["request_id"])
            .select("request_id", strip_ws("patient_text").alias("patient"), "requested_at"))
    live = reqs.filter(F.col("patient").isNotNull() & (F.col("patient") != ""))
    wanted = live.select("patient").distinct()
    enc = (with_patient_key(scored).join(wanted, "patient", "left_semi")
           .withColumn("START_DT", parse_start("START"))
           .filter(F.col("START_DT").isNotNull()))
    enc_struct = F.struct(F.col("START_DT").alias("ts"), F.col("row_id").alias("row_id"),
                          F.col("Risk_Score").alias("score"))
    events = enc.select("patient", F.col("START_DT").alias("t"), F.lit(0).alias("kind"),
                        F.col("row_id").alias("id"), enc_struct.alias("enc"))
    asks = live.select("patient", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
                       F.col("request_id").alias("id"),
                       F.lit(None).cast(events.schema["enc"].dataType).alias("enc"))
    line = events.unionByName(asks)
    scanned = ordered_scan(line, ["patient"], [F.col("t").asc(), F.col("kind").asc(),
                                              F.col("id").asc()],
                           position=None, running_max={"last": F.col("enc")})
    answers = scanned.filter(F.col("kind") == 1).select(F.col("id").alias("request_id"), "last")
    out = reqs.join(answers, "request_id", "left")
    return out.select("request_id", "patient", F.col("last.row_id").alias("row_id"),
                      F.col("last.score").alias("Risk_Score"))

"""Recorded readmissions checked against the patients' later encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import real_id
from riskloom.functions.timeparse import parse_start
from riskloom.operators.ordered import ordered_scan

DAY = 86_400_000_000  # microseconds
LONGEST_STAY = 3_650_000.0  # days; nobody returns from a longer one, and sums stay in range


def returns_after_stay(df: DataFrame, within_days: int = 30) -> DataFrame:
    """For every stay, the patient's next encounter after its end.

    ``returned`` is 1 if one starts within ``within_days``; only then
    ``next_row_id`` and ``days_to_return`` are set.  ``agrees`` compares it with
    the recorded outcome.  Encounters without a real patient or a readable START
    take no part; those without a usable LOS only count as returns.

    Starts and ends of stays share one time line per patient, read backwards:
    each end looks up the earliest start after it, without pairs."""
    start = F.unix_micros(parse_start("START"))
    visits = df.select(real_id("PATIENT").alias("patient"), start.alias("at"), "row_id", nan_to_null("LOS").alias("los"),
                       F.col("READMISSION_30").alias("recorded")).dropna(subset=["patient", "at"])
    seconds = F.round(F.least("los", F.lit(LONGEST_STAY)) * 86_400).cast("long")
    ends = (visits.filter((F.col("los") >= 0) & (F.col("los") < float("inf")))
            .select("patient", (F.col("at") + seconds * 1_000_000).alias("at"), F.lit(False).alias("is_start"), "row_id", "recorded"))
    line = ends.unionByName(visits.select("patient", "at", F.lit(True).alias("is_start"), "row_id", "recorded"))
    earliest = F.when(F.col("is_start"), F.struct((-F.col("at")).alias("at"), (-F.col("row_id")).alias("row_id")))
    seen = ordered_scan(line, ["patient"], [F.col("at").desc(), F.col("is_start").asc(), F.col("row_id").asc()],
                        position=None, running_max={"next": earliest})
    wait = -F.col("next.at") - F.col("at")
    back = F.coalesce(wait <= within_days * DAY, F.lit(False))
    return (seen.filter(~F.col("is_start"))
            .select("row_id", "patient", back.cast("int").alias("returned"), F.when(back, -F.col("next.row_id")).alias("next_row_id"),
                    F.when(back, wait / DAY).alias("days_to_return"), F.col("recorded").cast("int").alias("recorded"))
            .withColumn("agrees", F.col("returned") == F.col("recorded")))


def merged_stays(df: DataFrame, within_days: int = 30) -> DataFrame:
    """Stays of every patient: encounters that share a moment, directly or
    through others, are one.  ``readmitted`` is 1 if the next stay starts within
    ``within_days``.  Encounters without a real patient, a readable START or a
    usable LOS take no part.

    On a time line of starts and ends, a stay lasts while the number of open
    encounters is above zero; so a patient with very many needs no single task."""
    start = F.unix_micros(parse_start("START"))
    visits = (df.select(real_id("PATIENT").alias("patient"), start.alias("at"), nan_to_null("LOS").alias("los"))
              .dropna().filter((F.col("los") >= 0) & (F.col("los") < float("inf"))))
    end = F.col("at") + F.round(F.least("los", F.lit(LONGEST_STAY)) * 86_400).cast("long") * 1_000_000
    events = visits.select("patient", F.inline(F.array(
        F.struct("at", F.lit(1).alias("opens")), F.struct(end.alias("at"), F.lit(-1).alias("opens")))))
    order = [F.col("at").asc(), F.col("opens").desc()]  # an encounter's last moment belongs to it
    line = ordered_scan(events, ["patient"], order, position="place", running_sums={"open": F.col("opens")})
    edges = line.filter(F.col("open") == F.when(F.col("opens") == 1, 1).otherwise(0))
    stays = ordered_scan(edges, ["patient"], order, position=None, lag_cols=["at", "place"], lead_cols=["at"]).filter("opens = -1")
    wait = (F.col("_next.at") - F.col("at")) / DAY
    return stays.select(
        "patient", F.timestamp_micros("_prev.at").alias("stay_start"), F.timestamp_micros("at").alias("stay_end"),
        ((F.col("place") - F.col("_prev.place") + 1) / 2).cast("long").alias("encounters"),
        ((F.col("at") - F.col("_prev.at")) / DAY).alias("days"), wait.alias("days_to_next"),
        F.coalesce(wait <= within_days, F.lit(False)).cast("int").alias("readmitted"))

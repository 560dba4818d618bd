"""Landed CSV files ("drops"): choosing each folder's active file and
parsing file contents into typed encounter records.

A drop is one row (folder, file_name, received_at, content).  Files are
the unit of parallelism: ``mapInArrow`` tokenises each file's text with
Python's CSV reader (quote-aware, so quoted commas and line breaks
survive), and everything after that -- matching header names to columns,
nulling missing-value tokens, typing -- is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import parse_double, parse_int
from riskloom.sources.tables import ENCOUNTER_SCHEMA

# Candidate file names of a landing folder, in precedence order.
CANDIDATES = ("readmission_test_data.csv", "test_dataset.csv", "dataset.csv")

# Field texts read as missing (the usual CSV reader defaults).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
                  "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
                  "-1.#QNAN")

DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

# Columns a header must name at least one of (the extract's columns).
KNOWN_COLUMNS = ("row_id",) + tuple(f.name for f in ENCOUNTER_SCHEMA.fields)

# Typed record: every encounter column plus an optional stored score.
RECORD_SCHEMA = T.StructType(list(ENCOUNTER_SCHEMA.fields) +
                             [T.StructField("Risk_Score", T.DoubleType())])

_TOKENS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
])


def site_of(folder) -> "F.Column":
    """The site that a landing folder belongs to: its path up to the last '/'."""
    return F.regexp_replace(folder, r"(?s)/[^/]*\z", "")


def candidate_rank(file_name) -> "F.Column":
    """1-based precedence of a candidate name; null for other names."""
    expr = None
    for i, name in enumerate(CANDIDATES, start=1):
        cond = F.col(file_name) == name if isinstance(file_name, str) else file_name == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def choose_active(drops: DataFrame) -> DataFrame:
    """Per folder holding a candidate: the candidate of best precedence
    (drop_id, file_name, rank) and the number of candidates.  Readability
    is not considered.  One partial aggregate per folder."""
    ranked = drops.withColumn("rank", candidate_rank("file_name")).filter(F.col("rank").isNotNull())
    return (ranked.groupBy("folder")
            .agg(F.min_by(F.struct("drop_id", "file_name", "rank"), F.col("rank")).alias("a"),
                 F.count(F.lit(1)).cast("int").alias("candidates"))
            .select("folder", "a.drop_id", "a.file_name", F.col("a.rank").cast("int").alias("rank"),
                     "candidates"))


def token_reader(known: tuple[str, ...] = KNOWN_COLUMNS, most: int = 2_000):
    """A function that turns batches of files into batches of at most ``most``
    records, so that memory does not grow with the number of files."""
    known = frozenset(known)

    # Defined here rather than at module level so that the function shipped
    # to Python workers carries its own code and needs no package import.
    def _tokenize_file(text):
        """Header, records and the reason a file is unreadable (or None)."""
        import csv
        import io
        if text is None:
            return None, [], "empty"
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.strip("\r\n") == "":
            return None, [], "empty"
        csv.field_size_limit(max(csv.field_size_limit(), len(text)))  # a field may be as long as the file
        try:
            rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        except csv.Error:
            return None, [], "malformed"
        if not rows:
            return None, [], "empty"
        header, records = rows[0], rows[1:]
        if not any(h in known for h in header):
            return header, [], "no_known_columns"
        if any(len(r) != len(header) for r in records):
            return header, [], "field_count_mismatch"
        return header, records, None

    def rows_of(drop_id, text):
        header, records, reason = _tokenize_file(text)
        if reason is not None:
            yield drop_id, None, header, None, reason
        elif not records:
            yield drop_id, 0, header, None, None
        for i, record in enumerate(records, start=1):
            yield drop_id, i, header, record, None

    def run(batches):
        import itertools

        import pyarrow as pa
        texts = pa.list_(pa.string())
        schema = pa.schema([("drop_id", pa.int64()), ("record_no", pa.int32()), ("header", texts), ("fields", texts), ("reason", pa.string())])
        rows = (row for batch in batches for drop_id, text in zip(batch["drop_id"], batch["content"])
                for row in rows_of(drop_id.as_py(), text.as_py()))
        while part := list(itertools.islice(rows, most)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return run


def tokenize(drops: DataFrame) -> DataFrame:
    """One row per data record of every readable file (``record_no`` from
    1, with the file's header), or one row with a ``reason`` for an
    unreadable file."""
    return drops.select("drop_id", "content").mapInArrow(token_reader(), _TOKENS_SCHEMA)


def _field(name: str) -> "F.Column":
    """The text under a header name; null if there is none."""
    return F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))


# Spark generates a step with a lambda as many short methods.  Without one, a
# step over all columns is a single method, too long for the JVM to compile.
def _named(name: str) -> "F.Column":
    """Whether the header has this name."""
    return F.exists("header", lambda h: h == name)


def _present(text: str) -> "F.Column":
    """A text, or null for a missing-value token."""
    return F.get(F.filter(F.array(text), lambda t: ~t.isin(*MISSING_TOKENS)), F.lit(0))


def typed_records(tokens: DataFrame) -> DataFrame:
    """Typed encounter records from tokenised files: header names match
    columns exactly, absent columns are null, missing-value tokens are
    null, numbers that do not parse are null, integers go through double
    and are truncated.  Adds ``has_score`` / ``has_outcome`` (the file's
    header names the column)."""
    # Fields are looked up in a step of their own: typing reads each several times.
    recs = (tokens.filter(F.col("reason").isNull() & (F.col("record_no") > 0))
            .select("drop_id", "record_no", _named("Risk_Score").alias("has_score"), _named("READMISSION_30").alias("has_outcome"),
                    *[_field(f.name).alias(f.name) for f in RECORD_SCHEMA.fields]))
    cols = []
    for f in RECORD_SCHEMA.fields:
        # Missing-value tokens do not parse as numbers either.
        if isinstance(f.dataType, T.DoubleType):
            v = parse_double(f.name)
        elif isinstance(f.dataType, T.IntegerType):
            v = parse_int(f.name)
        else:
            v = _present(f.name)
        cols.append(v.cast(f.dataType).alias(f.name))
    return recs.select(
        "drop_id", F.col("record_no").cast("int").alias("record_no"), *cols,
        "has_score", "has_outcome",
        _present("READMISSION_30").alias("outcome_text"))


def file_status(tokens: DataFrame) -> DataFrame:
    """Per file: readable, the reason if not, and the number of records."""
    return (tokens.groupBy("drop_id")
            .agg(F.max("reason").alias("reason"),
                 F.count_if(F.col("record_no") > 0).cast("int").alias("n"))
            .select("drop_id", F.col("reason").isNull().alias("readable"), "reason",
                    F.when(F.col("reason").isNull(), F.col("n")).alias("records")))


def active_drops(drops: DataFrame) -> DataFrame:
    """The rows of ``drops`` that are their folder's active file."""
    active = choose_active(drops).select("drop_id")
    return drops.join(active, "drop_id", "left_semi")


def audit(drops: DataFrame) -> DataFrame:
    """Every landed file: candidate, active, readable, records, and late
    (received more than a day after its folder's first file)."""
    active = choose_active(drops).select("drop_id", F.lit(True).alias("active"))
    status = file_status(tokenize(drops))
    first = F.min(F.unix_micros("received_at")).over(Window.partitionBy("folder"))
    day = 24 * 3600 * 1_000_000
    base = drops.select("drop_id", "file_name",
                        (F.unix_micros("received_at") - first > day).alias("late"))
    out = base.join(active, "drop_id", "left").join(status, "drop_id", "left")
    return out.select("drop_id", F.col("file_name").isin(*CANDIDATES).alias("candidate"),
                      F.coalesce("active", F.lit(False)).alias("active"),
                      F.coalesce("readable", F.lit(False)).alias("readable"),
                      "records", "late")

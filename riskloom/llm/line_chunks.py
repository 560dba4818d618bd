"""Remove passages that repeat across documents, in content-defined chunks of lines.

Texts are broken into short lines, at line feeds and after punctuation, so
that a passage set into the middle of a paragraph has lines of its own.  A
rolling hash over the hashes of two lines chooses boundaries: the smallest in
every window of lines.  Copies of a passage so share their boundaries, whatever
stands before them.  At a boundary begins a chunk, the fewest lines with enough
words.  Equal chunks pair a passage with its first copy; both are then compared,
extended line by line to both sides as far as they are the same, and all but the
first copy go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import job_dir

# Up to blanks after punctuation, or to a line feed and the blanks around it.
# Nothing is tried twice, which keeps cutting fast on texts of any length.
LINE = r"(?=[\s\S])[^.,;:!?\n]*+(?:[.,;:!?]++(?!\s)[^.,;:!?\n]*+)*+[.,;:!?]*+\s*+"
WINDOW = 3  # lines, of which one at least is a boundary


def lines_of(text: Column) -> Column:
    """``text`` cut into lines; put together, they give the text.

    Each line but the first has a word."""
    return F.regexp_extract_all(text, F.lit(LINE), 0)


def ended(lines: Column) -> Column:
    """``lines`` without blanks at their end: the last line of a text may have none."""
    return F.rtrim(lines, F.lit(" \t\n\v\f\r"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def is_boundary(rolling: Column, i: Column) -> Column:
    """Whether the hash at ``i`` is the smallest of a window of three lines."""
    own = F.get(rolling, i)
    left, left2, right, right2 = (F.coalesce(own <= F.get(rolling, i + n), F.lit(True)) for n in (-1, -2, 1, 2))
    return right & (left | right2) | left & left2


def chunks(text: Column, min_words: int) -> Column:
    """``place``, ``hash`` and ``width`` in lines of the chunks of a text.

    They begin at the boundaries.  A line with ``min_words`` words is a chunk of
    its own.  The last lines, with fewer words up to the end of the text, begin
    none."""
    def enough(found: Column) -> Column:
        return found % 1000 >= min_words

    def add(found: Column, n: Column) -> Column:
        """One more line, counted in the thousands, unless there are enough words."""
        return F.when(enough(found), found).otherwise(found + n + 1000)

    def chunk_at(hashes: Column, words: Column, i: Column) -> Column:
        """The fewest lines from ``i`` on with enough words: mostly four at most."""
        few = F.aggregate(F.slice(words, i + 1, 4), F.lit(0), add)
        counted = bound(few, lambda found: F.when(enough(found), found).otherwise(
            F.aggregate(F.slice(words, i + 5, min_words - 3), found, add)))
        return bound(counted, lambda found: F.when(enough(found), bound(F.floor(found / 1000).cast("int"), lambda width: F.struct(
            i.alias("place"), F.xxhash64(F.slice(hashes, i + 1, width)).alias("hash"), width.alias("width")))))

    def found(hashes: Column, words: Column) -> Column:
        pairs = F.transform(hashes, lambda line, i: F.xxhash64(line, F.get(hashes, i + 1)))
        return bound(pairs, lambda rolling: F.transform(
            words, lambda n, i: F.when((n >= min_words) | is_boundary(rolling, i), chunk_at(hashes, words, i))))

    return F.array_compact(bound(lines_of(text), lambda lines: bound(
        F.transform(lines, lambda line: F.xxhash64(ended(line))), lambda hashes: bound(
            F.transform(lines, lambda line: F.least(F.regexp_count(line, F.lit(r"\S++")), F.lit(min_words))),
            lambda words: found(hashes, words)))))


def first_copies(chunks: DataFrame) -> DataFrame:
    """The ``first`` place of every chunk that has several."""
    at = F.struct("doc_id", "place")
    return chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"), F.min(at).alias("first")).filter("copies > 1").select("hash", "first")


def repeated_runs(chunks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs of chunks that are also at an earlier place.

    ``chunks`` has ``doc_id``, ``place``, ``hash`` and ``width``.  A run has
    ``size`` lines from ``start`` on, and its first chunk has ``width``; the first
    copy begins at ``first_start`` of the document ``first_id``.
    """
    later = chunks.join(firsts, "hash").filter(F.struct("doc_id", "place") != F.col("first")).select(
        "doc_id", "place", "width", F.col("first.doc_id").alias("first_id"), (F.col("place") - F.col("first.place")).alias("shift"))
    along = Window.partitionBy("doc_id", "first_id", "shift").orderBy("place")
    opens = F.coalesce(F.col("place") - F.lag("place").over(along) > WINDOW, F.lit(True)).cast("int")
    return (later.withColumn("opens", opens).withColumn("series", F.sum("opens").over(along))
            .groupBy("doc_id", "first_id", "shift", "series")
            .agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + 1).alias("size"),
                 F.min_by("width", "place").alias("width"))
            .select("doc_id", "start", "size", "width", "first_id", (F.col("start") - F.col("shift")).alias("first_start")))


def equal_ranges(texts: DataFrame, runs: DataFrame, min_words: int, folder: str) -> DataFrame:
    """``doc_id`` and the ``ranges`` of lines, from the first to the last, that
    equal their first copy.  The compared parts are written to ``folder``.

    The lines of a run are compared by SHA-256, those around it one by one.  In
    what a run and its copy share there is a boundary less than a window before
    the run's start if any lines are, and fewer than ``min_words`` words follow
    the next boundary: with more, the run would go on.
    """
    parts = runs.select("doc_id", "start", "size").union(runs.select("first_id", "first_start", "size")).distinct()
    wanted = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("parts"))

    def lines_in(pattern: str, start: Column) -> Column:
        """Number of lines that a match of ``pattern`` at line ``start`` touches."""
        return F.size(lines_of(F.regexp_extract(F.array_join(F.slice("lines", start + 1, min_words + 1), ""), pattern, 0)))

    start, size = F.col("part.start"), F.col("part.size")
    read = (texts.join(wanted, "doc_id").select("doc_id", "parts", lines_of(F.col("text")).alias("lines"))
            .select("doc_id", "lines", F.explode("parts").alias("part"))
            .select("doc_id", "part.start", "part.size",
                    F.unhex(F.sha2(ended(F.array_join(F.slice("lines", start + 1, size), "")), 256)).alias("print"),
                    F.slice("lines", start + size + 1, WINDOW - 1 + lines_in(
                        rf"\A(?:\S++\s*+){{0,{min_words - 1}}}", start + size + WINDOW - 1)).alias("next"),
                    F.reverse(F.slice("lines", F.greatest(start - WINDOW + 2, F.lit(1)), F.least(start, F.lit(WINDOW - 1)))).alias("last")))
    # Both sides of a pair read the written parts, so that texts are cut once.
    read.write.parquet(f"{folder}/parts")
    read = texts.sparkSession.read.parquet(f"{folder}/parts")
    pairs = (runs.alias("run")
             .join(read.alias("own"), [F.col(f"run.{c}") == F.col(f"own.{c}") for c in ("doc_id", "start", "size")])
             .join(read.alias("first"), [F.col("run.first_id") == F.col("first.doc_id"), F.col("run.first_start") == F.col("first.start"),
                                         F.col("run.size") == F.col("first.size")]))
    # Within a document, the first copy ends before the next one begins.
    apart = (F.col("run.doc_id") != F.col("run.first_id")) | (F.col("run.start") - F.col("run.first_start") >= F.col("run.width"))
    equal = F.col("own.print") == F.col("first.print")

    def alike(side: str) -> Column:
        """Number of lines on a side of the run that both have."""
        own = F.col(f"own.{side}")
        differs = F.array_position(F.zip_with(own, f"first.{side}", lambda a, b: ended(a).eqNullSafe(ended(b))), False)
        return F.when(differs > 0, differs - 1).otherwise(F.size(own))

    found = pairs.filter(apart & equal).select("run.doc_id", (F.col("run.start") - alike("last")).alias("start"),
                                               (F.col("run.start") + F.col("run.size") - 1 + alike("next")).alias("end"))
    # Ranges that touch or overlap become one.
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("range", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges")))


def without(lines: Column, ranges: Column) -> Column:
    """The text of ``lines`` outside the ``ranges``, which are in order and apart."""
    after = F.concat(F.array(F.lit(0)), F.transform(ranges, lambda r: r["end"] + 1))
    until = F.concat(F.transform(ranges, lambda r: r["start"]), F.array(F.size(lines)))
    return F.array_join(F.zip_with(after, until, lambda a, b: F.array_join(F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))), "")), "")


def remove_repeated_passages(docs: DataFrame, min_words: int, removed: str = "removed") -> DataFrame:
    """``docs`` without the later copies of passages that repeat.

    Needs ``doc_id`` and ``text``; other columns are kept, and the number of
    characters taken out is added under the name ``removed``.  A passage is a
    run of whole lines with ``min_words`` words or more; its copy with the
    smallest ``doc_id`` stays.  All rows are kept, and a text may become
    empty.  Null and empty texts and rows with a null ``doc_id`` stay as they
    are; rows with equal ``doc_id`` count as one document.  A copy of at least
    ``min_words`` words and two lines goes whole; where one of its earlier
    copies ends and another one goes on, up to two lines may stay.
    """
    known = docs.filter("doc_id is not null")
    texts = known.select("doc_id", "text")
    spark, table = docs.sparkSession, job_dir(docs.sparkSession, "line_hashes")
    texts.select("doc_id", F.inline(chunks(F.col("text"), min_words))).write.parquet(f"{table}/chunks")
    found = spark.read.parquet(f"{table}/chunks")
    # Written, so that a chunk with very many copies can be split or joined in place.
    first_copies(found).write.parquet(f"{table}/firsts")
    repeated_runs(found, spark.read.parquet(f"{table}/firsts")).write.parquet(f"{table}/runs")
    gone = equal_ranges(texts, spark.read.parquet(f"{table}/runs"), min_words, table).select(
        F.col("doc_id").alias("_gone_id"), F.col("ranges").alias("_gone"))

    # The same rows by the same key as above, so that texts are moved once.
    found = known.join(gone, known["doc_id"] == gone["_gone_id"], "left")
    repeats = F.col("_gone").isNotNull()
    kept = bound(lines_of(F.col("text")), lambda lines: without(lines, F.col("_gone")))
    cut = found.withColumn("_kept_text", F.when(repeats, kept).otherwise(F.col("text"))).select(
        *[F.col("_kept_text").alias("text") if c == "text" else c for c in docs.columns],
        F.when(repeats, F.length("text") - F.length("_kept_text")).otherwise(0).alias(removed))
    return cut.unionByName(docs.filter("doc_id is null").withColumn(removed, F.lit(0)))

"""Personal identifiers in texts: fixed forms first, then forms learned from context.

E-mail and IP addresses, payment cards and international phone numbers are found
by their form and serve as seeds.  The words around them are lexical patterns.
Strings that nearly have such a form (a card with a typing error, a number
without its country code, an address without a domain) are instances whose kind
is not known.  Patterns and instances make a graph: a pattern scores by the share
of its instances known to be of one kind, an instance by the best pattern it
stands in, and both are scored in turn over the whole corpus.  What reliable
patterns find becomes known and supports more patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import job_dir

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the test before the first digit keep long runs linear.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LONGEST_NAME = 64  # characters of an instance, or of the words of a pattern
SHORTEST_NUMBER = 7  # digits that a number needs to be an instance
CONTEXT = 100  # characters in which the words around an instance are sought

Span = tuple[int, int]


def email_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Addresses, and those whose domain has no dot."""
    found, close, end = [], [], 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            # A domain ends before a dot that no name follows.
            if start < at and "." in domain[0]:
                end = domain.end()
                found.append((start, end))
            elif start < at:
                close.append((start, domain.end()))
        at = text.find("@", max(at + 1, end))
    return found, close


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def is_card(text: str) -> bool:
    """12 to 19 digits whose weighted sum ends in zero (Luhn)."""
    digits = [int(d) for d in digits_of(text[:40])]  # 19 digits with separators are shorter
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def fixed_spans(text: str) -> tuple[list[tuple[int, int, int]], list[Span]]:
    """Identifiers of a fixed form as (start, kind, end), and near misses."""
    emails, close = email_spans(text)
    found = [(s, 0, e) for s, e in emails]
    for kind, form, valid in ((1, DOTTED, is_ip), (2, DIGITS, is_card), (3, DIALLED, is_phone)):
        for m in form.finditer(text):
            if valid(m[0]):
                found.append((m.start(), kind, m.end()))
            elif len(digits_of(m[0])) >= SHORTEST_NUMBER:
                close.append(m.span())
    return sorted(found), apart(close, found)


def apart(close: list[Span], found: list[tuple[int, int, int]]) -> list[Span]:
    """The near misses that overlap neither ``found`` nor an earlier one."""
    taken = sorted([(s, 0, e) for s, _, e in found] + [(s, 1, e) for s, e in set(close)], key=lambda t: (t[0], t[1], -t[2]))
    kept, reached = [], 0
    starts = [s for s, missed, _ in taken if not missed] + [float("inf")]
    upcoming = 0
    for start, missed, end in taken:
        if not missed:
            upcoming += 1
        elif start >= reached and end <= starts[upcoming]:
            kept.append((start, end))
        else:
            continue
        reached = max(reached, end)
    return kept


def patterns_at(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the words on both sides of it."""
    low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
    before, after = text[low:start].lower().split(), text[end:high].lower().split()
    if low and before and not text[low - 1].isspace():
        before = before[1:]  # cut off
    if high < len(text) and after and not text[high].isspace():
        after = after[:-1]
    found = []
    if len(before) >= 2:
        found.append(f"{before[-2]} {before[-1]} *")
    if before and after:
        found.append(f"{before[-1]} * {after[0]}")
    return [p for p in found if len(p) <= LONGEST_NAME]


def scan(text: str | None) -> dict[str, list]:
    """The ``spans`` of fixed form in a text, and all ``mentions`` for the graph.

    The kind of a near miss is -1."""
    found, close = fixed_spans(text) if text else ([], [])
    mentions = [{"kind": kind, "start": s, "end": e, "instance": text[s:e].lower(), "patterns": patterns_at(text, s, e)}
                for s, kind, e in [*found, *((s, -1, e) for s, e in close)] if e - s <= LONGEST_NAME]
    return {"spans": [{"start": s, "kind": kind, "end": e} for s, kind, e in found], "mentions": mentions}


SPAN = "struct<start: int, kind: int, end: int>"
FOUND = f"spans array<{SPAN}>, mentions array<struct<kind: int, start: int, end: int, instance: string, patterns: array<string>>>"


def learned_instances(mentions: DataFrame, min_support: int, min_share: float, rounds: int) -> DataFrame:
    """``instance`` and ``kind`` of the near misses that reliable patterns find.

    ``mentions`` has ``kind`` (-1: not known), ``instance`` and ``pattern``.
    A pattern counts every instance once, however often it is repeated.  It is
    reliable for a kind if that kind makes up ``min_share`` of its instances,
    weighted by their own scores, and ``min_support`` of them in number.
    """
    edges = mentions.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")).checkpoint()
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances"))
    seeds = edges.filter("kind >= 0").select("pattern", "kind", F.lit(1.0).alias("score"))
    # Only patterns with a known instance can gain a score in the first round, and
    # only those of near misses later on.
    open_edges = edges.filter("kind < 0").select("pattern", "instance").checkpoint()
    learned, known = None, -1
    for _ in range(rounds):
        support = seeds
        if learned is not None:
            support = seeds.unionByName(open_edges.join(learned, "instance").select("pattern", "kind", "score"))
        reliable = (support.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("support"), F.sum("score").alias("weight"))
                    .join(sizes, "pattern").withColumn("share", F.col("weight") / F.col("instances"))
                    .filter((F.col("support") >= min_support) & (F.col("share") >= min_share)))
        best = F.max(F.struct(F.col("share").alias("score"), (-F.col("kind")).alias("first"))).alias("best")
        learned = (open_edges.join(reliable, "pattern").groupBy("instance").agg(best)
                   .select("instance", (-F.col("best.first")).alias("kind"), "best.score").checkpoint())
        count = learned.count()
        if count == known or not count:
            break
        known = count
    return learned.select("instance", "kind")


def find_identifiers(docs: DataFrame, min_support: int = 3, min_share: float = 0.8, rounds: int = 5) -> DataFrame:
    """``doc_id``, its ``fixed`` spans and ``all_spans`` with the learned ones.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Spans
    are sorted by ``start`` and hold the number of their kind in :data:`KINDS`
    and their ``end``, both in code points.  Every row gives a row, repeated
    ones too; null and empty texts have no spans.  Instances, and the words of a
    pattern together, have at most 64 characters; fixed forms may be longer.
    """
    @F.pandas_udf(FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=["spans", "mentions"])

    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "personal_data")
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scanned("text").alias("found"))
     .select("doc_id", "row", "found.*").write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    mentions = found.select("row", F.explode("mentions").alias("mention")).select("row", "mention.*")
    learned = learned_instances(mentions.select("kind", "instance", F.explode("patterns").alias("pattern")), min_support, min_share, rounds)
    added = (mentions.filter("kind < 0").drop("kind").join(learned, "instance")
             .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added")))
    spans = F.sort_array(F.concat("spans", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return found.join(added, "row", "left").select("doc_id", F.col("spans").alias("fixed"), spans.alias("all_spans"))


def number_of(spans: Column, name: str) -> Column:
    """How many spans are of the kind ``name``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(name))).cast("long")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

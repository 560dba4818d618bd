"""Evaluate captured URLs against dated filter lists, as of their fetch time.

List entries name a domain, with its subdomains, or a whole URL, and say from
when on they block, allow or no longer apply.  Each entry is valid until the
next one for the same name.  A capture is looked up under its URL and every
domain above its host; the most specific entry that was active decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_scan

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
LONGEST_HOST = 253  # of a domain name; a longer host has no domains above it


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without a final dot; empty if it has none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", "")


def lookup_names(url: Column) -> Column:
    """Names an entry may have to match a URL, the most specific first."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = F.when((F.length(host) <= LONGEST_HOST) & ~host.startswith("["), above).otherwise(F.array(host))
    return F.concat(F.array(F.regexp_replace(url, "#.*$", "")), domains)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``name``, ``action``, ``valid_from`` and ``valid_to`` of dated entries.

    ``entries`` has ``name``, ``action`` and ``dated``.  The last entry of a
    name has no end.  Of entries for one name and time the last action by
    name counts, since the others are valid for no time.  Rows with a null
    take no part.
    """
    whole = entries.select("name", "action", "dated").dropna().distinct()
    scan = ordered_scan(whole, ["name"], [F.col("dated").asc(), F.col("action").asc()], position=None, lead_cols=["dated"])
    return (scan.select("name", "action", F.col("dated").alias("valid_from"), F.col("_next.dated").alias("valid_to"))
            .filter("valid_to is null or valid_to > valid_from"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The deciding entry of every capture at its fetch time.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; other columns
    are ignored.  Returns those three with ``action``, ``name`` and
    ``valid_from`` of the deciding entry, null where none was active, the URL
    is null or the fetch time is unknown.  Entries that remove a name from the
    list decide nothing.  Repeated captures give repeated rows.

    Captures and intervals stand on one time line per name, where each capture
    reads the last interval begun before it.  No pairs are formed, and a name
    with a large share of the captures is scanned in segments.
    """
    fixed = captures.select("capture_id", "url", "fetched_at").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    probes = (fixed.filter("url is not null and fetched_at is not null")
              .select("_row", "fetched_at", F.posexplode(lookup_names(F.col("url"))).alias("depth", "name"))
              .select("name", F.col("fetched_at").alias("at"), F.lit(1).alias("is_probe"), "_row", "depth"))
    intervals = validity_intervals(entries)
    line = probes.unionByName(
        intervals.select("name", F.col("valid_from").alias("at"), F.lit(0).alias("is_probe"),
                         F.struct("valid_from", "valid_to", "action").alias("interval")), allowMissingColumns=True)
    seen = ordered_scan(line, ["name"], [F.col("at").asc(), F.col("is_probe").asc(), F.col("_row").asc(), F.col("depth").asc()],
                        position=None, running_max={"active": F.col("interval")})
    deciding = (seen.filter("is_probe = 1 and active.action != 'remove' and (active.valid_to is null or at < active.valid_to)")
                .groupBy("_row").agg(F.min_by(F.struct("name", "active"), "depth").alias("by")))
    return fixed.join(deciding, "_row", "left").select(
        "capture_id", "url", "fetched_at", F.col("by.active.action").alias("action"), F.col("by.name").alias("name"),
        F.col("by.active.valid_from").alias("valid_from"))

"""Dated URL lists against evaluating every entry for every capture."""

import datetime
import random

from pyspark.sql import functions as F

from riskloom.llm import url_filters


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


def brute(captures, entries):
    out = []
    for capture, url, at in captures:
        decision = None
        if url is not None and at is not None:
            host = url.split("//")[1].split("/")[0].lower() if "//" in url else ""
            labels = host.split(".")
            for name in [url.split("#")[0], *(".".join(labels[i:]) for i in range(len(labels)))]:
                past = [(d, a) for n, a, d in entries if n == name and a and d and d <= at]
                if past and max(past)[1] != "remove":
                    decision = (max(past)[1], name, max(past)[0])
                    break
        out.append((capture, *(decision or (None, None, None))))
    return sorted(out, key=str)


def test_same_as_checking_every_entry(spark):
    rng = random.Random(1)
    hosts = ["a.example.org", "example.org", "b.example.org", "org", "spam.test", "x.y.spam.test"]
    urls = [f"https://{h}/p{i}#top" for h in hosts for i in range(2)]
    entries = [(rng.choice([*hosts, *(u.split("#")[0] for u in urls)]), rng.choice(["block", "allow", "remove"]), day(rng.randrange(20)))
               for _ in range(120)] + [(None, "block", day(1)), ("org", None, day(1)), ("org", "block", None)]
    captures = [(i, rng.choice(urls), day(rng.randrange(22))) for i in range(300)]
    captures += [(1000, None, day(3)), (1001, urls[0], None), (1002, "no url at all", day(9)), (1002, "no url at all", day(9)), (None, urls[1], day(9))]
    got = url_filters.judge_captures(
        spark.createDataFrame([(*c, "x") for c in captures], "capture_id long, url string, fetched_at timestamp, name string"),
        spark.createDataFrame(entries, "name string, action string, dated timestamp"))
    assert sorted(((r["capture_id"], r["action"], r["name"], r["valid_from"]) for r in got.collect()), key=str) == brute(captures, entries)


def test_hosts(spark):
    cases = {"http://User:pw@WWW.Example.com:8080/a?b": "www.example.com", "//cdn.example.com./x": "cdn.example.com",
             "http://[2001:db8::1]:80/": "[2001:db8::1]", "mailto:a@b": "", "": "", "https://h?x//y": "h"}
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r[0]: r[1] for r in rows.select("url", url_filters.url_host(F.col("url"))).collect()} == cases


def test_no_entries_and_no_captures(spark):
    captures = spark.createDataFrame([(1, "http://a.b/", day(1))], "capture_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "name string, action string, dated timestamp")
    assert [r["action"] for r in url_filters.judge_captures(captures, entries).collect()] == [None]
    assert url_filters.judge_captures(captures.limit(0), entries).count() == 0


def test_very_long_host_has_no_domains_above(spark):
    rows = spark.createDataFrame([("http://" + "a." * 100_000 + "org/",)], "url string")
    assert rows.select(F.size(url_filters.lookup_names(F.col("url")))).first()[0] == 2

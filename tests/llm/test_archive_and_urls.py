"""The record archive and the URL rules against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from faresight.llm.archive import read_payloads, read_records, record_digests, write_archive
from faresight.llm.urls import DEFAULT_RULES, GlobAutomaton, Rule, judge_urls
from faresight.llm._bytes import flat

PAGES = [(3, "http://a.b/x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (None, "v", "z"),
         (7, "w", "z"), (7, "w", "z"), (8, "w", "long" * 5000)]


def _pages(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")


def test_archive_round_trip(spark, tmp_dir):
    write_archive(_pages(spark, PAGES), f"{tmp_dir}/a")
    rows = record_digests(spark, f"{tmp_dir}/a").collect()
    assert len(rows) == len(PAGES)
    by_id = {r.page_id: r for r in rows}
    for page, _, html in PAGES:
        data = (html or "").encode()
        assert by_id[page].payload_bytes == len(data)
        assert by_id[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert (by_id[1].record_type, by_id[3].record_type, by_id[3].refers_to) == ("response", "revisit", 1)
    assert (by_id[2].record_type, by_id[5].refers_to, by_id[None].refers_to) == ("response", 2, 7)
    assert sorted(r.record_type for r in rows if r.page_id == 7) == ["response", "revisit"]
    assert read_payloads(spark, f"{tmp_dir}/a").count() == 4
    for r in read_records(spark, f"{tmp_dir}/a").collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert body == (bytes(r.payload) if r.record_type == "response" else b"") + b"\r\n\r\n" and len(body) == size + 4


def test_archive_keeps_short_copies_and_takes_empty_tables(spark, tmp_dir):
    write_archive(_pages(spark, PAGES), f"{tmp_dir}/b", min_bytes=9)
    assert record_digests(spark, f"{tmp_dir}/b").where("record_type = 'revisit'").count() == 1
    write_archive(_pages(spark, []), f"{tmp_dir}/c")
    assert record_digests(spark, f"{tmp_dir}/c").count() == 0


def test_damaged_payload_is_noticed(spark, tmp_dir):
    write_archive(_pages(spark, PAGES[:1]), f"{tmp_dir}/d")
    spark.read.parquet(f"{tmp_dir}/d/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{tmp_dir}/e/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_payloads(spark, f"{tmp_dir}/e").collect()


def test_url_rules(spark):
    urls = {0: None, 1: "no scheme.net/", 2: "http://x.NET/a?b", 3: "https://net", 4: "http://net/", 5: "s://w.example.net/en/1",
            6: "s://example.net/enx", 7: "s://myexample.com/de/", 8: "s://a.example.com/de/x#y", 9: "s://q.org/fr/", 10: "s://a.com/b.net/c",
            11: "s://" + "a" * 9000 + ".net/x", 12: ""}
    pages = spark.createDataFrame([(k, v, "x") for k, v in urls.items()], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    rules = {k: r.rule for k, r in rows.items() if r.rule}
    assert rules == {2: "net/", 4: "net/", 5: "example.net/en/", 6: "net/", 8: "example.com/de/", 9: "org/fr/", 11: "net/"}
    assert (rows[2].host, rows[2].path, rows[1].host, rows[3].host, rows[3].path) == ("x.net", "/a", "", "net", "")
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, (), "block").collect()} == {"block"}
    wild = judge_urls(pages, (Rule("*.net/*/1", "block"),)).where("rule is not null").collect()
    assert [r.page_id for r in wild] == [5]


def test_url_rules_like_plain_matching(spark):
    rng = random.Random(31)
    rules = [(r.site.partition("/")[0], "/" + r.site.partition("/")[2], r) for r in DEFAULT_RULES]
    urls = ["://".join([rng.choice(["http", "s"]), ".".join(rng.choices(["a", "example", "net", "com", "ORG", "org"], k=rng.randint(1, 4)))])
            + rng.choice(["", "/", "/en/", "/de/x", "/fr/", "/fr", "/en"]) + rng.choice(["", "?q=/fr/", "#/de/"]) for _ in range(600)]

    def plain(url):
        site = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = site.partition("/")
        host, path = host.lower(), slash + path
        fits = [r for h, p, r in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, key=lambda r: len(r.site), default=None)
        return host, path, best and best.site, best.verdict if best else "allow"

    rows = judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {k: plain(u) for k, u in enumerate(urls)}
    assert len({r.rule for r in rows}) == len(rules) + 1


def test_automaton_spans_words():
    patterns = ["a" * 70 + "b", "x*y", "q"]
    found = GlobAutomaton(patterns).matches(*flat_of(["a" * 70 + "b", "xaay", "x/y", "q", "", "a" * 69 + "b"]))
    assert found.tolist() == [[True, False, False], [False, True, False], [False] * 3, [False, False, True], [False] * 3, [False] * 3]


def flat_of(texts):
    import pyarrow as pa

    return flat(pa.array(texts))

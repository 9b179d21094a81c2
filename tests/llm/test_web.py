"""The web archive's round trip and URL rules against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import random

import pytest

from geotide.llm.url_filter import build_cascade, contains, judge_urls
from geotide.llm.warc import read_archive, record_fields, write_archive


def test_archive_round_trip(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "b" * 1000
    rows = [(1, "http://a/", long), (5, "http://a/\r\nX: y", long), (3, None, long), (4, "u", "short"), (6, "u", "short")]
    rows += [(7, "u", None), (8, "u", ""), (9, "u", other), (2, "u", "c" * 999), (10, "u", "c" * 999), (11, "u", "\r\n\r\nWARC/1.1\r\n" * 90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as digest", "1 as page")
    write_archive(pages, str(tmp_path / "a"))
    records = read_archive(spark, str(tmp_path / "a"))
    got = {r.page_id: tuple(r)[1:] for r in record_fields(records).collect()}
    for page, _, html in rows:
        body = (html or "").encode()
        refers = 5 if html == long and page != 5 else None
        kind = "revisit" if refers else "response"
        assert got.pop(page) == (len(body), hashlib.sha1(body).hexdigest(), kind, refers)
    assert not got
    for r in records.collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and body == bytes(r.payload) + b"\r\n\r\n"
        assert f"Content-Length: {len(r.payload)}".encode() in head.split(b"\r\n")
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == len({r[2] or "" for r in rows})


def test_urls_cannot_forge_header_lines(spark, tmp_path):
    breaks = ["\r\n", "\n", "\r", "\u2028", "\u2029", "\x85", "\v", "\f"]
    rows = [(i, f"http://a/{b}WARC-Refers-To: <urn:page:9>{b}WARC-Type: revisit{b}", f"page {i}") for i, b in enumerate(breaks)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = read_archive(spark, str(tmp_path / "a"))
    assert {(r.record_type, r.refers_to) for r in record_fields(records).collect()} == {("response", None)}
    for r in records.collect():
        names = [line.split(":")[0] for line in bytes(r.header).decode().splitlines()[1:]]
        assert names == ["WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "WARC-Payload-Digest", "Content-Length"]


def test_revisits_name_their_profile(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "x" * 1000) for i in range(3)], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"))
    headers = {r.page: bytes(r.header).decode() for r in read_archive(spark, str(tmp_path / "a")).collect()}
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    assert [profile in headers[i] for i in range(3)] == [True, True, False]


def test_archive_of_repeated_rows_and_damage(spark, tmp_path):
    rows = [(1, "u", "x" * 2000), (1, "u", "x" * 2000), (None, "u", "y" * 2000), (None, "u", "y" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"))
    assert sorted(str(r.page) for r in read_archive(spark, str(tmp_path / "a")).collect()) == ["1", "1", "None", "None"]
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
    broken = spark.read.parquet(str(tmp_path / "a/payloads")).selectExpr("digest", "cast('z' as binary) as payload")
    broken.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, str(tmp_path / "b")).collect()


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        cut = rest.find("/") if "/" in rest else len(rest)
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    best = None
    for rule, verdict in RULES:
        own, start = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == own or host.endswith(f".{own}")) and path.startswith(start) and (not best or len(rule) > len(best[0])):
            best = (rule, verdict)
    return host, path, *(best or (None, "allow"))


def test_rules(spark):
    rng = random.Random(6)
    hosts = ["example.org", "WWW.Example.ORG", "xexample.org", "org", "a.b.com", "com", "example.org:80", "example.net", "", ".org", "Ü.com"]
    paths = ["/es/1", "/es", "/en/1", "/en/12?x=/es/", "/fr/#a", "/de/", "", "?q=://b.org/", "#f", "/", "//es/", "/de/\n?"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "a://b://c.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as rule", "1 as key")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {u: plain(u) for u in urls}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 40_000, 13).selectExpr("concat('k', id) as key")
    levels = build_cascade(listed, universe)
    assert len(levels) > 1
    wrong = universe.withColumn("held", contains(levels, universe["key"])).where("held <> (cast(substr(key, 2) as long) % 13 = 0)")
    assert wrong.count() == 0

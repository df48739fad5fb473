"""URL rules and WARC archives."""

import base64
import hashlib

import oracle
import pytest

from palaver.llm import urls, warc


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages with odd URLs and payloads."""
    rows = [
        (1, "https://A.Example.NET/en/x?q=/de/", "<p>é</p>\r\n\r\nWARC/1.1\r\n\n"),
        (2, "http://example.net/en", None),
        (3, "http://example.net", ""),
        (4, "x://example.com/de/1#top", "<p>é</p>\r\n\r\nWARC/1.1\r\n\n"),
        (5, "http://notexample.com/de/", "line\n" * 30_000),
        (6, None, "same"), (6, None, "same"), (7, "no scheme/de/", "same"), (8, "a\nb://org/fr/?", "x\r"),
        (9, "ftp://www.example.org/fr/a/b", "x\r"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize("joined", [False, True])
def test_url_rules(pages, monkeypatch, joined):
    monkeypatch.setattr(urls, "TRIE_RULES", 0 if joined else 10)
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("example.net", "/en", "net/", "block"),
        3: ("example.net", "", None, "allow"),
        4: ("example.com", "/de/1", "example.com/de/", "block"),
        5: ("notexample.com", "/de/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("org", "/fr/", "org/fr/", "allow"),
        9: ("www.example.org", "/fr/a/b", "org/fr/", "allow"),
    }
    assert urls.judge_urls(pages.where("false")).count() == 0


def test_longest_rule_wins():
    dots = urls.RuleTrie([("block", "org", "")])
    assert [dots.find(host, "/")[1] for host in ("a..org", ".org", "org.", "")] == ["block", "block", None, None]
    trie = urls.RuleTrie([("block", "a.org", ""), ("allow", "a.org", "/x"), ("block", "a.org", "/x/y/"), ("allow", "b.a.org", "")])
    assert trie.find("a.org", "/xyz") == ("a.org/x", "allow")
    assert trie.find("a.org", "/x/y/z") == ("a.org/x/y/", "block")
    assert trie.find("c.b.a.org", "/x/y/z") == ("b.a.org", "allow")
    assert trie.find("aa.org", "/") == (None, None)


def test_url_query_equals_sql(spark, sf001):
    assert oracle.diff(urls.url_verdicts(spark, sf001), sf001, urls.JUDGE_URLS_SQL) == ""


def test_archives_round_trip(spark, pages, tmp_path):
    warc.write_archives(pages, f"{tmp_path}/a", min_bytes=3)
    records = warc.read_archives(spark, f"{tmp_path}/a").collect()
    html = {r.page_id: r.html or "" for r in pages.collect()}
    assert len(records) == 10
    for r in records:
        page_id = int(r.record_id.rpartition(":")[2])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[page_id].encode()).digest()).decode()
        if r.record_type == "response":
            assert r.payload == html[page_id]
        else:
            assert r.payload is None and html[int(r.refers_to.rpartition(":")[2])] == html[page_id]
    kinds = {int(r.record_id.rpartition(":")[2]): r.record_type for r in records}
    assert kinds == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response", 6: "revisit", 7: "response", 8: "response", 9: "response"}
    report = {r.page_id: r for r in warc.record_report(warc.read_archives(spark, f"{tmp_path}/a")).collect()}
    assert report[1].payload_bytes == len(html[1].encode()) and report[1].refers_to == 4
    warc.write_archives(pages.where("false"), f"{tmp_path}/empty")
    assert warc.read_archives(spark, f"{tmp_path}/empty").count() == 0

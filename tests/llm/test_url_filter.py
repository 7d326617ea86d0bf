"""URL verdicts against plain string handling."""

from __future__ import annotations

from riskframe.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
#: url -> host, path, rule, verdict with the list below; all made up for the test.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/en/": ("", "", None, "allow"),
    "http://Example.COM/en/x?y#z": ("example.com", "/en/x", "example.com/en/", "block"),
    "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?q=://x": ("example.com", "", None, "allow"),
    "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
    "http://spam.org/page/?utm_source=a&x=1#top": ("spam.org", "/page/", None, "block"),
    "HTTPS://www.spam.org/page?x=1&ref=b": ("www.spam.org", "/page", None, "block"),
    "http://spam.org/page?x=2": ("spam.org", "/page", None, "allow"),
}
LISTED = ["https://spam.org/page?x=1", "https://spam.org/page?x=1", None, "junk"]


def test_cases(spark):
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate([*CASES, *CASES])],
                                  "page_id int, url string, host string, key int")
    out = url_filter.judge_urls(pages, spark.createDataFrame([(u,) for u in LISTED], "url string"), RULES)
    got = sorted(out.collect())
    assert [tuple(r)[1:5] for r in got] == [*CASES.values(), *CASES.values()]
    nothing = spark.createDataFrame([], "url string")
    assert url_filter.judge_urls(pages, nothing, {}).where("verdict = 'block'").count() == 0
    assert url_filter.judge_urls(pages.limit(0), nothing, RULES).count() == 0


def test_filter_passes_all_listed_and_few_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCKS", 64)
    pages = spark.range(4000).selectExpr("id AS page_id", "concat('http://h', id, '.org/') AS url")
    listed = pages.where("page_id % 10 = 0").select("url")
    got = url_filter.judge_urls(pages, listed, {})
    assert got.where("listed").count() == 400 == got.where("page_id % 10 = 0 AND verdict = 'block'").count()

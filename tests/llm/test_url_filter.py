"""URL rules and their spread to aliases.  All addresses are made up for the test."""

from __future__ import annotations

from basketlens.llm import url_filter as U


def _verdicts(spark, rows: list, rules=U.RULES) -> dict:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(list(rules), "verdict string, rule string")
    found = U.judge_urls(pages.select("page_id", "url"), rules, U.page_aliases(pages)).collect()
    assert len(found) == len(rows)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_the_longest_rule_wins(spark):
    urls = ["http://Example.ORG/en/12?x", "https://a.example.org/es/", "http://example.org/en/2", "http://badexample.org", "http://x.com/de/1#a", "mailto:x", None, "http://x.com/fr/1", "http://com/de/?"]
    found = _verdicts(spark, [(i, u, "") for i, u in enumerate(urls)])
    assert [found[i][2:] for i in range(len(urls))] == [
        ("example.org/en/1", "block"), ("example.org/es/", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
    ]
    assert found[0][:2] == ("example.org", "/en/12") and found[3][:2] == ("badexample.org", "") and found[5][:2] == ("", "")


def test_a_block_reaches_aliases_but_not_allowed_ones(spark):
    canonical = lambda to: f'<head><link href="{to}" rel="canonical"></head>'
    refresh = lambda to: f'<meta http-equiv="refresh" content="0; url={to}">'
    rows = [
        (1, "http://a.net/1", canonical("http://b.net/2#top")), (2, "http://b.net/2", refresh("http://bad.com/de/3")),
        (3, "http://good.com/fr/4", canonical("/5")), (4, "http://good.com/5", refresh("http://a.net/1")), (5, "http://far.net/", None), (5, "http://far.net/", None),
    ]
    found = _verdicts(spark, rows)
    assert {i: v[3] for i, v in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow"}

"""Address verdicts: curated rules, mined rules and odd addresses."""

from __future__ import annotations

from freightlens.llm.url_filters import judged, mined_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_curated_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "ftp://x.example.com/de/#top": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://w.org/fr/a://b": ("w.org", "/fr/a://b", "org/fr/", "allow"),
        "http://w.org?u=/fr/": ("w.org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1, "x") for u in cases], "url string, words int, row string")
    found = judged(pages, RULES)
    assert found.columns == ["url", "words", "row", "host", "path", "rule", "verdict", "mined_rule", "confidence"]
    rows = {x["url"]: x for x in found.collect()}
    for url, expected in cases.items():
        x = rows[url]
        assert (x["host"], x["path"], x["rule"]) == expected[:3]
        assert x["mined_rule"] is not None or x["verdict"] == expected[3]
    assert judged(pages.limit(0), RULES).count() == 0


def test_mined_rules_judge_the_rest(spark):
    urls = [f"http://casino{i % 3}.net/win/{i}" for i in range(30)] + [f"http://news.example.net/en/{i}" for i in range(30)]
    urls += ["http://other.com/win/7", "http://news.com/x"]
    found = {x["url"]: x for x in judged(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()}
    assert (found["http://other.com/win/7"]["verdict"], found["http://other.com/win/7"]["mined_rule"]) == ("block", "path:win")
    assert found["http://news.com/x"]["verdict"] == "allow" and found["http://news.com/x"]["confidence"] == 1.0


def test_redundant_rules_are_dropped(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "block")] * 9 + [(["b"], "allow")] * 9
    rules = mined_rules(spark.createDataFrame(rows, "words array<string>, verdict string"), 0.1, 0.8).collect()
    assert [(x["words"], x["verdict"], x["confidence"]) for x in rules] == [(["a"], "block", 1.0)]

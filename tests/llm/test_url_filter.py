"""URL rules by example, and the model on sites that its labelled table lacks."""

from quotehouse.llm.url_filter import fit, judge_urls, labelled_urls


def test_rules_and_model(spark):
    expected = {
        "http://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "https://x.net/fr/9#a/b": ("x.net", "/fr/9", "net/fr/", "block"),
        "https://mynet.org/fr/": ("mynet.org", "/fr/", None, "allow"),
        "https://b.org?u=http://c.com/": ("b.org", "", None, "allow"),
        "https://www.casino-jackpot.example.org/en/3": ("www.casino-jackpot.example.org", "/en/3", None, "block"),
        "http://cheap-pharma-pills.org/x": ("cheap-pharma-pills.org", "/x", None, "block"),
        "http://www.history-notes.org/en/3": ("www.history-notes.org", "/en/3", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "clash", i) for i, u in enumerate(expected)], "url string, host string, path int")
    rows = judge_urls(urls, fit(labelled_urls(spark))).collect()
    v = {r.url: (r.url_verdict.host, r.url_verdict.path, r.url_verdict.rule, r.url_verdict.verdict) for r in rows}
    assert v == expected and all(r.host == "clash" for r in rows)
    assert judge_urls(urls.limit(0), fit(labelled_urls(spark))).count() == 0

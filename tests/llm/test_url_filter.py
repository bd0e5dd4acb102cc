from cinemill.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
URLS = [
    None, "", "no scheme", "http://", "https://Example.COM/en/x?y#z", "http://www.example.com/en/", "http://a.www.example.com/en/a/b",
    "http://badexample.com/en/x", "http://x.net/es/1", "http://x.net/es", "http://x.net?u=/es/", "http://net/fr/#a", "http://com", "ftp://q.com/a://b/c",
    "http://x.org/en/", "http://..com/", "http://x.net/ES/", "http://example.com/en/\nline",
]


def brute_force(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, url_filter.RULE_SCHEMA)
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS) + 1
    assert {r["page_id"]: tuple(r)[1:] for r in rows} == {i: brute_force(url) for i, url in enumerate(URLS)}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}

"""URL rules against a check of every rule on every URL."""

from __future__ import annotations

import itertools

from quarry.llm.url_rules import judge_urls


def plain(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = lambda s, ends: s[:min([s.find(e) for e in ends if e in s], default=len(s))]
        host = cut(rest, "/?#")
        path, host = cut(rest[len(host):], "?#"), "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), a == "block", h + p, a) for h, p, a in rules if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_every_rule_on_every_url(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/e", "block"), ("example.com", "", "block"),
             ("a.example.com", "/de/", "allow"), ("org", "/fr", "allow"), ("org", "/fr", "block"), (None, "/", "block")]
    urls = [f"{scheme}://{host}{path}" for scheme, host, path in itertools.product(
        ("http", "x://y"), ("net", "Example.NET", "badexample.net", "a.example.com", "b.a.example.com", "É.org", ""),
        ("", "/", "/en", "/en/x?q=/de/", "/de/#x", "/fr/a", "?x=1", "/x://net/"))]
    urls += [None, "", "no scheme", "http://" + "a." * 5000 + "net/" + "x" * 50_000, urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()
    assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert len(got) == len(urls)
    assert {r.verdict for r in judge_urls(pages, spark.sql("SELECT 'a' host, '/' path, 'block' action WHERE false")).collect()} == {"allow"}

import re
from itertools import product

from searchlake.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "/de", "allow"), ("a.com", "/de", "block"),
         ("net", "", "block"), ("bad", "x", "block"), (None, "/", "block"), ("COM", "/UP", "block")]


def judge(url):
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v == "block", h.lower() + p, v) for h, p, v in RULES
            if h and (p == "" or p[0] == "/") and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_equals_trying_every_rule(spark):
    hosts = ["example.org", "WWW.Example.org", "badexample.org", "org", "a.com", "x.a.com", "com", ".com", "net", "bad",
             "", "É.com", "b.net:80", "user@x.org", ".".join("abcdefgh" * 40) + ".com"]
    paths = ["", "/", "/es", "/es/", "/es/5", "/en/12?q=/fr/", "/fr/1#top", "/de/2", "/UP", "?x=/de/", "/" + "long/" * 900]
    urls = ["http://" + h + p for h, p in product(hosts, paths)] + [None, "", "no scheme/es/", "a://b.org/es/://c.com/de/"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls + urls[:3])],
                                  "page_id long, url string, rule string, host string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, got)) == [(i, *judge(u)) for i, u in enumerate(urls + urls[:3])]


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, "block").collect()] == [(1, "a.org", "/x", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0

import re

from sparklots.llm.url_filter import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "/de/x", "allow"), ("com", "/de/", "allow"),
    ("net", "", "block"),
]
URLS = [
    None, "", "no scheme", "http://", "https://WWW.Example.ORG/en/15?x=/es/", "http://example.org/es/",
    "http://notexample.org/es/", "ftp://b.com/de/", "x://a.com/de/xy#/fr/", "http://com/fr/?q", "http://é.net",
    "http://b.com?x://example.org/es/", "http://..com/fr/a\nb", "http://a.com/DE/", "http://example.org/en/2",
    "a\nb://sub.example.org/en/1", "http://example.org:80/es/", "http://net." + "/a" * 3000, "http://com/fr/?q",
]


def judged(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits) if fits else (0, 0, "allow", None)
    return host, path, best[3], best[2]


def test_judges_like_a_loop_over_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, rule string, winner string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: judged(u) for i, u in enumerate(URLS)}


def test_takes_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0

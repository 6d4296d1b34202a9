from __future__ import annotations

from marginledger.llm.url_rules import judged_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block", "sub.example.org/en": "allow"}
URLS = [
    "http://www.Example.ORG/es/5?x=1", "https://example.org/en/17#top", "https://example.org/en/27", "http://badexample.org/es/1",
    "http://a.com/de/x", "http://a.com/De/x", "ftp://org", "http://org/", "http://sub.example.org/en/1", "no scheme.org/es/", "", None,
    "http://example.org?u=http://a.com/de/", "x://a://com/de/", "http://" + "a." * 3000 + "com/de/", "http://.com/de/1", "http://é.example.org/es/é",
]


def fitting_rule(url):
    """The longest rule by trying each of them."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = rest[: min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=lambda r: (len(r), r.index("/")), default=None)


def test_rules_equal_a_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = judged_urls(pages, RULES, otherwise="block").orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [fitting_rule(u) for u in URLS * 2]
    assert all(r["verdict"] == RULES.get(r["rule"], "block") for r in found)


def test_no_pages_and_no_rules(spark):
    assert judged_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
    assert judged_urls(spark.createDataFrame([("http://a.org/",)], "url string"), {}).first()["verdict"] == "allow"

"""URL parts and rules against plain Python; reputation on made-up outcomes."""

from __future__ import annotations

from docketframe.llm.host_reputation import host_reputation, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/EN/1", "https://a.example.net/en/5?x=1", "https://a.example.net?en/",
    "http://notexample.com/de/1", "http://example.com/de/1#t", "x://y://z/p", "https://b.org/fr/\n2", "ftp://net/", "http://ÄB.org/q",
]


def parts(url):
    head, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[end:]
    stop = min((path.find(c) for c in "?#" if c in path), default=len(path))
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:stop]


def rule_for(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(1, "", "x")], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "host string, bad boolean")
    found = judge_urls(pages, outcomes, RULES).collect()
    assert len(found) == len(URLS) + 1
    for r in found:
        assert (r.host, r.path) == parts(URLS[r.page_id])
        assert r.rule == rule_for(r.host, r.path)
        assert r.verdict == RULES.get(r.rule, "allow")


def test_few_labels_lean_on_the_domain(spark):
    outcomes = [("bad.spam.com", True)] * 80 + [("worse.spam.com", True)] * 60 + [("worse.spam.com", False)] * 5
    outcomes += [("new.spam.com", True), ("new.fine.com", True)] + [(f"h{i}.fine.com", False) for i in range(9)] * 20
    outcomes += [("fine.org", False)] * 50 + [(None, True), ("fine.org", None)]
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    scores, overall = host_reputation(table)
    share = {r.host: r for r in scores.collect()}
    assert 0.3 < overall < 0.6
    assert share["bad.spam.com"].bad_at_least > 0.9
    assert share["new.spam.com"].bad_share > 0.8 > 0.4 > share["new.fine.com"].bad_share
    assert share["fine.org"].bad_share < 0.1
    pages = spark.createDataFrame([(1, "http://bad.spam.com/x"), (2, "http://fine.org/x"), (3, "http://unseen.com")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, table, {}).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_hosts_without_labels_follow_their_domain(spark):
    outcomes = [("bad.spam.com", True)] * 80 + [("worse.spam.com", True)] * 60 + [("worse.spam.com", False)] * 5
    outcomes += [(f"h{i}.fine{i % 3}.com", False) for i in range(9)] * 20 + [("10.0.3.4", True)] * 50
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    expected = {
        "x.spam.com": "block", "spam.com": "block", "y.spam.com:8080": "block", "x.fine1.com": "allow", "unseen.com": "allow",
        "unseen.org": "allow", "10.0.3.4": "block", "10.9.3.4": "allow", "": "allow",
    }
    pages = spark.createDataFrame([(i, f"http://{host}/x") for i, host in enumerate(expected)] * 2, "page_id long, url string")
    found = judge_urls(pages, table, {}).collect()
    assert len(found) == 2 * len(expected)
    assert {r.host: r.verdict for r in found} == expected


def test_sites_under_a_shared_suffix_are_told_apart(spark):
    outcomes = [(f"h{i}.spam.{suffix}", True) for suffix in ("com.cn", "github.io", "blogspot.com.br") for i in range(9)] * 9
    outcomes += [(f"h.fine{i}.{suffix}", False) for suffix in ("com.cn", "github.io", "blogspot.com.br", "my.own") for i in range(40)] * 9
    outcomes += [("h.spam.my.own", True)] * 80 + [("new.spam.com.cn", True)]
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    hosts = ["new.spam.com.cn", "x.spam.com.cn", "x.spam.github.io", "x.spam.blogspot.com.br", "x.fine1.com.cn", "x.new.com.cn", "x.spam.my.own"]
    pages = spark.createDataFrame([(i, f"http://{host}/x") for i, host in enumerate(hosts)], "page_id long, url string")
    blocked = {r.host for r in judge_urls(pages, table, {}).where("verdict = 'block'").collect()}
    assert blocked == set(hosts[:4])
    blocked = {r.host for r in judge_urls(pages, table, {}, suffixes=["my.own"]).where("verdict = 'block'").collect()}
    assert "x.spam.my.own" in blocked and "x.spam.com.cn" not in blocked

"""Verdicts on web addresses: rules against a plain version, templates on planted sites."""

import random

import pytest

from onsetkit.llm.url_filter import RULES, Rule, judge_urls


@pytest.fixture
def judged(spark):
    def judge(urls, rules):
        rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' host", "1 node")
        found = judge_urls(rows, rules).collect()
        assert len(found) == len(urls)
        return [r for _, r in sorted((r.page_id, r) for r in found)]

    return judge


def plain_rule(url):
    """Host, path and longest rule of an address, step by step."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_match_plain_python(judged):
    urls = [None, "", "no address", "://", "http://", "http://ORG/x", "http://org", "http://borg/x", "ftp://a.Example.org/es/?q=/en/1",
            "https://example.org/en/17#top", "https://example.org?x=/es/", "http://a.com/de", "http://a.com/de/", "http://É.com/fr/ü", "x?u=http://com/fr/",
            "http://a.com/fr/1\nsecond", "http://org/" + "long/" * 5000, "http://org/x", "http://org/x"]
    for url, row in zip(urls, judged(urls, RULES)):
        host, path, rule, verdict = plain_rule(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or "allow")


def test_an_empty_table_and_no_rules(spark, judged):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert {r.verdict for r in judged(["http://a.b/c", None], [])} == {"allow"}


def test_templates_judge_pages_that_no_rule_fits(judged):
    """Rules know a few pages of each section; the others follow from their template."""
    rng = random.Random(1)
    sections = {"news": "allow", "wiki": "allow", "casino": "block", "pills": "block"}
    rules = [Rule("site.test", f"/{name}/{digit}", verdict) for name, verdict in sections.items() for digit in (1, 2)]
    urls = [f"http://site.test/{rng.choice(list(sections))}/{rng.randint(100, 99999)}/view" for _ in range(2000)]
    found = judged(urls, rules)
    assert all(r.verdict == sections[r.path.split("/")[1]] for r in found)
    assert sum(r.rule is None for r in found) > 1000
    assert {r.template for r in found} == {f"/{name}/*/view" for name in sections}


def test_rare_segments_share_a_wildcard_and_few_labels_follow_the_parent(judged):
    urls = [f"http://shop.test/item/{i}" for i in range(300)] + [f"http://shop.test/once{i}/x" for i in range(50)] + ["http://other.test/item/1"] * 3
    found = judged(urls, [Rule("shop.test", "/item/", "block"), Rule("other.test", "/", "allow")])
    assert {r.template for r in found[300:350]} == {"/*/x"} and {r.verdict for r in found[300:350]} == {"block"}
    assert {r.verdict for r in found[350:]} == {"allow"}

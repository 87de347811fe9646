"""Page verdicts equal a plain reading of the rules and a small PageRank."""

from __future__ import annotations

import re

from landfall.llm import jobs, link_trust
from landfall.llm.link_trust import Rule

RULES = jobs.ADDRESS_RULES


def plain_rule(url: str | None, rules=RULES) -> tuple[str, str, Rule | None]:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


def test_rules_on_odd_addresses(spark, folder):
    urls = [
        None, "", "example.org/es/", "https://Example.ORG/es/x?y", "http://www.example.org/en/12#a", "http://example.org/en/2",
        "http://notexample.org/es/", "http://org/", "http://a.com", "http://a.com?/fr/", "http://a.com/de/://b.org/", "http://İ.COM/fr/",
        "//a.com/fr/", "http://example.com.net/fr/", "http://a.com/fr/\nz", "x\ny://b.org/q",
    ]
    rows = [(i, u, None, "x") for i, u in enumerate(urls)] + [(None, "http://a.org/", "", "x"), (3, urls[3], None, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, rule string")
    found = link_trust.judge_pages(pages, RULES, folder).collect()
    assert len(found) == len(rows)
    want = {i: plain_rule(u) for i, u, *_ in rows}
    for row in found:
        host, path, rule = want[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule.name)
        assert row["verdict"] == rule.verdict if rule else row["verdict"] in ("allow", "block")
    assert link_trust.judge_pages(pages.limit(0), RULES, f"{folder}/none").count() == 0


def test_distrust_flows_against_links_and_trust_along_them(spark, folder):
    def page(host: str, *links: str) -> tuple[str, str]:
        return f"http://{host}/", "<a href='/here'>" + "".join(f'<A HREF="{link}">' for link in links)

    # Hosts and links made up for the test.
    rows = [
        page("good.org", "https://cited.net/a", "//Cited.net/b"), page("cited.net", "http://deep.net"), page("deep.net"),
        page("farm.net", "http://spam.biz/x", "http://spam.biz/y"), page("feeder.net", "http://farm.net/"), page("spam.biz"), page("alone.net"),
        page("mixed.net", "http://spam.biz/", "http://deep.net/"),
    ]
    rules = [Rule("allow", "good.org"), Rule("block", "spam.biz")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id bigint, url string, html string")
    verdicts = {r["host"]: r["verdict"] for r in link_trust.judge_pages(table, rules, folder).collect()}
    assert {host for host, verdict in verdicts.items() if verdict == "block"} == {"spam.biz", "farm.net", "feeder.net", "mixed.net"}


def test_evidence_equals_a_plain_walk(spark, folder):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "c2", 5), ("d", "a", 1), ("b", "d", 2)]
    start = {"a": (2.0, 0.0), "c": (0.0, 4.0)}
    want = {}
    for kind, edges in enumerate((links, [(b, a, n) for a, b, n in links])):
        moving = {host: both[kind] for host, both in start.items()}
        for _ in range(200):
            for host, amount in moving.items():
                want.setdefault(host, [0.0, 0.0])[kind] += amount
            after: dict[str, float] = {}
            for a, b, n in edges:
                total = sum(m for source, _, m in edges if source == a)
                after[b] = after.get(b, 0.0) + 0.85 * moving.get(a, 0.0) * n / total
            moving = after
    evidence = spark.createDataFrame([(h, *both) for h, both in start.items()], "host string, trust double, distrust double")
    table = spark.createDataFrame(links, "source string, target string, n bigint")
    found = link_trust.spread_evidence(table, evidence, folder, rest=0.001).collect()
    for row in found:
        assert abs(row["trust"] - want[row["host"]][0]) < 0.05 and abs(row["distrust"] - want[row["host"]][1]) < 0.05
    assert {r["host"] for r in found} == {h for h, both in want.items() if sum(both) > 0}


def test_verdicts_of_a_table(spark, odd):
    pages = {r["page_id"]: plain_rule(r["url"]) for r in jobs.table(spark, odd, "pages").collect()}
    for row in jobs.page_verdicts(spark, odd).collect():
        host, path, rule = pages[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule.name)
        assert rule is None or row["verdict"] == rule.verdict

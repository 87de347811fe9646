"""Allow or block pages by rules on their addresses and, beyond the rules, by the links between hosts.

Where a rule fits, it decides.  The pages that rules allow or block are also evidence
for their hosts.  Trust flows along the links of trusted hosts and distrust against
them, to the hosts that link to blocked ones: a personalised PageRank in each
direction.  A host is blocked when most of the evidence that reaches it speaks against it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def lower_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.coalesce(lower_host(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column | str, path: Column | str, rules: Sequence[Rule]) -> Column:
    """Name of the longest rule that fits, null where none does.

    The rules become part of the plan, so this suits lists of up to a few thousand.
    """
    host, path = F.col(host) if isinstance(host, str) else host, F.col(path) if isinstance(path, str) else path
    fits = [
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), rule.name)
        for rule in sorted(rules, key=lambda rule: (len(rule.name), len(rule.host)), reverse=True)
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n`` (links) between different hosts, from ``host`` and ``html`` of pages.

    Relative links stay on their host and are left out.
    """
    found = pages.where(F.contains("html", F.lit("//")) & (F.col("host") != ""))
    links = found.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    links = links.select("source", lower_host(F.col("target")).alias("target")).where("source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_evidence(
    links: DataFrame, evidence: DataFrame, folder: str, damping: float = 0.85, rest: float = 0.01
) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after both have flowed over the links.

    ``evidence`` holds ``host``, ``trust`` and ``distrust`` at the start.  Each round
    passes on the share ``damping`` of what arrived in the round before, split by number
    of links; it ends when less than the share ``rest`` of all evidence is still moving.
    Each round is a table under ``folder``.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links, "links")
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    both = forward.union(backward)
    totals = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    shares = both.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share"))
    shares = stored(shares, "shares")

    moving = evidence.unpivot("host", ["trust", "distrust"], "kind", "amount").select("kind", "host", "amount").where("amount > 0")
    rounds = [stored(moving, "evidence-0")]
    least = rest * (rounds[0].agg(F.sum("amount")).first()[0] or 0)
    while True:
        passed = rounds[-1].join(shares, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        rounds.append(stored(passed.agg((damping * F.sum(F.col("amount") * F.col("share"))).alias("amount")), f"evidence-{len(rounds)}"))
        if (rounds[-1].agg(F.sum("amount")).first()[0] or 0) <= least:
            break
    arrived = spark.read.parquet(*[f"{folder}/evidence-{number}" for number in range(len(rounds))])
    return arrived.groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")]
    )


def judge_pages(pages: DataFrame, rules: Sequence[Rule], folder: str, blocked_share: float = 0.8) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` names the longest rule that fits the address (null: none) and decides the
    verdict.  Other pages get their host's: block if at least ``blocked_share`` of the
    evidence that reached the host is distrust, else allow.  Addresses that are null or
    without ``://`` have an empty host and path; no rule or link reaches them, so they are
    allowed.  Pages without html have no links.  Repeated rows are judged alike and count
    as evidence each.  Intermediate tables go under ``folder``.
    """
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), "html")
    judged = judged.withColumn("rule", fitting_rule("host", "path", rules))
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule.name, rule.verdict) for rule in rules], F.lit(None).cast("string"))
    given = judged.drop("html").withColumn("given", verdicts)
    evidence = given.where("given is not null").groupBy("host").agg(
        F.count_if(F.col("given") == ALLOW).cast("double").alias("trust"),
        F.count_if(F.col("given") == BLOCK).cast("double").alias("distrust"),
    )
    hosts = spread_evidence(host_links(judged), evidence, folder)
    blocked = hosts.where(F.col("distrust") >= blocked_share * (F.col("trust") + F.col("distrust"))).select("host", F.lit(BLOCK).alias("found"))
    return given.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "found", F.lit(ALLOW)).alias("verdict")
    )

"""Filtering URLs by rules, and by how trust and distrust spread over links between hosts.

A list of allow and block rules decides the URLs it covers. The hosts of allowed pages are the seeds of
trust, which flows along links: who is linked from trusted hosts is trusted (personalised
PageRank). The hosts of blocked pages are the seeds of distrust, which flows against the links: who
links to distrusted hosts is distrusted. A page without a rule is judged by its host's share of
distrust. Everything is built from DataFrame operations.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.session import materialize

#: Share of a step's score that is passed on over links; the rest stays with the seeds.
PASSED_ON = 0.85
#: Scores travel on until a step reaches no new host and changes no score by more than this share of it.
SETTLED = 1e-3
#: Scores of far hosts don't fall below this, so that they never round to zero.
_LEAST = 1e-290
#: Hosts with a larger share of distrust in their score are blocked.
MOST_DISTRUST = 0.5
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both are empty if it is null or has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of `rules` (verdict, `host/path`) that fits, and its verdict; null if none does. A rule
    covers its host and all subdomains where the path begins with the rule's."""
    if not rules:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    rule = verdict = F
    for decision, text in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(decision))
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, n): how often pages of one host link to another, from `host` and `html`. Each host is
    also linked both ways with the domain right above it, whose owner answers for it."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda t: F.translate(t, _UPPER, _LOWER)))
    linked = pages.where("html IS NOT NULL AND host <> ''").select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
    hosts = pages.select("host").distinct()
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 2), lambda i: F.struct(F.array_join(F.slice(parts, i, F.size(parts)), ".").alias("a"), F.array_join(F.slice(parts, i + 1, F.size(parts)), ".").alias("b")))
    family = hosts.where((F.size(parts) > 2) & F.col("host").rlike("[^0-9.:]")).select(F.explode(above).alias("e")).select("e.a", "e.b").distinct()
    both = family.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(family.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return linked.unionByName(both).where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, steps: int | None = None, passed_on: float = PASSED_ON) -> DataFrame:
    """(host, kind, score) spread from `seeds` (host, kind, weight), where kind is `trust`, which follows the
    links (src, dst, n), or `distrust`, which goes against them.

    Scores take `steps` steps or, without a number, as many as they need to settle. The largest relative
    change of a score never grows from one step to the next, so what has settled stays so.
    """
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    ways = materialize(ways)
    leaving = materialize(ways.groupBy("kind", "src").agg(F.sum("n").alias("all")))
    ways = materialize(ways.join(leaving, ["kind", "src"]).select("kind", "src", "dst", (passed_on * F.col("n") / F.col("all")).alias("share")))
    total = materialize(seeds.groupBy("kind").agg(F.sum("weight").alias("total")))
    start = seeds.join(F.broadcast(total), "kind").select("host", "kind", (F.col("weight") / F.col("total")).alias("score"))
    start = scores = materialize(start.groupBy("host", "kind").agg(F.sum("score").alias("score")))
    stay = start.select("host", "kind", (F.col("score") * (1 - passed_on)).alias("score"))
    nothing = F.lit(0.0)
    for _ in itertools.count() if steps is None else range(steps):
        moved = scores.join(ways, (scores.host == ways.src) & (scores.kind == ways.kind)).select(ways.dst.alias("host"), ways.kind, (F.col("score") * F.col("share")).alias("score"))
        before = scores.select("host", "kind", nothing.alias("score"), F.col("score").alias("before"))
        parts = moved.unionByName(stay).withColumn("before", nothing).unionByName(before)
        stepped = materialize(parts.groupBy("host", "kind").agg(F.greatest(F.sum("score"), F.lit(_LEAST)).alias("score"), F.sum("before").alias("before")))
        scores = stepped.drop("before")
        if steps is None and stepped.where(F.abs(F.col("score") - F.col("before")) > SETTLED * F.col("score")).isEmpty():
            break
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_distrust: float = MOST_DISTRUST, page_id: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) for each row of `pages` (page_id, url, html).

    The longest fitting rule decides; without one, the page is blocked if its host's distrust is more than
    `most_distrust` of its trust and distrust together. Hosts that neither reaches are allowed, as are
    pages without a host. A null html has no links. Repeated rows get repeated results.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), "html")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    listed = parsed.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("listed"))
    seeds = listed.where("listed IS NOT NULL").groupBy("host", F.when(F.col("listed") == "allow", "trust").otherwise("distrust").alias("kind")).agg(F.count(F.lit(1)).alias("weight"))
    scores = spread(host_links(parsed), seeds)
    share = F.sum(F.when(F.col("kind") == "distrust", F.col("score"))) / F.sum("score")
    hosts = materialize(scores.groupBy("host").agg(F.coalesce(share, F.lit(0.0)).alias("distrust")))
    judged = F.when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    return listed.join(hosts, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("listed", judged).alias("verdict"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))

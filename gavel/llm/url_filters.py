"""URL verdicts from rules, and from trust and distrust that spread over links between hosts.

Hosts that rules allow are trusted seeds; hosts that rules block are
distrusted seeds.  Personalised PageRank carries trust along links and
distrust against them: a trusted host vouches for what it links to, and a
host that links to blocked ones is suspect itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import stored

LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""
DAMPING = 0.85


class Rule(NamedTuple):
    """A verdict for ``host`` and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The fitting rule with the longest host and path, as struct (rule, verdict), or NULL.

    The rules become one expression: meant for some hundred hand-written ones.
    """
    ordered = sorted(rules, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host)), reverse=True)
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts: (source, target, links)."""
    found = F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)))
    links = pages.select(url_host(F.col(url)).alias("source"), found.alias("link"))
    target = url_host(F.concat(F.when(F.col("link").startswith("//"), "http:").otherwise(""), "link"))
    pairs = links.select("source", target.alias("target")).where("source != '' and target != '' and source != target")
    return pairs.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(hosts: DataFrame, links: DataFrame, damping: float = DAMPING, rest: float = 1e-6) -> DataFrame:
    """``hosts`` (host, least, trust, distrust) after personalised PageRank of both kinds, counted in pages.

    Each step passes on what the last one moved, and adds it up.  Steps end
    once nothing that still moves can turn the verdict of a host, see
    ``_blocked``, or once less than ``rest`` of a page is to come: trust and
    distrust that draw level would never settle.  Neither depends on pages
    that no link leads to or from.  A host whose ``least`` is NULL needs no
    verdict.  Mass that reaches a host without further links stays there.
    """
    whole = links.groupBy("source").agg(F.sum("links").alias("out"))
    back = links.groupBy("target").agg(F.sum("links").alias("into"))
    share, none = F.col("links") * damping, F.lit(0.0)
    forward = links.join(whole, "source").select(
        F.col("source").alias("host"), "target", (share / F.col("out")).alias("trust_share"), none.alias("distrust_share")
    )
    reverse = links.join(back, "target").select("target", "source", none, share / F.col("into"))
    edges = stored(forward.union(reverse), "host-edges")

    # Links join each of these hosts to another in both directions, so every step reaches all of them.
    linked = edges.select("host").distinct().join(hosts, "host", "left")
    start = {kind: F.coalesce(kind, none) for kind in ("trust", "distrust")}
    moving = [mass.alias(f"{kind}_moving") for kind, mass in start.items()]
    reached = stored(linked.select("host", "least", *[m.alias(kind) for kind, m in start.items()], *moving), "host-mass")
    while _unsettled(reached, damping, rest):
        passed = reached.join(edges, "host").groupBy(F.col("target").alias("host")).agg(
            *[F.sum(F.col(f"{kind}_moving") * F.col(f"{kind}_share")).alias(f"{kind}_moving") for kind in start]
        )
        sums = [(F.col(kind) + F.col(f"{kind}_moving")).alias(kind) for kind in start]
        moved = reached.select("host", "least", *start).join(passed, "host")
        reached = stored(moved.select("host", "least", *sums, *[f"{kind}_moving" for kind in start]), "host-mass")
    reached = reached.select("host", "least", *start)
    return hosts.select(reached.columns).join(reached, "host", "left_anti").unionByName(reached)


def _blocked() -> Column:
    """Whether a host's distrust exceeds its trust and reaches ``least``."""
    return (F.col("distrust") >= F.col("least")) & (F.col("distrust") > F.col("trust"))


def _unsettled(reached: DataFrame, damping: float, rest: float) -> bool:
    """Whether what still moves could turn the verdict of a host, if all of it ended up there."""
    moving = reached.agg(F.sum("trust_moving"), F.sum("distrust_moving")).first()
    trust, distrust = ((mass or 0.0) * damping / (1 - damping) for mass in moving)
    if max(trust, distrust) < rest:
        return False
    most = F.col("distrust") + distrust
    turns = F.when(_blocked(), F.col("trust") + trust >= F.col("distrust")).otherwise(
        (most >= F.col("least")) & (most > F.col("trust"))
    )
    return not reached.where(turns).isEmpty()


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """A verdict for every page: ``key``, host, path, rule, verdict.

    The longest fitting rule decides.  Where none fits, the page is blocked if
    its host's distrust exceeds its trust and reaches what the host would
    have if rules blocked the share ``threshold`` of its pages.  Hosts that no
    evidence reaches are allowed, and so are pages without a URL.  Repeated
    rows are judged one by one.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select(key, "host", "path", "_fit.rule", F.col("_fit.verdict").alias("_ruled"))

    hosts = judged.where("host != ''").groupBy("host").agg(
        F.when(F.count_if(F.col("_ruled").isNull()) > 0, F.count("*") * threshold).alias("least"),
        F.count_if(F.col("_ruled") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("_ruled") == "block").cast("double").alias("distrust"),
    )
    hosts = stored(hosts, "host-pages")
    blocked = spread(hosts, stored(host_links(pages, url, html), "host-links")).where(_blocked())
    blocked = stored(blocked.select("host", F.lit("block").alias("_spread")), "hosts-blocked")
    return judged.join(blocked, "host", "left").select(
        key, "host", "path", "rule", F.coalesce("_ruled", "_spread", F.lit("allow")).alias("verdict")
    )

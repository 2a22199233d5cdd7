"""Judge the addresses of web pages by rules and by the link graph of their hosts.

A rule names a host and a path prefix; it holds for the host and all of its
subdomains, and the longest fitting rule decides.  Pages without a rule are
judged by their host: trust flows from trusted hosts along links (personalised
PageRank), distrust flows from blocked hosts against the links, to the hosts
that link to them.  A host with clearly more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import stored

# (verdict, host, path prefix)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
DAMPING = 0.85
TOLERANCE = 1e-6
SEED_SHARE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: up to ``/``, ``?`` or ``#``, and from there up to ``?`` or ``#``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r)):
        holds = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        fits = F.when(holds, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: pages of host ``src`` that link to another host ``dst``, for ``pages(host, html)``."""
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))
    found = pages.filter("host != ''").select(F.col("host").alias("src"), F.explode(links).alias("dst"))
    found = found.withColumn("dst", F.translate("dst", _UPPER, _LOWER)).filter("src != dst")
    return found.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, kind, score)``: trust along the links and distrust against them.

    ``seeds`` has ``(host, kind, share)`` with kind ``trust`` or ``distrust``.
    Both start with a total of 1 spread over their seeds; rounds end when no
    more than ``tolerance`` still moves.
    """
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out = both.groupBy("kind", "src").agg(F.sum("weight").alias("all"))
    steps = stored(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("all")).alias("part")), "steps")
    total = seeds.groupBy("kind").agg(F.sum("share").alias("all"))
    moving = stored(seeds.join(total, "kind").select("host", "kind", (F.col("share") / F.col("all")).alias("score")), "seeds")
    settled = moving.withColumn("score", F.col("score") * (1 - damping))
    while True:
        moved = moving.join(steps, (moving["kind"] == steps["kind"]) & (moving["host"] == steps["src"])).groupBy(
            F.col("dst").alias("host"), steps["kind"]).agg((F.sum(F.col("score") * F.col("part")) * damping).alias("score"))
        moving = stored(moved, "moving")
        if (moving.agg(F.sum("score")).first()[0] or 0.0) <= tolerance:
            return settled.groupBy("host", "kind").agg(F.sum("score").alias("score"))
        settled = stored(settled.unionByName(moving.withColumn("score", F.col("score") * (1 - damping))).groupBy(
            "host", "kind").agg(F.sum("score").alias("score")), "settled")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id") -> DataFrame:
    """``(id, host, path, rule, verdict, trust, distrust)`` for each row of ``pages(id, url, html)``.

    A host is a seed when at least ``SEED_SHARE`` of its pages fall under rules
    of one verdict.  A page without a rule is blocked when its host's distrust
    exceeds its trust, else allowed.  A null address, or one without ``://``, has
    an empty host and path and is allowed; null html has no links.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select(F.col(id_col), "html", host.alias("host"), path.alias("path"))
    read = read.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fit.verdict")
    shares = read.filter("host != ''").groupBy("host").agg(
        F.avg(F.coalesce(verdict == "allow", F.lit(False)).cast("double")).alias("trust"),
        F.avg(F.coalesce(verdict == "block", F.lit(False)).cast("double")).alias("distrust"),
    )
    seeds = shares.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "share")).filter(F.col("share") >= SEED_SHARE)
    scores = propagate(seeds, host_links(read)).groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"),
    )
    return read.drop("html").join(scores, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )

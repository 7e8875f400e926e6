"""URL filter: explicit host and path rules, and for all other pages trust spread over host links.

Trust flows from hosts the rules allow along links (a good site links to good sites); distrust
flows from blocked hosts against links (who links to a bad site is suspect). Both are
personalised PageRanks over the same host edges, and both on the same scale: a host starts with the
shares of its pages that the rules allow and block, so a few blocked pages don't condemn a site. A
host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrid.llm.storage import stored

DAMPING = 0.85
TOLERANCE = 0.001  # largest change of any host's score, as a share of it, at which scores have settled
BLOCK_AT = 0.5  # share of distrust in a host's two scores above which it is blocked
BAD_HOST = 0.5  # share of blocked pages from which on a host seeds distrust
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule is a host and the beginning of a path, such as ``example.com/en/``; it fits the host
    and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(from_url, to_url) of every link with a host in the pages' HTML; links within a site have none."""
    hrefs = F.regexp_extract_all(F.col(html_col), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']([a-z]+://[^"']+)"""), F.lit(1))
    return pages.select(F.col(url_col).alias("from_url"), F.explode(hrefs).alias("to_url"))


def host_trust(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) after spreading the seeds' scores over the edges.

    ``edges`` is (a, b, links), one row per pair of linked hosts; ``seeds`` is (host, trust,
    distrust). Scores spread until no host's changes by more than ``tolerance`` of itself, so every
    host that links lead to is reached, however far. Hosts that no score reaches are left out.
    """
    both = edges.select(F.lit(True).alias("good"), F.col("a").alias("host"), F.col("b").alias("next"), "links").unionByName(
        edges.select(F.lit(False).alias("good"), F.col("b").alias("host"), F.col("a").alias("next"), "links")
    )
    totals = both.groupBy("good", "host").agg(F.sum("links").alias("all_links"))
    flow = stored(both.join(totals, ["good", "host"]).select("good", "host", "next", (F.col("links") / F.col("all_links")).alias("part")), "host-flow")
    start = seeds.select("host", F.explode(F.create_map(F.lit(True), "trust", F.lit(False), "distrust")).alias("good", "score")).where("score > 0")
    kept = stored(start, "host-seeds").select("good", "host", (F.col("score") * (1 - damping)).alias("score"), F.lit(0.0).alias("old"))
    scores, settled = kept, False
    while not settled:
        moved = flow.join(scores, ["good", "host"]).select("good", F.col("next").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"), F.lit(0.0).alias("old"))
        last = scores.select("good", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        scores = stored(moved.unionByName(kept).unionByName(last).groupBy("good", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old")), "host-scores")
        settled = scores.where(F.col("score") - F.col("old") > tolerance * F.col("score")).isEmpty()
    return scores.groupBy("host").agg(
        F.sum(F.when(F.col("good"), F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~F.col("good"), F.col("score")).otherwise(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, trust, distrust.

    ``verdict`` is the fitting rule's, else ``block`` for hosts whose distrust is over BLOCK_AT
    of the two scores together, else ``allow``. A host seeds trust by the share of its pages
    that rules allow, and distrust by the share that they block if it is BAD_HOST or more.

    - Repeated pages count again in these shares, and each gets its row.
    - Null URLs and those without ``://`` have an empty host and path, fit no rule and are allowed.
    - Links from or to such URLs, and links within a host, carry no score.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(id_col, host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    bad = F.when(share("block") >= BAD_HOST, share("block")).otherwise(0.0)
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), bad.alias("distrust"))
    edges = (
        links.select(url_host(F.col("from_url")).alias("a"), url_host(F.col("to_url")).alias("b"))
        .where("a <> b and a <> '' and b <> ''")
        .groupBy("a", "b")
        .agg(F.count("*").alias("links"))
    )
    scores = stored(host_trust(edges, seeds), "host-trust")
    blocked = F.coalesce(F.col("distrust") > BLOCK_AT * (F.col("trust") + F.col("distrust")), F.lit(False))
    return judged.join(scores, "host", "left").select(
        id_col,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )

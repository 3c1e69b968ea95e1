"""URL filter: explicit rules first, then trust and distrust spread over links between hosts.

Pages that a rule fits get the rule's verdict. For the others their host
decides. Hosts with allowed pages are seeds of trust, which follows links
(a trusted host vouches for what it links to); hosts with blocked pages are
seeds of distrust, which runs against them (linking to a blocked host is a bad
sign). Trust is a personalised PageRank vector. Distrust is the mean over a
host's own links, so it stays the same however many others link to the same
blocked host. Both take one join and one aggregate of host rows per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Staging

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, from a path on; written ``host/path``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def spread(edges: DataFrame, seeds: DataFrame, staging: Staging, follow: float, steps: int, least: float) -> DataFrame:
    """Ranks passed along weighted edges: ``host``, ``rank``; a seed without incoming edges has ``(1 - follow) * seed``.

    ``edges`` has ``src``, ``dst`` and ``weight``. Weights that sum to 1 for
    each ``src`` share its rank out (personalised PageRank); weights that sum
    to 1 for each ``dst`` give it the mean of the ranks that reach it.
    Ends once no rank changes by more than ``least``; changes shrink by ``follow``
    in every step, so ``steps`` only guards against a ``follow`` close to 1.
    """
    start = seeds.where("seed > 0").select("host", (F.col("seed") * (1 - follow)).alias("rank"))
    ranks = start = staging.store(start, "seeds")
    for _ in range(steps):
        passed = edges.join(ranks, edges["src"] == ranks["host"]).select(
            F.col("dst").alias("host"), (F.col("rank") * F.col("weight") * follow).alias("rank")
        )
        old = ranks.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
        new = start.unionByName(passed).select("host", "rank", F.lit(0.0).alias("old"))
        ranks = staging.store(new.unionByName(old).groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")), "ranks")
        if ranks.where(F.abs(F.col("rank") - F.col("old")) > least).isEmpty():
            break
        ranks = ranks.drop("old")
    return ranks.select("host", "rank")


def judge_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    follow: float = 0.85,
    steps: int = 200,
    least: float = 1e-4,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``rules`` is a policy of at most a few hundred entries; the longest that
    fits wins. A page without a rule is blocked if its host is distrusted more
    than trusted, and at least ``threshold`` times as much as a host of which
    every page is blocked. Distrust of a host comes from the share of its own
    links to other hosts that lead to distrusted ones. Hosts nobody vouches for or warns of are allowed,
    and so are pages without a host. Only absolute links count: others stay on
    their host. Null html has no links. Of rules of equal length that fit, the
    first given wins. Repeated pages each have their row.
    """
    staging = Staging(pages.sparkSession, "link-trust")
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    by_length = sorted(rules, key=lambda r: -len(r.place))
    no_rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    fitting = reduce(
        lambda rest, r: F.when(
            r.fits(F.col("host"), F.col("path")),
            F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict")),
        ).otherwise(rest),
        reversed(by_length),
        no_rule,
    )
    ruled = located.withColumn("ruled", fitting)

    links = (
        ruled.where("host != ''")
        .select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
        .select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
        .where("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )
    links = staging.store(links, "links")

    totals = links.groupBy("src").agg(F.sum("n").alias("total"))
    forward = links.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))
    backward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    verdict = F.col("ruled.verdict")
    seeds = (
        ruled.where("host != ''")
        .groupBy("host")
        .agg(
            F.avg(F.when(verdict == "allow", 1.0).otherwise(0.0)).alias("allowed"),
            F.avg(F.when(verdict == "block", 1.0).otherwise(0.0)).alias("blocked"),
        )
    )
    seeds = staging.store(seeds, "hosts")
    trust = spread(forward, seeds.withColumn("seed", F.col("allowed")), staging, follow, steps, least)
    distrust = spread(backward, seeds.withColumn("seed", F.col("blocked")), staging, follow, steps, least)
    hosts = (
        seeds.select("host")
        .join(trust.withColumnRenamed("rank", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("rank", "distrust"), "host", "left")
    )
    scored = ruled.drop("html").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold * (1 - follow))
    by_host = F.when(bad, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_host).alias("verdict"),
        "trust",
        "distrust",
    )

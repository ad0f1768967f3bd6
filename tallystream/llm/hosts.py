"""URL filter: rules first, then trust and distrust that spread over links between hosts.

A host's rank of trust is a personalised PageRank from the hosts of which rules
allow more pages than they block, along links; its rank of distrust is one from
the hosts of which they block more, against the links: who links to bad hosts is suspect. A host also
exchanges rank with its parent domain, up to the name below the top-level domain,
so hosts without links are reached, but strangers under one top-level domain
share nothing. A page whose url no rule fits is blocked if its host has more
than ``THRESHOLD`` times as much distrust as trust.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

DAMPING = 0.85
#: Ranks have settled once at most this part of all rank can still change.
SETTLED = 0.001
#: Steps along links between two checkpoints.
STEPS = 8
#: Links that a task passes ranks along, so that short lists aren't dealt out over very many tasks at every step.
LINKS_A_TASK = 100_000
#: Distrust blocks a host if it is over this many times its trust.
THRESHOLD = 2.0
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: Host names are at most this long; longer text is no name and has no parents.
_NAME_LENGTH = 253


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """Host in lower case (A-Z); empty for a null url or one without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. Made for short lists of rules."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    value = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*(F.when(fits(r), value(r)) for r in longest_first)) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def _domains(host: Column) -> Column:
    """The host and the domains it lies in, longest first, without the top-level domain; empty for addresses of digits."""
    labels = F.split(host, r"\.")
    named = (F.length(host) <= _NAME_LENGTH) & ~host.rlike(r"(^|\.)[0-9]*(:[0-9]*)?$")
    start = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.when(named, F.transform(start, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).otherwise(F.array())


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between different hosts in the pages' html, and ties to parent domains.

    ``pages`` has host and html. Links count once per mention, ties once in each
    direction. Links without a host of their own stay on theirs and are left out.
    """
    targets = F.explode_outer(F.regexp_extract_all("html", F.lit(_LINK), 1))
    links = pages.select("host", targets.alias("target")).select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"))
    links = links.groupBy("source", "target").agg(F.count("*").alias("weight")).checkpoint()
    hosts = links.select(F.explode(F.array("source", "target")).alias("host")).where("host <> ''").distinct()
    domains = hosts.select(_domains(F.col("host")).alias("all"))
    pairs = F.arrays_zip(F.slice("all", 1, F.size("all") - 1).alias("source"), F.slice("all", 2, F.size("all")).alias("target"))
    up = domains.where("size(all) > 1").select(F.inline(pairs)).distinct()
    ties = up.unionByName(up.select(F.col("target").alias("source"), F.col("source").alias("target"))).withColumn("weight", F.lit(1).cast("long"))
    return links.unionByName(ties).where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def host_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (host, trust, distrust) from ``links`` and ``seeds`` (host, trust, distrust).

    Each walk deals a rank of 1 over its seeds. At every step a host passes
    ``DAMPING`` of its rank on along its links, and the seeds get the rest. Every
    step shrinks what is still to change by that factor, which gives the number
    of steps until the ranks have settled.
    """
    walks = links.select(F.lit("trust").alias("walk"), "source", "target", "weight").unionByName(links.select(F.lit("distrust").alias("walk"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    shares = walks.join(walks.groupBy("walk", "source").agg(F.sum("weight").alias("all")), ["walk", "source"])
    shares = shares.select("walk", F.col("source").alias("host"), "target", (DAMPING * F.col("weight") / F.col("all")).alias("share")).checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, shares.count() // LINKS_A_TASK)
    shares = shares.coalesce(tasks)
    start = seeds.select("host", F.stack(F.lit(2), F.lit("trust"), "trust", F.lit("distrust"), "distrust").alias("walk", "mass")).where("mass > 0")
    start = start.join(start.groupBy("walk").agg(F.sum("mass").alias("all")), "walk").select("walk", "host", (F.col("mass") / F.col("all")).alias("rank")).coalesce(tasks).checkpoint()
    again = start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
    ranks = start
    for step in range(1, math.ceil(math.log(SETTLED, DAMPING)) + 1):
        passed = ranks.join(shares, ["walk", "host"]).select("walk", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = passed.unionByName(again).groupBy("walk", "host").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        ranks = ranks if step % STEPS else ranks.checkpoint()
    of = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("rank"))), F.lit(0.0)).alias(walk)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html).

    ``rule`` is null where no rule fits; there, the host's ranks decide.
    Hosts that neither trust nor distrust reaches are allowed. Null urls and
    null html are accepted; further columns are ignored. Repeated rows are
    judged alike, each for itself, and their links count each time. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    balance = F.count_if(F.col("fit.verdict") == "allow") - F.count_if(F.col("fit.verdict") == "block")
    seeds = ruled.where("host <> ''").groupBy("host").agg(balance.alias("balance")).select("host", F.greatest("balance", F.lit(0)).alias("trust"), F.greatest(-F.col("balance"), F.lit(0)).alias("distrust"))
    ranks = host_ranks(host_links(placed), seeds)
    judged = ruled.drop("html").join(ranks, "host", "left")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    own = F.when(distrust > THRESHOLD * trust, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every url of the pages table."""
    return judge_pages(read_table(spark, tables_dir, "pages"))

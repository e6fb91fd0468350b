"""Judging URLs by rules and, where none fits, by how trust spreads over links.

Rules name a host and the start of a path and decide for that host and its
subdomains. Hosts with allowed pages are trusted seeds, hosts with blocked
pages distrusted ones. Trust flows along links (personalised PageRank from the
trusted seeds); distrust flows against them, to those who link to blocked
hosts. A URL without a rule is blocked if its host has more distrust than trust.

Links are those between hosts in the pages' HTML. A host is also linked with
its parent domain, both ways, as one usually runs the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.session import saved
from invrecon.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
TOLERANCE = 1e-4          # share of the mass that may still be on its way
DAMPING = 0.85
MIN_TRUST_SHARE = 0.5     # of a host's trust and distrust together
_LINK = r"(?i)href\s*=\s*[\"']?[a-z][a-z0-9+.-]*://([^/?#\"'\s<>]+)"


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return _lower(host), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or null."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):   # later ones, the longer, win
        domain, slash, start = rule.partition("/")
        fit = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fits = F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``, the number of pages' links from host to host."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(
        "html", F.lit(_LINK), F.lit(1))).alias("target")).select("source", _lower(F.col("target")).alias("target"))
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    parts = F.split("host", r"\.")
    hosts = pages.select("host").distinct().select(F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(parts) - 1)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))).alias("host")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = hosts.select("host", parent.alias("parent")).where("parent <> ''")
    return (links.union(family.select("host", "parent", F.lit(1))).union(family.select("parent", "host", F.lit(1)))
            .where("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.sum("n").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` by personalised PageRank.

    ``seeds`` has ``host``, ``allow`` and ``block``, the seeds' weights. Each
    signal's masses add up to at most 1. Rounds go on until less than
    ``tolerance`` is on its way. Hosts that no signal reaches are left out.
    """
    links = saved(links, "host_links")

    def shares(signal: str, start: str, end: str) -> DataFrame:
        total = saved(links.groupBy(F.col(start).alias("host")).agg(F.sum("n").alias("all")), f"{signal}_totals")
        return links.withColumnRenamed(start, "host").join(total, "host").select(
            F.lit(signal).alias("signal"), "host", F.col(end).alias("to"), (F.col("n") / F.col("all")).alias("share"))

    edges = saved(shares("allow", "source", "target").union(shares("block", "target", "source")), "shares")
    weights = seeds.select("host", F.explode(F.create_map(
        F.lit("allow"), F.col("allow"), F.lit("block"), F.col("block"))).alias("signal", "weight")).where("weight > 0")
    totals = weights.groupBy("signal").agg(F.sum("weight").alias("all"))   # two rows
    start = saved(weights.join(F.broadcast(totals), "signal").select(
        "signal", "host", (F.col("weight") / F.col("all")).alias("mass")), "seeds")
    moving, settled, left = start, [], 1.0
    while left >= tolerance:
        settled.append(moving.withColumn("mass", (1 - damping) * F.col("mass")))
        moving = saved(moving.join(edges, ["signal", "host"]).groupBy("signal", F.col("to").alias("host")).agg(
            F.sum(damping * F.col("mass") * F.col("share")).alias("mass")), "mass")
        left = moving.agg(F.sum("mass")).first()[0] or 0.0
    mass = reduce(DataFrame.union, settled)
    of = lambda signal: F.coalesce(F.sum(F.when(F.col("signal") == signal, F.col("mass"))), F.lit(0.0))
    return mass.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    The verdict is the rule's; without a rule it is ``block`` where trust is less
    than half of the host's trust and distrust, else ``allow``. Hosts without
    either are allowed. Null URLs have an empty host and path. Rows stay as they
    are, repeated ones too; null HTML has no links.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = placed.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("by"))
    count = lambda verdict: F.count_if(F.col("by.verdict") == verdict).alias(verdict)
    seeds = judged.where("by IS NOT NULL").groupBy("host").agg(count("allow"), count("block"))
    signals = saved(spread(host_links(placed), seeds), "host_signals")
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    learnt = F.when(trust < MIN_TRUST_SHARE * (trust + distrust), "block").otherwise("allow")
    return judged.join(signals, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", learnt).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"))

"""URL filtering by host reputation, with rules for the hosts an editor has judged.

Labelled page outcomes are few for most hosts, so each host's rate of bad
pages is drawn towards that of its registered domain, the domain's towards its
suffix, and the suffix's towards the whole.  How strongly is estimated from the
data: the strength of each level's beta prior is the one under which its
groups' rates would differ as much as they do.  A host is blocked when even the
lower bound of its posterior rate is above the limit.

Defined results: a null url, or one without ``://``, has an empty host and path
and is judged by the overall rate; repeated rows are judged alike; without
labels nothing but a rule blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard deviations between the posterior mean and the bound that decides.
BOUND_DEVIATIONS = 1.645
#: Strength of a level's prior, in pages, when its groups don't differ measurably.
GREATEST_STRENGTH = 10_000.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty unless the url has ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column, two_part_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp")) -> Column:
    """The part of a host that is registered as one name: a label and its public suffix."""
    longer = F.substring_index(host, ".", -2).isin(*two_part_suffixes)
    return F.when(longer, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, "host/path")`` that fits, as a struct; null if none does."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _with_prior(groups: DataFrame, parent_rate: str) -> DataFrame:
    """Adds ``strength`` and the posterior mean ``rate`` to groups with ``pages``, ``bad`` and their parent's rate.

    The strength comes from moments: beyond chance, groups of ``n`` pages with
    parent rate ``m`` vary by ``n (n - 1) m (1 - m) / (strength + 1)``.
    """
    m, n = F.col(parent_rate), F.col("pages")
    beyond_chance = F.sum((F.col("bad") - n * m) ** 2 - n * m * (1 - m))
    possible = F.sum(n * (n - 1) * m * (1 - m))
    strength = groups.agg(
        F.coalesce(F.least(F.lit(GREATEST_STRENGTH), F.greatest(F.lit(1.0), F.try_divide(possible, F.greatest(beyond_chance, F.lit(1e-9))) - 1)), F.lit(GREATEST_STRENGTH)).alias("strength")
    )
    return groups.crossJoin(F.broadcast(strength)).withColumn(  # one row
        "rate", (F.col("bad") + F.col("strength") * m) / (n + F.col("strength"))
    )


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior ``rate`` of bad pages and its lower ``bound`` for each of ``hosts``.

    ``outcomes`` has one row ``(host, bad)`` for each labelled page, ``bad`` being 0 or 1.
    """
    counted = outcomes.groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
    every = (
        hosts.select("host")
        .distinct()
        .join(counted, "host", "left")
        .fillna(0, ["pages", "bad"])
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)"))
    )
    totals = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    overall = every.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("pages"), F.lit(0)) + 10)).alias("overall_rate"))
    suffixes = _with_prior(every.groupBy("suffix").agg(*totals).crossJoin(F.broadcast(overall)), "overall_rate")
    domains = _with_prior(
        every.groupBy("domain", "suffix").agg(*totals).join(suffixes.select("suffix", F.col("rate").alias("suffix_rate")), "suffix"), "suffix_rate"
    )
    judged = _with_prior(every.join(domains.select("domain", F.col("rate").alias("domain_rate")), "domain"), "domain_rate")
    weight = F.col("pages") + F.col("strength") + 1
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / weight)
    return judged.select("host", "pages", "rate", (F.col("rate") - BOUND_DEVIATIONS * deviation).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], url_column: str = "url", bad_limit: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's bad ``rate`` and ``bound``.

    ``outcomes`` has one row ``(url, bad)`` for each labelled page.  The rule
    decides where one fits; else a host is blocked if its bound is above ``bad_limit``.
    """
    host, path = url_parts(F.col(url_column))
    own = ["host", "path", "rule", "verdict", "rate", "bound"]
    parted = pages.select(*(pages[c] for c in pages.columns if c not in own), host.alias("host"), path.alias("path"))
    labelled = outcomes.select(url_parts(F.col("url"))[0].alias("host"), "bad")
    reputation = host_reputation(parted.select("host"), labelled).select("host", "rate", "bound")
    by_reputation = F.when(F.col("bound") > bad_limit, "block").otherwise("allow")
    return (
        parted.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
        .join(reputation, "host", "left")
        .withColumn("rule", F.col("match.rule"))
        .withColumn("verdict", F.coalesce("match.verdict", by_reputation))
        .drop("match")
    )

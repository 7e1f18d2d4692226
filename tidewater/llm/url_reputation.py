"""Judge URLs by hand-written rules, else by their host's empirical-Bayes reputation.

Labelled page outcomes (good or not) are counted for each host.  A host with few of them is
shrunk towards its registered domain, that towards its public suffix, and that towards the
whole corpus: each level's share of good pages, with a weight fitted to how much the level below
really varies, is the beta prior of that level.  A URL is allowed if its host's share of good
pages exceeds a threshold with the wanted certainty (a lower posterior bound).

Everything is joins and aggregations of host counts; page texts are never read.

Defined results for odd input: a URL that is null or has no ``://`` has an empty host and path; hosts
without labelled pages get their nearest known level's prior; null outcomes are not counted; with no
outcome at all the prior is even, one good page to one bad; rows that repeat an id are judged once each;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged

#: Labels under a country code that work as public suffixes, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and path, such as ``example.org/es/``."""

    verdict: str
    pattern: str


def _rest(url: Column) -> Column:
    """What follows the first ``://``, or null."""
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """Host up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """Public suffix: the last label, or the last two for the likes of ``co.uk``."""
    country = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}})$", 1)
    return F.when(country != "", country).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """Registered domain: the public suffix and the label before it."""
    labels = F.when(F.instr(suffix_of(host), ".") > 0, -3).otherwise(-2)
    return F.call_function("substring_index", host, F.lit("."), labels)


def _matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct ``pattern, verdict``; else null."""
    choice = F.lit(None).cast("struct<pattern: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.pattern)):
        rule_host, slash, rest = rule.pattern.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        choice = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def _shrunk(children: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add ``prior_mean`` and ``prior_weight`` to each child (with ``good`` and ``n``).

    The mean is the parent's share after its own shrinking.  The weight solves, over all of
    the level's children, for the variance between them that chance alone doesn't explain."""
    rows = children.join(parents.select(parent, F.col("share").alias("prior_mean")), parent)
    free = F.col("prior_mean") * (1 - F.col("prior_mean"))
    fit = rows.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior_mean"), 2) - free).alias("excess"),
        F.sum((F.col("n") - 1) * free).alias("most"))
    # share of the variance that lies between children, kept within weights of 1 to 10,000
    between = F.greatest(F.lit(1e-4), F.least(F.lit(0.5), F.coalesce(F.try_divide("excess", "most"), F.lit(1e-4))))
    weight = fit.select((1 / between - 1).alias("weight")).first()["weight"]
    return rows.withColumn("prior_weight", F.lit(weight)).withColumn(
        "share", (F.col("good") + F.col("prior_mean") * F.col("prior_weight")) / (F.col("n") + F.col("prior_weight")))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, n, share, spread`` for each distinct host of ``hosts`` (column ``host``).

    ``outcomes``: columns ``host`` and ``good`` (1 or 0).  ``share`` and ``spread`` are the mean and
    standard deviation of the posterior."""
    seen = outcomes.where(F.col("good").isNotNull()).groupBy("host").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count(F.lit(1)).cast("double").alias("n"))
    host = (hosts.select("host").distinct().join(seen, "host", "left").fillna(0.0, ["good", "n"])
            .withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))).withColumn("all", F.lit(1)))
    host = staged(host, "hosts")
    sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    whole = host.groupBy("all").agg(*sums).withColumn("share", (F.col("good") + 1) / (F.col("n") + 2))
    suffix = _shrunk(host.groupBy("all", "suffix").agg(*sums), whole, "all")
    domain = _shrunk(host.groupBy("suffix", "domain").agg(*sums), suffix, "suffix")
    final = _shrunk(host, domain, "domain")
    return final.select("host", "n", "share", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("prior_weight") + 1)).alias("spread"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_share: float = 0.5, deviations: float = 1.645,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, share, bound`` for every row of ``pages``.

    ``outcomes``: columns ``url`` and ``good``.  Without a rule, a URL is allowed if its host's
    posterior share of good pages, less ``deviations`` standard deviations, is at least ``least_share``."""
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    known = host_reputation(rows, outcomes.select(host_of(F.col("url")).alias("host"), "good"))
    bound = F.greatest(F.lit(0.0), F.col("share") - deviations * F.col("spread"))
    judged = rows.join(known, "host").withColumn("match", _matching_rule(F.col("host"), F.col("path"), rules)).withColumn("bound", bound)
    learned = F.when(F.col("bound") >= least_share, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", F.col("match.pattern").alias("rule"),
                         F.coalesce("match.verdict", learned).alias("verdict"), "share", "bound")

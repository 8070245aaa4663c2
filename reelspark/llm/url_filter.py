"""Judge URLs by rules and by what is known of their hosts.

Labelled pages count good and bad outcomes by host.  A host's rate of good
pages is shrunk towards that of its registered domain, which is shrunk towards
that of its public suffix, and that towards the overall rate: each level's
posterior is the beta prior of the next.  How much a prior counts comes from the
data: the more hosts differ, the less one says about another.  A host is blocked
only if even the upper bound of its posterior is low, so little-known hosts pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public suffixes of two labels; any other suffix is the host's last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "co.in", "com.br", "com.cn", "co.za", "com.mx")

# Outcomes that a prior may count for: least, most, and if no host has two outcomes.
WEAKEST_PRIOR, STRONGEST_PRIOR, USUAL_PRIOR = 2.0, 200.0, 10.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, without its port."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")
    long = two.isin(*LONG_SUFFIXES)
    count = F.least(F.size(labels), F.when(long, 3).otherwise(2))
    return F.array_join(F.slice(labels, -count, 3), "."), F.when(long, two).otherwise(F.element_at(labels, -1))


def beta_prior(good: Column, bad: Column) -> Column:
    """Aggregate over hosts: their overall ``rate`` of good pages and the ``strength``
    (alpha plus beta) of the beta distribution that their own rates come from.

    Fitted by moments of the beta-binomial: outcomes on one host agree more
    often than chance by 1 / (strength + 1).  Each host with two outcomes or
    more has an equal say in this, however many pages it has.
    """
    k, n = good.cast("double"), (good + bad).cast("double")
    rate = (F.sum(k) + 1) / (F.sum(n) + 2)
    pairs = F.when(n > 1, n * (n - 1))  # null, and so left out of the means, for hosts that can't agree
    spread = F.avg(k * k / pairs) - 2 * rate * F.avg(k * n / pairs) + rate * rate * F.avg(n * n / pairs)
    agree = spread / (rate * (1 - rate)) - F.avg(n / pairs)
    agree = F.coalesce(agree, F.lit(1 / (USUAL_PRIOR + 1)))
    agree = F.least(F.greatest(agree, F.lit(1 / (STRONGEST_PRIOR + 1))), F.lit(1 / (WEAKEST_PRIOR + 1)))
    return F.struct(rate.alias("rate"), (1 / agree - 1).alias("strength"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """host, good, bad, and the alpha and beta of the posterior over its rate of good pages.

    ``outcomes`` has a host and a ``good`` flag per page, null for pages without
    a label: a host that has only those gets its domain's rate.  Counts are
    summed per host before anything else, so a host with a third of all pages is
    no heavier than another.
    """
    good, bad = F.count_if("good"), F.count_if(~F.col("good"))
    domain, suffix = levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(good.alias("good"), bad.alias("bad")).withColumns({"domain": domain, "suffix": suffix})

    def total(df: DataFrame, key: str, name: str, *more: str) -> DataFrame:
        return df.groupBy(key, *more).agg(F.sum("good").alias(f"{name}_good"), F.sum("bad").alias(f"{name}_bad"))

    domains = total(hosts, "domain", "domain", "suffix")
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_good").alias("suffix_good"), F.sum("domain_bad").alias("suffix_bad"))
    overall = hosts.agg(beta_prior(F.col("good"), F.col("bad")).alias("prior")).scalar()
    strength = overall["strength"]

    def shrink(level: str, own: str, prior: Column) -> Column:
        """Rate of the level's other members: a member's own pages are not also evidence for its prior."""
        g, b = F.col(f"{level}_good") - F.col(f"{own}good"), F.col(f"{level}_bad") - F.col(f"{own}bad")
        return (g + strength * prior) / (g + b + strength)

    domains = domains.join(suffixes, "suffix").withColumn("suffix_rate", shrink("suffix", "domain_", overall["rate"]))
    rated = hosts.join(domains, ["domain", "suffix"]).withColumn("domain_rate", shrink("domain", "", F.col("suffix_rate")))
    alpha = F.col("good") + strength * F.col("domain_rate")
    beta = F.col("bad") + strength * (1 - F.col("domain_rate"))
    return rated.select("host", "good", "bad", alpha.alias("alpha"), beta.alias("beta"))


def upper_bound(alpha: Column, beta: Column, deviations: float) -> Column:
    """Posterior mean plus so many standard deviations, one at most."""
    n = alpha + beta
    return F.least(alpha / n + deviations * F.sqrt(alpha * beta / (n * n * (n + 1))), F.lit(1.0))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest (host, path prefix, verdict) rule that fits, as a struct; null if none does.

    A rule fits its host and all subdomains of it.
    """
    found = F.lit(None)
    for rule_host, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], min_rate: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """page_id, host, path, rule, verdict and good_rate_bound of every row.

    A rule decides if one fits; otherwise a page is blocked if its host's rate
    of good pages is below ``min_rate`` with some certainty.  A host without a
    labelled page is judged by its domain's pages.  Other columns are left out.
    """
    host, path = split_url(F.col("url"))
    unlabelled = pages.select(host.alias("host"), F.lit(None).cast("boolean").alias("good"))
    known = host_reputation(outcomes.select("host", "good").unionByName(unlabelled)).select("host", upper_bound(F.col("alpha"), F.col("beta"), deviations).alias("good_rate_bound"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(known, "host", "left")
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("good_rate_bound") < min_rate, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "good_rate_bound")

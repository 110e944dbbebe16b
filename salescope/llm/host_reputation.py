"""URL filter by host rules and, where none fits, by the reputation of the host.

Reputation is empirical Bayes over labelled pages. The rate of bad pages is
shrunk step by step through beta-binomial priors: public suffixes towards the
rate of all pages, registered domains towards their suffix, hosts towards
their domain. Hosts whose name has unwanted words form groups of their own on
each level, so that one with few pages is judged by what is known of its like.
How strongly is estimated from how much the groups of each level differ. A host
is blocked when, even at the lower bound of its posterior, the odds of a bad
page are ``TIMES_WORSE`` times those over all pages, or most of its pages are bad.

Urls without ``://``, null ones included, have an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import ascii_lower, join_with_hot_keys, stored

# Odds of a bad page, against those over all pages, above which a host is blocked; and the rate that is never tolerated.
TIMES_WORSE = 4.0
BAD_RATE = 0.5
# Posterior standard deviations between the mean and the bound.
CERTAINTY = 1.64
# Bounds of a prior's weight, in pages.
WEIGHTS = (1.0, 10_000.0)
# Second-level labels under which countries register domains.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

# Words that name unwanted content wherever they stand, and words of which a host's name has two or more if it offers such content.
UNWANTED = (r"(?i)(?:porn|xxx|hentai|camgirl|casino|jackpot|viagra|cialis|(?<![a-z])(?:sex|milfs?|escorts?|nudes?|slots|poker|betting|sportsbook"
            r"|phishing|malware|warez|keygens?|payday-?loans?)(?![a-z]))")
SUSPECT = (r"(?<![a-z])(?:adults?|x|hot|girls?|cams?|dating|live|free|cheap|buy|best|win|bonus|bets?|gambling|lotto|lottery|pills?|meds|pharmacy|drugs?|rx"
           r"|loans?|replica|spam|farm|links?|seo|ads?|adserver|track|tracker|tracking|clicks?|banners?|popups?|cracks?|torrents?)(?![a-z])")

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def names_unwanted(host: Column, path: Column | None = None) -> Column:
    """Whether a host's name, or the path, says that the content is unwanted."""
    named = host.rlike(UNWANTED) | (F.regexp_count(host, F.lit(SUSPECT)) >= 2)
    return named if path is None else named | path.rlike(UNWANTED)


def suffix_of(host: Column) -> Column:
    """The last label of a host, or the last two where a country registers below them (``co.uk``)."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z][a-z]|[^.]*)\.?)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z][a-z]|[^.]*)\.?)$", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) that fits the url, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _prior_weight(groups: DataFrame) -> tuple[float, float]:
    """The rate over ``groups`` (seen, bad) and the weight of a beta prior, by the method of moments."""
    n, size, squares, bad, spread = groups.where("seen > 0").agg(
        F.count(F.lit(1)), F.sum("seen"), F.sum(F.col("seen") * F.col("seen")), F.sum("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("seen"))).first()
    if not size or not 0 < bad < size:
        return (bad / size if size else 0.0), WEIGHTS[0]
    rate = bad / size
    between = (spread - size * rate * rate - (n - 1) * rate * (1 - rate)) / max(size - squares / size, 1e-9)
    weight = rate * (1 - rate) / between - 1 if between > 0 else WEIGHTS[1]
    return rate, min(max(weight, WEIGHTS[0]), WEIGHTS[1])


def host_reputation(pages: DataFrame) -> DataFrame:
    """host, pages, bad_rate, bad_rate_bound and blocked from ``pages`` (host, bad: 0, 1 or null where unlabelled)."""
    sums = [F.sum(c).alias(c) for c in ("pages", "seen", "bad")]
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count("bad").cast("double").alias("seen"),
                                      F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"))
    like = F.when(names_unwanted(F.col("host")), F.lit(" unwanted")).otherwise(F.lit(""))
    hosts = stored(hosts.withColumns({"domain": F.concat(domain_of(F.col("host")), like), "suffix": F.concat(suffix_of(F.col("host")), like)}),
                   "host_reputation/hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*sums, F.count(F.lit(1)).alias("hosts"))
    suffixes = domains.groupBy("suffix").agg(*sums, F.count(F.lit(1)).alias("domains"))
    rate, from_all = _prior_weight(suffixes)
    _, from_suffix = _prior_weight(domains)
    _, from_domain = _prior_weight(hosts)

    def shrunk(towards: Column, weight: float) -> Column:
        return (F.col("bad") + towards * weight) / (F.col("seen") + weight)

    by_suffix = suffixes.select("suffix", "domains", shrunk(F.lit(rate), from_all).alias("suffix_rate"))
    by_domain = join_with_hot_keys(domains, by_suffix, "suffix", "domains", domains.count()).select(
        "domain", "hosts", shrunk(F.col("suffix_rate"), from_suffix).alias("domain_rate"))
    judged = join_with_hot_keys(hosts, by_domain, "domain", "hosts", hosts.count()).withColumn(
        "bad_rate", shrunk(F.col("domain_rate"), from_domain))
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("seen") + from_domain + 1))
    limit = min(TIMES_WORSE * rate / (1 - rate + TIMES_WORSE * rate), BAD_RATE)
    bound = F.col("bad_rate") - CERTAINTY * deviation
    return judged.select("host", "pages", "bad_rate", bound.alias("bad_rate_bound"), (bound > limit).alias("blocked"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """A verdict on each url of ``pages`` (page_id, url, bad: 0, 1 or null where unlabelled).

    Returns page_id, host, path, rule (the longest that fits, or null), verdict
    (``allow`` or ``block``: the rule's, else by reputation) and the host's
    bad_rate and bad_rate_bound.
    """
    parsed = pages.where("page_id is not null").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    hosts = host_reputation(parsed)
    rule = fitting_rule(F.col("host"), F.col("path"), [*allow, *block])
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(F.col("blocked"))
    return join_with_hot_keys(parsed.drop("bad"), hosts, "host", "pages", parsed.count()).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "bad_rate", "bad_rate_bound")

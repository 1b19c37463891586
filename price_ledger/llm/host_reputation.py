"""URL filter: explicit rules first, then the reputation of the host.

The reputation is an empirical-Bayes estimate.  Labelled pages (1 good, 0 bad) are counted per
host, and the counts are shrunk through beta-binomial priors: the suffix towards all pages,
the registered domain towards its suffix, the host towards its domain.  How strongly each
level shrinks is estimated from how much its members differ.  A host is blocked only where
even the upper bound of its posterior share of good pages lies under the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (rule, verdict); a rule is a host with an optional path prefix.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "com.mx", "com.ar", "co.jp", "co.in")
#: A host is blocked if its share of good pages is under this with 95 % certainty.
LEAST_GOOD = 0.5
Z = 1.645
#: Pages' worth of evidence that a prior may weigh.
STRENGTH = (1.0, 1000.0)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of a url, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def suffix_of(host: Column) -> Column:
    double = F.substring_index(host, ".", -2)
    return F.when(double.isin(*DOUBLE_SUFFIXES), double).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    double = F.substring_index(host, ".", -2)
    return F.when(double.isin(*DOUBLE_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(double)


def _pick(host: Column, path: Column, rules, value: int) -> Column:
    """``value`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule[0].partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule[value])).otherwise(out)
    return out


def _strength(counts: DataFrame) -> float:
    """Weight of the prior, from the spread of the rates about their priors (moments)."""
    p, m = F.col("good") / F.col("n"), F.col("prior")
    row = counts.where("n > 0").agg(
        F.sum(F.col("n") * (p - m) ** 2).alias("seen"),
        F.sum(m * (1 - m)).alias("chance"),
        F.sum(F.col("n") * m * (1 - m)).alias("most"),
    ).first()
    seen, chance, most = (float(x or 0) for x in row)
    # E[seen] = sum m(1-m) (1 + (n-1) r), where r = 1 / (strength + 1)
    r = (seen - chance) / (most - chance) if most > chance else 0.0
    low, high = STRENGTH
    return min(high, max(low, 1 / r - 1)) if r > 0 else high


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of good pages, from ``outcomes`` (host, good 0/1).

    Returns host, domain, suffix, n, good, share and its lower and upper bound.  Rows without
    a host or an outcome take no part.
    """
    known = outcomes.where("host <> '' and good is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("good").alias("good")
    )
    hosts = known.select("*", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    prior = F.lit(overall)
    levels = {}
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [k for k in ("suffix", "domain", "host")[: 1 + ("suffix", "domain", "host").index(level)]]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above:
            counts = counts.join(levels[above].select(above, F.col("share").alias("prior")), above)
        else:
            counts = counts.withColumn("prior", prior)
        k = _strength(counts)
        a, b = F.col("good") + k * F.col("prior"), F.col("n") - F.col("good") + k * (1 - F.col("prior"))
        spread = Z * F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        levels[level] = counts.select(
            *keys, "n", "good", (a / (a + b)).alias("share"),
            F.greatest(F.lit(0.0), a / (a + b) - spread).alias("lower"),
            F.least(F.lit(1.0), a / (a + b) + spread).alias("upper"),
        )
    return levels["host"]


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, least_good: float = LEAST_GOOD) -> DataFrame:
    """Verdict on every page's url: page_id, host, path, rule, verdict, upper.

    The longest rule that fits decides (host or subdomain, and the start of the path).  Without
    one, the host is blocked if the upper bound of its share of good pages is under
    ``least_good``; unknown hosts and urls without a host are allowed.
    ``outcomes`` has page_id and good (0, 1 or null).
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = host_reputation(
        urls.select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    )
    host, path = F.col("host"), F.col("path")
    return urls.join(known.select("host", "upper"), "host", "left").select(
        "page_id", "host", "path", _pick(host, path, rules, 0).alias("rule"),
        F.coalesce(
            _pick(host, path, rules, 1), F.when(F.col("upper") < least_good, "block").otherwise("allow")
        ).alias("verdict"),
        "upper",
    )

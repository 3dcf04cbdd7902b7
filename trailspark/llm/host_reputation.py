"""Allow or block web pages by URL rules and by the reputation of their host.

The reputation is a beta-binomial model in three steps. A top-level suffix is
judged by its labelled pages against the overall share of good pages; a
registered domain against its suffix; a host against its domain. How strongly a
level leans on the one above is estimated from the data: the more the groups of a
level differ beyond chance, the less they are shrunk. A host without labelled
pages thus takes over what is known of its domain and suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Public suffixes of two labels, under which a registered domain has three.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")


class UrlRule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none does.

    Among equally long rules the one with the longer host wins, then ``block``.
    The rules become part of the query plan, so this is for lists of up to some
    hundred entries; judgements on single hosts belong to the labelled pages.
    """
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != "block"))
    fitting = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in order
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _concentration(groups: DataFrame) -> float:
    """Weight, in pages, of the level above: moment estimate from columns pages, good and prior."""
    pages, good, prior = F.col("pages"), F.col("good"), F.col("prior")
    chance = prior * (1 - prior)
    extra, most = groups.agg(
        F.sum(F.pow(good - pages * prior, 2) - pages * chance), F.sum(pages * (pages - 1) * chance)
    ).first()
    spread = min(max((extra or 0.0) / most if most else 0.0, 1e-3), 0.5)
    return 1 / spread - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of good pages of every host: host, pages, good, share, deviation.

    ``pages`` has one row per page: ``host`` and ``good`` (boolean, null where the
    page has no label). Only sums by host, domain and suffix leave the tasks that
    read it. Null hosts count as empty ones; an empty table gives an empty result.
    """
    hosts = pages.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count("good").alias("pages"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good")
    )
    hosts = hosts.withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))})
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    every, good = suffixes.agg(F.sum("pages"), F.sum("good")).first()
    prior = F.lit(((good or 0) + 1) / ((every or 0) + 2))

    def shrunk(groups: DataFrame) -> tuple[DataFrame, float]:
        weight = _concentration(groups)
        share = (F.col("good") + weight * F.col("prior")) / (F.col("pages") + weight)
        return groups.withColumn("share", share), weight

    suffixes, _ = shrunk(suffixes.withColumn("prior", prior))
    domains, _ = shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts, weight = shrunk(hosts.join(domains.select("suffix", "domain", F.col("share").alias("prior")), ["suffix", "domain"]))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + weight + 1))
    return hosts.select("host", "pages", "good", "share", deviation.alias("deviation"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    good_column: str = "good",
    least_share: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """Add host, path, rule, verdict and host_share to ``pages``.

    A fitting rule decides. Else the host does: it is blocked where even the upper
    bound of its share of good pages (mean plus ``deviations`` posterior standard
    deviations) is below ``least_share``. A null URL, or one without ``://``, has an
    empty host and path and is judged by what is known of such pages. Repeated rows
    stay; columns of ``pages`` with the names of added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict", "host_share")
    url, good = F.col(url_column), F.col(good_column).cast("boolean")
    reputation = host_reputation(pages.select(url_host(url).alias("host"), good.alias("good"))).select(
        F.col("host").alias("_host"),
        F.col("share").alias("_share"),
        F.when(F.col("share") + deviations * F.col("deviation") < least_share, "block").otherwise("allow").alias("_known"),
    )
    judged = pages.withColumns({"_host": url_host(url), "_path": url_path(url)})
    judged = judged.withColumn("_fits", longest_rule(F.col("_host"), F.col("_path"), rules)).join(reputation, "_host")
    return judged.select(
        *[c for c in pages.columns if c not in added],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_fits.rule").alias("rule"),
        F.coalesce("_fits.verdict", "_known").alias("verdict"),
        F.col("_share").alias("host_share"),
    )

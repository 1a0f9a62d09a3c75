"""URL filtering by path rules and learned host reputation.

Pages that a rule judges are labelled outcomes: allowed ones good, blocked ones
bad.  For all other pages the host decides.  Hosts have few outcomes or none,
so their rate of good pages is shrunk, by beta-binomial priors, towards that of
their registered domain, which leans on its suffix, which leans on the whole
web seen.  How strongly a level leans on the one above is estimated from the
spread of the outcomes.  A host is blocked only if even the upper bound of its
posterior is low, so unknown hosts pass.  Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import ascii_lower, stored, table


@dataclass(frozen=True)
class PathRule:
    """Judges URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    PathRule("allow", "org", "/"),
    PathRule("block", "example.org", "/es/"),
    PathRule("block", "example.org", "/en/1"),
    PathRule("allow", "com", "/fr/"),
    PathRule("block", "com", "/de/"),
)

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, URL, 1)), F.regexp_extract(url, URL, 2)


def _judged(host: Column, path: Column, rules: tuple[PathRule, ...], give) -> Column:
    """``give(rule)`` of the longest rule that fits, else null."""
    fitting = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), give(r))
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _leaning(level: DataFrame) -> float:
    """Prior observations at ``level`` (n, good, prior): by the method of
    moments, many if its keys differ no more than chance explains, few if they
    differ widely."""
    p = F.col("prior")
    noise = p * (1 - p)
    row = level.agg(
        F.sum(F.pow(F.col("good") - F.col("n") * p, 2) - F.col("n") * noise).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("most"),
    ).first()
    if not row.most:
        return 1.0
    alike = min(0.99, max(0.001, row.excess / row.most))
    return (1 - alike) / alike


def host_reputation(outcomes: DataFrame, host_col: str = "host", good_col: str = "good",
                    z: float = 1.645) -> DataFrame:
    """``(host, n, good, mean, upper)`` for every host of ``outcomes``.

    ``good_col`` is 1 or 0 for a labelled page and null for others, whose hosts
    are rated too, by their priors alone.  ``upper`` is the posterior's mean
    plus ``z`` standard deviations.  Rows without a host are left out.  Without
    any outcome every mean is a half.
    """
    label = F.split(F.col("host"), r"\.")
    hosts = stored(
        outcomes.select(F.col(host_col).alias("host"), F.col(good_col).cast("double").alias("good"))
        .filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.count("good").cast("double").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
        .withColumn("suffix", F.element_at(label, -1))
        .withColumn("domain", F.array_join(F.slice(label, -F.least(F.size(label), F.lit(2)), 2), ".")),
        "host-outcomes",
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0.0) + 1) / ((total.n or 0.0) + 2)

    def rated(level: DataFrame) -> DataFrame:
        lean = F.lit(_leaning(level))
        return level.withColumn("a", F.col("good") + lean * F.col("prior")).withColumn(
            "b", F.col("n") - F.col("good") + lean * (1 - F.col("prior")))

    def above(level: DataFrame, key: str) -> DataFrame:
        return rated(level).select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))

    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(above(suffixes, "suffix"), "suffix")
    each = rated(hosts.join(above(domains, "domain"), "domain"))
    a, b = F.col("a"), F.col("b")
    mean = a / (a + b)
    return each.select(
        "host", "n", "good", mean.alias("mean"),
        (mean + z * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("upper"),
    )


def judge_urls(pages: DataFrame, rules: tuple[PathRule, ...] = RULES, least_good: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides; without one, a page is blocked if its
    host's upper posterior bound of good pages is under ``least_good``.  Null
    URLs and those without a host pass.  Repeated rows keep their rows.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    where = (F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("rule", _judged(*where, lambda r: F.lit(r.text))).withColumn(
        "by_rule", _judged(*where, lambda r: F.lit(r.verdict)))
    outcomes = urls.select("host", F.when(F.col("by_rule").isNotNull(),
                                          (F.col("by_rule") == "allow").cast("int")).alias("good"))
    bad = host_reputation(outcomes).filter(F.col("upper") < least_good).select(
        "host", F.lit("block").alias("by_host"))
    return urls.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", "by_host", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every crawled page."""
    return judge_urls(table(spark, data_dir, "pages"))

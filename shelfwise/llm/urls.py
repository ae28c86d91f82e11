"""Judge URLs by rules without trying every rule on every URL.

Each rule is filed under its rarest word, counted over the URLs at hand.  The
words of a URL fetch the few rules that may fit, and only those run as regular
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_WORD = re.compile(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])")


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    name = property(lambda self: self.host + self.path)
    words = property(lambda self: _WORD.findall(self.host.lower()))
    regex = property(lambda self: rf"^(?:[^/]*\.)?\Q{self.name}\E")
    rank = 1


@dataclass(frozen=True)
class PatternRule:
    """Fits where ``pattern`` stands between word boundaries of host and path; ``*`` is any text."""

    verdict: str
    pattern: str

    name = property(lambda self: self.pattern)
    words = property(lambda self: _WORD.findall(self.pattern))
    regex = property(lambda self: "(?i)(?<![a-z0-9])" + ".*".join(
        rf"\Q{part}\E" if part else "" for part in self.pattern.split("*")) + "(?![a-z0-9])")
    rank = 0


# Sites and sections that hold no text worth reading.
UNWANTED = tuple(PatternRule(BLOCK, p) for p in (
    "ads-track", "adserver", "ad-server", "doubleclick", "tracker", "pixel*gif", "casino", "porn", "xxx", "wp-login"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: tuple[SiteRule | PatternRule, ...], otherwise: str = ALLOW) -> DataFrame:
    """``url, host, path, rule, pattern, verdict`` of each distinct ``url``.

    Site rules go before pattern rules, then the longest wins, then the first by
    name.  ``rule`` names the site rule and ``pattern`` the pattern rule that
    decided; without either the verdict is ``otherwise``.  A NULL URL has an empty
    host and path.
    """
    spark = urls.sparkSession
    parts = urls.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+")))
    located = parts.select("url", F.concat("host", "path").alias("place"), F.explode(words).alias("word"))

    book = spark.createDataFrame(
        [(i, r.name, r.verdict, r.regex, r.rank, r.words or [""]) for i, r in enumerate(rules)],
        "id int, name string, verdict string, regex string, rank int, words array<string>")
    listed = book.select("*", F.explode("words").alias("word")).drop("words")
    often = located.join(listed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = listed.join(often, "word", "left").groupBy("id").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    index = listed.join(rarest, ["id", "word"])

    fitting = located.join(index, "word").where(F.expr("place rlike regex"))
    best = fitting.groupBy("url").agg(F.max_by(
        F.struct("name", "verdict", "rank"), F.struct("rank", F.length("name"), -F.col("id"))).alias("won"))
    return parts.join(best, "url", "left").select(
        "url", "host", "path", F.when(F.col("won.rank") == 1, F.col("won.name")).alias("rule"),
        F.when(F.col("won.rank") == 0, F.col("won.name")).alias("pattern"),
        F.coalesce("won.verdict", F.lit(otherwise)).alias("verdict"))


SITES = (SiteRule(ALLOW, "org", "/"), SiteRule(BLOCK, "example.org", "/es/"), SiteRule(BLOCK, "example.org", "/en/1"),
         SiteRule(ALLOW, "com", "/fr/"), SiteRule(BLOCK, "com", "/de/"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules first and the unwanted patterns after them."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, SITES + UNWANTED)
    return pages.join(judged, pages["url"].eqNullSafe(judged["url"])).select(
        "page_id", "host", "path", "rule", "verdict", "pattern")

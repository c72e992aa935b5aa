"""Judging URLs by pattern rules that are indexed by their rarest token.

Every rule is a regular expression over host and path that can only match where
certain whole tokens (runs of letters and digits) stand. It is indexed by the one
that fewest URLs contain. A URL's tokens fetch its candidate rules, usually none,
and only those run. All of it is column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Rule:
    """``name`` is shown in results for site rules; ``tokens`` are whole tokens of any match."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    site: bool


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, where the path starts as given (``example.org/en/``)."""
    host, slash, path = site.partition("/")
    delimited = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", site.lower())
    return Rule(site, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(delimited), verdict, True)


def unwanted(words: str) -> Rule:
    """Blocks hosts with a label made of these hyphenated words, alone or among others."""
    return Rule(words, rf"^(?:[^/]*[^a-z0-9/])?{re.escape(words)}(?:[^a-z0-9]|$)", tuple(words.split("-")), "block", False)


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
# Host labels of betting, adult, pharmacy, tracking and link-farm sites.
UNWANTED_HOSTS = tuple(map(unwanted, (
    "casino", "casinos", "bets", "betting", "gambling", "poker", "adult", "porn", "xxx", "pills", "viagra",
    "ads", "adserver", "tracker", "tracking", "doubleclick", "spam", "link-farm", "warez")))

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, _CAPITALS, _SMALL), F.lit("[a-z0-9]+"), F.lit(0)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + UNWANTED_HOSTS) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every URL.

    The host ends at the first slash, question mark or hash after ``://``, the path at
    the next question mark or hash; a null URL or one without ``://`` has neither. Of the
    site rules that fit, the longest decides and is named in ``rule``. Where none fits,
    ``rule`` is null, and a URL is blocked if a pattern for unwanted hosts matches.
    ``rules`` are written into the plan, so they should be thousands at most. Other
    columns are ignored.
    """
    rest = F.when(F.locate("://", F.col("url")) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    parts = (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
             .withColumn("authority", F.regexp_extract("rest", "^[^/?#]*", 0))
             .select("page_id", F.translate("authority", _CAPITALS, _SMALL).alias("host"),
                     F.regexp_extract(F.expr("substring(rest, char_length(authority) + 1)"), "^[^?#]*", 0).alias("path")))
    address = F.concat("host", "path")

    literal = sorted({token for rule in rules for token in rule.tokens})
    frequency = {row.token: row["count"] for row in
                 parts.select(F.explode(F.array_intersect(_tokens(address), F.array(*map(F.lit, literal)))).alias("token"))
                 .groupBy("token").count().collect()}  # one row for each token of a rule at most
    index: dict[str, list[Column]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (frequency.get(token, 0), token))
        index.setdefault(rarest, []).append(F.struct(
            F.lit(rule.site).alias("site"), F.lit(len(rule.name)).alias("size"), F.lit(rule.name).alias("name"),
            F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern")))
    indexed = F.create_map(*(x for token, entries in index.items() for x in (F.lit(token), F.array(*entries))))

    candidates = F.flatten(F.filter(F.transform(_tokens(address), lambda token: F.element_at(indexed, token)), F.isnotnull))
    matching = F.filter(candidates, lambda rule: F.rlike(F.col("address"), rule["pattern"]))
    # Site rules order after the others, longer names after shorter ones.
    judged = parts.withColumn("address", address).withColumn("best", F.array_max(matching))
    return judged.select("page_id", "host", "path", F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
                         F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of the stored pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

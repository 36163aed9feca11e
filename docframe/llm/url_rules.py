"""Allow and block rules for URLs, found through their rarest literal token.

A rule is a regular expression over a URL's host and path, with the tokens
(runs of ASCII letters and digits) that every matching URL contains. Each rule
is filed under the one that the fewest URLs have. A URL's tokens fetch the
rules filed there, and only those run their expressions.

Every distinct URL is judged once. Rules and URLs meet in joins on the token,
so neither has to fit into one process. The verdicts are stored before they are
joined to the pages, so that Spark can split the pages of a frequent URL.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.url_categories import HOST_WORDS_BY_CATEGORY, PATH_WORDS_BY_CATEGORY
from docframe.session import shared_dir
from docframe.sources.tables import read_collection


class UrlRule(NamedTuple):
    """``pattern`` is searched in the host and path; of several matching rules
    the one with the largest ``weight`` decides, then the last by name."""
    rule: str
    verdict: str
    pattern: str
    tokens: list[str]
    weight: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """Rule for a host with all its subdomains, and the paths that start like
    the one given: ``example.com/de/``. Longer sites decide over shorter ones."""
    # A last token that touches the end may go on in the URL.
    return UrlRule(site, verdict, r"^([^/]*\.)?" + re.sub(r"([^\w/])", r"\\\1", site), re.findall(r"[A-Za-z0-9]+(?![A-Za-z0-9]|$)", site), len(site))


def host_word_rule(words: str, verdict: str = "block") -> UrlRule:
    """Rule for hosts that name the words, joined by ``-``, on their own."""
    return UrlRule(words, verdict, f"^[^/]*(?<![a-z0-9]){words}(?![a-z0-9])", words.split("-"), 0)


def path_word_rule(words: str, verdict: str = "block") -> UrlRule:
    """Rule for paths that name the words on their own, in either case and
    joined by ``-``, ``_``, ``+`` or ``.``. Words in the host decide over these."""
    named = words.replace("-", "[-_+.]")
    return UrlRule(f"path {words}", verdict, f"(?is)^[^/]*/(.*[^a-z0-9])?{named}(?![a-z0-9])", words.split("-"), -1)


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)
#: Words in host names of sites that hold no text worth training on.
HOST_WORDS = tuple(sorted({w for words in HOST_WORDS_BY_CATEGORY.values() for w in words.split()}))
#: Words in paths of such pages, also on other sites.
PATH_WORDS = tuple(sorted({w for words in PATH_WORDS_BY_CATEGORY.values() for w in words.split()}))


def _lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for
    text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return _lower(host), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has the columns of ``UrlRule``. A rule without tokens is tried on
    every URL. Where no rule matches, also for null and empty URLs, ``rule`` is
    null and the verdict ``allow``. Repeated rows are judged each, other
    columns are ignored, an empty table gives no rows.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url").cast("string"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    sites = read.select("host", "path").distinct()
    # The empty token, which splitting leaves or adds, files the rules without tokens.
    tokens = sites.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split(_lower(F.concat("host", "path")), "[^a-z0-9]+")))).alias("token"))

    named = rules.select("*", F.explode(F.when(F.size("tokens") > 0, F.transform("tokens", _lower)).otherwise(F.array(F.lit("")))).alias("token"))
    counts = tokens.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    filed = named.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "weight") \
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("rarest")) \
        .select("rule", "verdict", "pattern", "weight", "rarest.token").checkpoint()

    decided = tokens.join(filed, "token").where(F.expr("concat(host, path) rlike pattern")) \
        .groupBy("host", "path").agg(F.max(F.struct("weight", "rule", "verdict")).alias("best")).checkpoint()
    return read.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's URL; ``rule`` names the deciding site rule and
    ``host_word`` or ``path_word`` the deciding word where no site rule matches."""
    rules = spark.createDataFrame([*SITE_RULES, *map(host_word_rule, HOST_WORDS), *map(path_word_rule, PATH_WORDS)],
                                  "rule string, verdict string, pattern string, tokens array<string>, weight int")
    is_site, is_path = F.col("rule").contains("/"), F.col("rule").startswith("path ")
    return judge_urls(read_collection(spark, root, "pages"), rules).select(
        "page_id", "host", "path", F.when(is_site, F.col("rule")).alias("rule"), "verdict",
        F.when(~is_site & ~is_path, F.col("rule")).alias("host_word"), F.when(is_path, F.substring("rule", 6, 100)).alias("path_word"))

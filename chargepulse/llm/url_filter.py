"""Filtering web addresses by host rules and by pattern rules.

A host rule such as ``example.com/en/`` fits its host, all subdomains, and paths that
start with its own; the longest fitting rule decides.  Where none fits, pattern
rules do.  In a pattern ``*`` stands for any text and ``^`` for a character other
than a letter or digit, or an end of the address.

Running every pattern on every address would cost their product.  Each pattern is
therefore filed under the rarest word that it needs, and an address fetches only
the patterns filed under its own words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TOKENS = "[a-z0-9]+"

#: Addresses of gambling, adult and session pages, which hold no text worth keeping.
PATTERNS = [
    ("^casino^", "block"),
    ("^poker^", "block"),
    ("^betting^", "block"),
    ("^adult^", "block"),
    ("^porn^", "block"),
    ("^xxx^", "block"),
    ("^viagra^", "block"),
    ("^wp-login^php^", "block"),
    ("^cart^*^checkout^", "block"),
    ("^adult^education^", "allow"),
]


def pattern_regex(pattern: str) -> str:
    """The regular expression of a pattern, for lower-case addresses."""
    signs = {"*": "(?s:.*)", "^": "(?:[^a-z0-9]|^|$)"}
    return "".join(signs.get(c, re.escape(c)) for c in pattern.lower())


def pattern_tokens(pattern: str) -> list[str]:
    """Words that every matching address has whole."""
    found = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())
    if not found:
        raise ValueError(f"the pattern {pattern!r} has no word between two marks to file it under")
    return found


def _lower(c: Column) -> Column:
    return F.translate(c, UPPER, LOWER)


def _by_host(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """(url, rule, rule_verdict) where a host rule fits."""
    rows = [(r, *r.partition("/")[::2], v) for r, v in rules]
    table = urls.sparkSession.createDataFrame([(r, h, "/" + p, v) for r, h, p, v in rows], "rule string, at string, start string, rule_verdict string")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    return (
        urls.withColumn("labels", labels)
        .select("url", "path", F.explode(ends).alias("at"))
        .join(F.broadcast(table), "at")  # the rules, whatever the number of pages
        .filter(F.expr("startswith(path, start)"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "rule", "rule_verdict")).alias("r"))
        .select("url", "r.rule", "r.rule_verdict")
    )


def _by_pattern(urls: DataFrame, patterns: list[tuple[str, str]]) -> DataFrame:
    """(url, pattern_verdict) where a pattern matches; one that allows outweighs the others."""
    spark = urls.sparkSession
    needed = spark.createDataFrame([(i, t) for i, (p, _) in enumerate(patterns) for t in pattern_tokens(p)], "pattern int, token string")
    table = spark.createDataFrame([(i, pattern_regex(p), v) for i, (p, v) in enumerate(patterns)], "pattern int, regex string, pattern_verdict string")
    tokens = urls.select("url", F.lower("url").alias("low")).select(
        "url", "low", F.explode(F.array_distinct(F.regexp_extract_all("low", F.lit(TOKENS), 0))).alias("token")
    )
    seen = tokens.join(F.broadcast(needed.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    filed = needed.join(F.broadcast(seen), "token", "left").groupBy("pattern").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    return (
        tokens.join(F.broadcast(filed.join(table, "pattern")), "token")
        .filter(F.expr("low RLIKE regex"))
        .groupBy("url")
        .agg(F.min("pattern_verdict").alias("pattern_verdict"))
    )


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], patterns: list[tuple[str, str]] = PATTERNS, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Host and path are empty if the address is null or has no ``://``.  ``rule`` is the
    host rule that decided, else null; then patterns decide, and what none matches
    is allowed.  Each different address is judged once, however many pages have it.
    Columns of the four names are replaced, others stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host = _lower(F.regexp_extract(url_col, PARTS, 1))
    path = F.regexp_extract(url_col, PARTS, 2)
    urls = pages.filter(F.col(url_col).isNotNull()).groupBy(F.col(url_col).alias("url")).agg(F.lit(1).alias("one"))
    urls = urls.select("url", _lower(F.regexp_extract("url", PARTS, 1)).alias("host"), F.regexp_extract("url", PARTS, 2).alias("path"))
    verdicts = _by_host(urls, rules).join(_by_pattern(urls, patterns), "url", "full").withColumnRenamed("url", "judged url")
    return (
        pages.join(verdicts, pages[url_col] == verdicts["judged url"], "left")
        .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
        .withColumn("verdict", F.coalesce("rule_verdict", "pattern_verdict", F.lit("allow")))
        .drop("judged url", "rule_verdict", "pattern_verdict")
    )

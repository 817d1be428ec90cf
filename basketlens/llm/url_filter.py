"""URL filter: allow and block rules, and block decisions that follow a page to its aliases.

A rule is a host with a path prefix, such as ``example.org/es/``.  It fits its host and all subdomains; the
longest fitting rule wins, and between equally long ones, allow.  Pages that redirect to each other or name
the same canonical address are aliases: if a rule blocks one of them, it blocks all, save those that an allow rule
fits.  Aliases are the connected components of the link graph, so a chain of redirects counts as a whole.

An address without ``://``, or a null one, has an empty host and path; no rule fits it and it is allowed.
Repeated rows get equal verdicts each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .text import read

#: Verdict and pattern of the default rules.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """The host of an address, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of an address, up to its query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of each distinct address that a rule (verdict, rule) fits."""
    parts = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    hosts = urls.select("url").distinct().withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    own = rules.select(
        "verdict", "rule", F.substring_index("rule", "/", 1).alias("suffix"), F.expr("substring(rule, instr(rule, '/'))").alias("prefix")
    )
    fits = hosts.filter("host != ''").select("url", "path", suffix.alias("suffix")).join(own, "suffix").filter("startswith(path, prefix)")
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def page_aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (a, b) from each page to its canonical address and to where it redirects by a refresh tag."""
    tags = F.regexp_extract_all(html, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    told = pages.select(F.col(url).alias("a"), F.explode(tags).alias("tag"))
    canonical = F.when(
        F.col("tag").rlike(r"""(?is)\brel\s*=\s*["']?canonical\b"""),
        F.regexp_extract("tag", r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    refresh = F.when(
        F.col("tag").rlike(r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""),
        F.regexp_extract("tag", r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    target = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    whole = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("a", "^([^:]*:)", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(folder, target))
    )
    return told.filter(target != "").select("a", whole.alias("b"))


def _address(url: str) -> Column:
    """An address without its fragment, which names a place inside the same page."""
    return F.substring_index(url, "#", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url") -> DataFrame:
    """Each page's columns with ``host``, ``path``, ``rule`` and ``verdict`` in their place.

    ``aliases`` holds links (a, b) between addresses.  ``rule`` is the fitting rule or null.
    """
    links = aliases.select(_address("a").alias("a"), _address("b").alias("b"))
    groups = connected_components(links)
    seen = pages.select(F.col(url).alias("url"))
    ruled = apply_rules(seen.union(links.select("a")).union(links.select("b")), rules)
    grouped = groups.join(ruled.select(_address("url").alias("node"), "verdict"), "node")
    blocked = grouped.filter("verdict = 'block'").select("component").distinct()
    guilty = groups.join(blocked, "component").select(F.col("node").alias("blocked_address")).distinct()
    own = ruled.select(F.col("url").alias("ruled_url"), "rule", F.col("verdict").alias("ruled"))
    kept = pages.drop("host", "path", "rule", "verdict", "ruled", "ruled_url", "blocked_address")
    found = kept.join(own, F.col(url) == F.col("ruled_url"), "left").join(guilty, _address(url) == F.col("blocked_address"), "left")
    verdict = F.coalesce("ruled", F.when(F.col("blocked_address").isNotNull(), "block"), F.lit("allow"))
    return found.select(
        *[kept[c] for c in kept.columns], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), "rule", verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the default rules and the pages' own redirects."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(list(RULES), "verdict string, rule string")
    return judge_urls(pages.select("page_id", "url"), rules, page_aliases(pages)).select("page_id", "host", "path", "rule", "verdict")

"""Allow and block rules for web addresses, carried over to their aliases.

A page may be reached under many addresses: redirects, canonical links, tracking parameters,
fragments and trailing slashes all lead to the same content. Addresses linked in this way form
connected components. An address that no rule covers is blocked if a rule blocks one of its
aliases and no rule allows another one; otherwise it is allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.components import connected_components
from mallpulse.llm.storage import read_table

#: Example policy: whole top-level domains, one site and some language sections.
SECTION_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

#: What browsers don't read as markup: comments, scripts and the like. A tag in there is no link.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript|textarea|title|iframe)\b.*?(?:</\1\s*>|\z)"
LINK_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
CANONICAL, REFRESH = r"""(?i)\brel\s*=\s*["']?canonical\b""", r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""
TARGET = r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^"'\s>]+)"""


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """The path up to the query or fragment; empty if there is none or no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: str | Column) -> Column:
    """Host and path without scheme, query, fragment or trailing slash: the same for simple aliases."""
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""))


def without_dots(path: Column) -> Column:
    """A path that starts with ``/``, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "^/", ""), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda so_far, step: (
        F.when(step == "..", F.slice(so_far, 1, F.greatest(F.size(so_far) - 1, F.lit(0)))).when(step == ".", so_far).otherwise(F.concat(so_far, F.array(step)))))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for the canonical links and refresh redirects that the pages declare.

    Relative targets are resolved against the page's own address. Targets that are no web address,
    such as ``mailto:``, and relative ones of pages without a host are left out.
    """
    tags = F.filter(F.regexp_extract_all(F.regexp_replace("html", HIDDEN, ""), F.lit(LINK_TAG), F.lit(0)), lambda tag: tag.rlike(CANONICAL) | tag.rlike(REFRESH))
    links = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(F.transform(tags, lambda tag: F.regexp_extract(tag, TARGET, 1))).alias("target"))
    target, scheme = F.col("target"), F.regexp_extract("url", "^([^:/]+:)", 1)
    path, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "[?#].*$", 0)
    folder = F.concat(F.regexp_extract(url_path("url"), "^(.*)/", 1), F.lit("/"))
    resolved = F.when(path == "", url_path("url")).otherwise(without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))))
    absolute = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
                .when(target.startswith("//"), F.concat(scheme, target))
                .when(url_host("url") != "", F.concat(scheme, F.lit("//"), url_host("url"), resolved, rest)))
    return links.select("url", absolute.alias("target")).where("target is not null")


def matching_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``(url, rule, action)`` for every address that a rule covers; the longest rule wins.

    A rule names a host and the start of a path. It covers the host and all its subdomains. Of two
    rules that name the same place, the allowing one wins.
    """
    table = urls.sparkSession.createDataFrame([(rule, rule.split("/", 1)[0], "/" + rule.split("/", 1)[1], action) for action, rule in rules],
                                              "rule string, domain string, start string, action string")
    labels = F.split(url_host("url"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (urls.select("url", url_path("url").alias("path"), F.explode(domains).alias("domain")).join(table, "domain")
            .where(F.col("path").startswith(F.col("start")))
            .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("size"), (F.col("action") == "allow").alias("allows"), "rule", "action")).alias("best"))
            .select("url", "best.rule", "best.action"))


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], links: DataFrame | None = None) -> DataFrame:
    """``(url, rule, verdict)`` per distinct address, with verdicts passed on through ``links``.

    ``links`` lists pairs of addresses that lead to the same content. Simple aliases of an address
    (see ``plain_form``) are linked to it anyway.
    """
    links = links.toDF("url", "target") if links is not None else None
    urls = urls.select("url").where("url is not null").distinct()
    known = urls if links is None else urls.union(links.select("url")).union(links.select("target")).distinct()
    aliases = known.select("url", F.concat(F.lit("="), plain_form("url")).alias("target")).where("target != '='")
    roots = connected_components(aliases if links is None else aliases.union(links))
    decided = matching_rules(known, rules)
    of_root = (roots.join(decided, roots.node == decided.url).groupBy("root")
               .agg(F.bool_or(F.col("action") == "allow").alias("allowed"), F.bool_or(F.col("action") == "block").alias("blocked")))
    passed_on = roots.join(of_root.where("blocked and not allowed"), "root").select(F.col("node").alias("url"), F.lit("block").alias("passed_on"))
    return (urls.join(decided, "url", "left").join(passed_on, "url", "left")
            .select("url", "rule", F.coalesce("action", "passed_on", F.lit("allow")).alias("verdict")))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every page by its address.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Each row keeps its verdict,
    repeated ones too. A page without address or ``://`` has an empty host and path and is allowed.
    """
    judged = judge_urls(pages, rules, page_links(pages))
    return (pages.select("page_id", "url").join(judged, "url", "left")
            .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict"), "url"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the section rules on all pages."""
    return judge_pages(read_table(spark, tables_dir, "pages"), SECTION_RULES)

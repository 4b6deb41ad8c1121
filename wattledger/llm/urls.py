"""URL filtering with alias resolution, so a blocked page cannot bypass the filter under another URL.

URLs are equivalent if they normalize to the same value, or if redirects and canonical links connect
them in either direction over any number of hops. A block rule on one URL blocks its entire connected
component, except for URLs that a rule explicitly allows.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from wattledger.llm.corpus import checkpoint_table, workspace
from wattledger.operators.components import connected_components
from wattledger.operators.keyed import lookup_join

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_DEFAULT_PORT_PATTERN = r"(?s)\A((?>.*?://)[^/?#]*):(?:80|443)(?=[/?#]|\z)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_[^=&]*|fbclid|gclid)=[^&]*&?"

# Comments and scripts are matched only so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^>]*)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^\s"']+)"""
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, trailing slash, tracking parameters and fragment; null if there is no host."""
    query = regexp_replace(
        regexp_replace(
            regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
        ),
        "[?&]$",
        "",
    )
    host = regexp_replace(extract_host(url), ":(80|443)$", "")
    path = regexp_replace(extract_path(url), "/$", "")
    return when(host != "", concat(host, path, query))


def _extract_alias_targets(page_html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_LINK_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
        )
        return canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            regexp_extract(tag, _REFRESH_URL_PATTERN, 1),
        )

    return F.filter(
        transform(
            regexp_extract_all(page_html, lit(_HTML_TAG_PATTERN), 1), extract_target
        ),
        lambda target: target != "",
    )


def _resolve_target_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def resolve_url(source: str, target: str) -> str | None:
        try:
            return urljoin(source, html.unescape(target))
        except ValueError:
            return None

    for batch in batches:
        targets = map(
            resolve_url, batch["source"].to_pylist(), batch["target"].to_pylist()
        )
        yield pa.record_batch(
            {
                "source": batch["source"],
                "target": pa.array(targets, batch["source"].type),
            }
        )


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path` and the matching `rule` and `action`, if any, to distinct non-null `url` values.

    `rules` has `host`, `path` and `action` (`allow` or `block`). A rule matches its host and all subdomains
    if the URL's path starts with the rule's path. The longest match takes precedence, with `allow` breaking ties.
    """
    rules = rules.select(
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    urls = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    rule = concat("domain", "prefix")
    best_matches = (
        lookup_join(urls.withColumn("domain", explode(domains)), rules, ["domain"])
        .filter(col("path").startswith(col("prefix")))
        .groupBy("url")
        .agg(
            F.max(
                struct(
                    length(rule), col("action") == "allow", rule.alias("rule"), "action"
                )
            ).alias("best")
        )
    )
    return urls.join(
        best_matches.select("url", "best.rule", "best.action"), "url", "left"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `alias_of` (for blocked aliases) for each page.

    Links are extracted from the full `html`. `redirects` may add `(source, target)` URLs from a crawl
    log; neither needs to be in `pages`. A page that matches a rule gets its action. So does a page that
    matches only without its default port, but its `rule` is null. Any other page is allowed unless an
    equivalent URL is blocked, in which case `alias_of` is the lexicographically smallest such URL.

    A URL that is null or lacks `://` has an empty host and path and no aliases. A null `html` has no
    links, and links that cannot be resolved are ignored. Cycles are safe. Every input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input gives an empty result.
    """
    url = coalesce("url", lit("")).alias("url")
    with workspace(pages.sparkSession, "urls") as checkpoint:
        pages = checkpoint(
            pages.select(
                "page_id", url, _extract_alias_targets(col("html")).alias("targets")
            )
        )
        links = pages.select(
            col("url").alias("source"), explode("targets").alias("target")
        )
        links = links.mapInArrow(_resolve_target_urls, links.schema)
        links = checkpoint(
            (
                links
                if redirects is None
                else links.union(redirects.select("source", "target"))
            ).dropna()
        )
        edges = links.select(
            *(normalize_url(col(name)).alias(name) for name in links.columns)
        ).dropna()
        components = connected_components(edges).withColumnRenamed("node", "address")

        url_without_port = regexp_replace("url", _DEFAULT_PORT_PATTERN, "$1").alias(
            "url"
        )
        urls = (
            pages.select("url")
            .union(links.select(explode(array("source", "target"))))
            .select(url_without_port)
            .distinct()
        )
        url_actions = apply_rules(urls, rules).withColumn(
            "address", coalesce(normalize_url(col("url")), "url")
        )
        url_actions = lookup_join(url_actions, components, ["address"], "left")
        url_actions = checkpoint(
            url_actions.withColumn("component", coalesce("component", "address"))
        )
        blocked_components = (
            url_actions.filter("action = 'block'")
            .groupBy("component")
            .agg(F.min("url").alias("blocked"))
        )
        pages = pages.select(
            "page_id", url_without_port, extract_host(col("url")).alias("written")
        )
        page_actions = lookup_join(
            pages,
            lookup_join(url_actions, blocked_components, ["component"], "left"),
            ["url"],
        )
        page_actions = page_actions.withColumns(
            {"host": col("written"), "rule": expr("if(host = written, rule, NULL)")}
        )
        verdict = coalesce(
            "action", when(col("blocked").isNull(), "allow").otherwise("block")
        )
        alias_of = when(col("action").isNull(), col("blocked")).alias("alias_of")
        return checkpoint_table(
            page_actions.select(
                "page_id", "host", "path", "rule", verdict.alias("verdict"), alias_of
            )
        )

"""Allow or block pages by URL, using explicit rules first and falling back to host reputation in the link graph."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    size,
    split,
    substring_index,
    when,
)

from seqrec.functions.columns import struct_of
from seqrec.llm.corpus import lookup, lower_ascii
from seqrec.llm.link_graph import (
    extract_host_links,
    propagate_trust,
    url_host,
    url_path,
)
from seqrec.runtime import materialize, materialize_measured

RULE_SCHEMA = "verdict string, host string, path string"
# Keywords for gambling, adult, pharmacy-spam and ad hosts, matched against whole dot- or hyphen-delimited tokens.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def _normalize_rules(rules: DataFrame) -> tuple[DataFrame, Column]:
    """Return rules deduplicated by ``domain`` and ``prefix``, and a column exploding ``host`` to candidate domains."""
    rules, [max_depth] = materialize_measured(
        rules.filter(col("verdict").isin("allow", "block") & (col("host") != ""))
        .groupBy(
            lower_ascii("host").alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .agg(F.max("verdict").alias("verdict")),
        "rules",
        F.max(size(split("domain", r"\."))),
    )
    suffixes = array_distinct(
        array(
            *[substring_index("host", ".", -n) for n in range(1, (max_depth or 1) + 1)]
        )
    )
    return rules, explode(suffixes).alias("domain")


def _find_longest_matching_rules(
    urls: DataFrame, rules: DataFrame, domain: Column
) -> DataFrame:
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidates = lookup(
        urls.select("host", "path", domain), prefix_lengths, "domain", "inner"
    )
    prefixes = candidates.withColumn("length", explode("lengths")).withColumn(
        "prefix", left("path", "length")
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct_of(length=length(rule), verdict="verdict", rule=rule)
    ).alias("strongest")
    matches = lookup(prefixes, rules, ["domain", "prefix"], "inner")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "strongest.rule", "strongest.verdict")
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` with a match.

    Each URL is looked up once per parent domain and distinct prefix length in that domain's rules, so the cost
    doesn't grow with the number of rules.
    """
    return _find_longest_matching_rules(urls, *_normalize_rules(rules))


def _find_fully_blocked_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the hosts for which the rules block every path.

    An allow rule that takes precedence on any path also does so on its own prefix, so only those prefixes
    and ``/`` are checked.
    """
    if hosts.isEmpty():
        return hosts
    rules, domain = _normalize_rules(rules)
    blocked = col("verdict") == "block"
    root_matches = _find_longest_matching_rules(
        hosts.withColumn("path", lit("/")), rules, domain
    )
    root_blocked = materialize(root_matches.filter(blocked).select("host"), "closed")
    exceptions = rules.filter(~blocked & col("prefix").startswith("/")).select(
        "domain", col("prefix").alias("path")
    )
    probe_urls = materialize(
        lookup(root_blocked.select("host", domain), exceptions, "domain", "inner"),
        "exceptions",
    )
    return root_blocked.join(
        _find_longest_matching_rules(probe_urls, rules, domain).filter(~blocked),
        "host",
        "anti",
    )


def _seeds_from_rules(
    url_verdicts: DataFrame,
    links: DataFrame,
    rules: DataFrame,
    suspect_words: Sequence[str],
) -> DataFrame:
    """Derive the seed hosts for trust propagation.

    A host is distrusted if it has a suspect name or all its pages are blocked. Otherwise, it is trusted if it has
    allowed pages and no blocked ones. An uncrawled host has no pages to check, so the rules only count as
    blocking it if they block every possible path.
    """
    blocked, allowed = (
        col("verdict").eqNullSafe(verdict) for verdict in ("block", "allow")
    )
    crawled = url_verdicts.groupBy("host").agg(
        bool_and(blocked).alias("shut"),
        (bool_or(allowed) & ~bool_or(blocked)).alias("vouched"),
    )
    targets = links.select(col("target").alias("host")).distinct()
    uncrawled = materialize(targets.join(crawled, "host", "anti"), "uncrawled")
    fully_blocked = _find_fully_blocked_hosts(uncrawled, rules).withColumn(
        "shut", lit(True)
    )
    hosts = crawled.unionByName(
        uncrawled.join(fully_blocked, "host", "left"), allowMissingColumns=True
    )
    word_pattern = "|".join(map(re.escape, suspect_words))
    suspect = (
        col("host").rlike(rf"(^|[.-])({word_pattern})([.-]|$)")
        if word_pattern
        else lit(False)
    )
    distrusted = col("shut").eqNullSafe(True) | suspect
    return hosts.filter(distrusted | col("vouched")).select(
        "host", (~distrusted).alias("trusted")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust`` per page.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest match applies, and
    ``block`` takes precedence over ``allow`` on ties. If no rule matches, a page is blocked when its host's
    distrust is at least ``min_distrust`` and exceeds its trust; see :func:`propagate_trust`. ``seeds`` defaults
    to the hosts whose rule verdicts all agree, plus those with one of ``suspect_words`` in their name.
    Crawled hosts are classified by their pages, and uncrawled link targets by whether the rules block every path.
    Scores are underestimated by at most ``tolerance * min_distrust``, or ``tolerance`` if ``min_distrust <= 0``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty ``html`` has no
    links, and long ``html`` is not truncated. Every row gets a result, even with a null or duplicate id; links
    are deduplicated. Extra columns and rules without a host or a valid verdict are ignored. Empty input
    produces empty output.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    url_verdicts = materialize(
        lookup(urls, match_rules(urls, rules), ["host", "path"]), "ruled"
    )
    links = materialize(extract_host_links(pages), "links")
    seeds = (
        _seeds_from_rules(url_verdicts, links, rules, suspect_words)
        if seeds is None
        else seeds
    )
    max_error = tolerance * min_distrust if min_distrust > 0 else tolerance
    scored = lookup(
        url_verdicts, propagate_trust(links, seeds, damping, max_error), "host"
    ).fillna(0.0, ["trust", "distrust"])
    distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(distrusted, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )

"""Propagate trust and distrust scores over the host link graph, using only DataFrame functions.

Trust (TrustRank) is personalised PageRank from trusted seeds: good hosts link to good hosts (Gyongyi et al. 2004).
Distrust (Anti-TrustRank) is the same from blocked seeds over reversed links: a host that links to a bad host
is penalised, but a bad host can't penalise another by linking to it (Krishnan and Raj 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from seqrec.functions.columns import struct_of
from seqrec.llm.corpus import lookup, lower_ascii, get_num_partitions, get_num_tasks
from seqrec.runtime import HEAVY_KEY_ROWS, materialize, materialize_measured

_URL = r"://([^/?#]*)([^?#]*)"
# Possessive quantifiers keep matching linear on long runs of whitespace.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=[\s"']*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_NODE = ["trusted", "host"]
_PARTS_PER_TASK = 4


def url_host(url_col: str) -> Column:
    """Extract the host: after the first ``://``, up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if missing."""
    return lower_ascii(coalesce(regexp_extract(url_col, _URL, 1), lit("")))


def url_path(url_col: str) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``. Empty if there is no host."""
    return coalesce(regexp_extract(url_col, _URL, 2), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host pairs from the pages' links, excluding self-links."""
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    edges = pages.select(
        url_host("url").alias("source"), explode(linked_hosts).alias("target")
    )
    edges = edges.withColumn("target", lower_ascii("target"))
    return edges.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def _build_transitions(links: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Build the transition table, where ``share`` is the fraction of a ``host``'s score sent to ``next``.

    Edges follow the links if ``trusted`` and are reversed otherwise. Hub transitions are salted with ``part`` to
    reduce skew. Also returns the hubs, each with its number of ``parts``, and the number of transitions.
    """
    forward = struct_of(trusted=lit(True), host="source", next="target")
    backward = struct_of(trusted=lit(False), host="target", next="source")
    edges = links.select(inline(array(forward, backward)))
    num_salts = ceil(F.count("*") / HEAVY_KEY_ROWS.of(links.sparkSession)).alias(
        "parts"
    )
    hosts = materialize(
        edges.groupBy(*_NODE).agg((1 / F.count("*")).alias("share"), num_salts),
        "degrees",
    )
    salted = lookup(edges, hosts, _NODE, "inner").withColumn(
        "part", pmod(xxhash64("next"), "parts")
    )
    transitions, [count] = materialize_measured(
        salted.drop("parts"), "transitions", F.count("*")
    )
    return transitions, hosts.filter(col("parts") > 1).drop("share"), count


@contextmanager
def _cache_transitions(transitions: DataFrame, count: int) -> Iterator[DataFrame]:
    """Partition, sort and cache the transitions once, so that each iteration shuffles only the scores.

    Partitions lost with an executor are recomputed from the materialized table.
    """
    spark = transitions.sparkSession
    num_tasks = get_num_tasks(
        spark, get_num_partitions(count, HEAVY_KEY_ROWS.of(spark) * _PARTS_PER_TASK)
    )
    cached = (
        transitions.repartition(num_tasks, *_NODE, "part")
        .sortWithinPartitions(*_NODE, "part")
        .persist()
    )
    try:
        # The planner only uses a cached table's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _propagate_step(
    scores: DataFrame, transitions: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Propagate ``scores`` by one hop and return the damped score that each host receives."""
    salt = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
    contributions = transitions.join(
        scores.join(hubs, _NODE, "left").withColumn("part", salt), [*_NODE, "part"]
    )
    score = F.sum(damping * col("score") * col("share"))
    return contributions.groupBy("trusted", col("next").alias("host")).agg(
        score.alias("score")
    )


def _compute_step_scores(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> list[DataFrame]:
    """Return the materialized score increments of each iteration, starting with the seed scores."""
    seed_scores = seeds.select(*_NODE).dropna().distinct().withColumn("score", lit(1.0))
    scores, [residual] = materialize_measured(seed_scores, "wave", F.count("*"))
    step_scores = [scores]
    if not residual or links.isEmpty():
        return step_scores
    transitions, hubs, count = _build_transitions(links)
    hubs = materialize(hubs, "hubs")
    with _cache_transitions(transitions, count) as cached:
        # Each step retains at most ``damping`` of the previous total, so this geometric series bounds the error.
        while residual * damping / (1 - damping) > tolerance:
            scores, [total] = materialize_measured(
                _propagate_step(scores, cached, hubs, damping), "wave", F.sum("score")
            )
            step_scores, residual = [*step_scores, scores], total or 0
    return step_scores


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from a seed, including the seeds.

    ``links`` holds distinct (``source``, ``target``) host pairs. ``seeds`` has ``host`` and ``trusted``, which is
    false for a blocked seed. Each seed starts with a score of 1, and each iteration splits ``damping`` times a
    host's incoming score evenly among its neighbours. The result is unnormalized personalised PageRank, so scores
    don't shrink as the graph grows. Iteration stops once the total error is at most ``tolerance``, regardless of
    the number of seeds. Null seeds are dropped, and seeds are deduplicated. The links are partitioned once, with
    hub links salted across tasks.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    trusted = col("trusted")
    return (
        reduce(
            DataFrame.unionByName,
            _compute_step_scores(links, seeds, damping, tolerance),
        )
        .groupBy("host")
        .agg(
            F.sum(when(trusted, col("score")).otherwise(0.0)).alias("trust"),
            F.sum(when(trusted, 0.0).otherwise(col("score"))).alias("distrust"),
        )
    )

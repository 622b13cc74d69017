"""Tests for URL filtering and trust propagation. All hosts, pages and rules are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from seqrec.llm import link_graph, queries, queries_sql
from seqrec.llm.link_graph import extract_host_links, propagate_trust
from seqrec.llm.url_filter import RULE_SCHEMA, filter_urls
from seqrec.runtime import create_local_df, materialize_measured
from tests.comparison import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import collect_multiset, run_corpus_sql, documents

PAGE_SCHEMA = "page_id bigint, url string, html string"
SEED_SCHEMA = "host string, trusted boolean"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(either_spark):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://b.example.net?x=/", "b.example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "http://example.com/de/a://b\nc",
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        ("ftp://É.org:21/fr/", "É.org:21", "/fr/", None, "allow"),
        (
            "://" + "a." * 5000 + "org/fr/",
            "a." * 5000 + "org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://both.test/x", "both.test", "/x", "both.test", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 40,
    ]
    edge_case_rules = [
        ("allow", "both.test", None),
        ("block", "BOTH.test", ""),
        (None, "internet", "/"),
        ("block", None, ""),
    ]
    rules_df = create_local_df(
        either_spark,
        [*queries.URL_RULES, *queries.URL_RULES, *edge_case_rules],
        RULE_SCHEMA,
    )
    result_df = filter_urls(
        documents(either_spark, [(None, url, None) for url, *_ in cases], PAGE_SCHEMA),
        rules_df,
    )
    assert collect_multiset(result_df, "host", "path", "rule", "verdict") == Counter(
        case[1:] for case in cases
    )


def test_only_links_to_other_hosts_are_edges(spark):
    html = (
        "<p>text</p>" * 50_000
        + "<a href="
        + " " * 300_000
        + """<A class=x HREF='HTTP://B.test/a'><a href=//c.test><a href="/local"><a href="https://a.test/self">"""
        + """<a data-href="http://d.test"><link href="http://e.test">"""
        + """<a href="mailto:x@f.test"><a href="http://b.test?q">"""
    )
    pages = [
        (1, "http://a.test/", html),
        (1, "http://a.test/", html),
        (2, None, html),
        (3, "http://g.test", ""),
    ]
    assert collect_sorted_rows(
        extract_host_links(documents(spark, pages, PAGE_SCHEMA))
    ) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_scores_solve_the_pagerank_equations(either_spark):
    rng = random.Random(1)
    num_hosts = 40
    damping = 0.3
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)} | {
        (i, 0) for i in range(1, num_hosts)
    }
    links_df = create_local_df(
        either_spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source string, target string",
    )
    seeds_df = create_local_df(
        either_spark,
        [("1", True), ("1", True), ("2", True), ("0", False), (None, True)],
        SEED_SCHEMA,
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(
            links_df, seeds_df, damping, tolerance=1e-3
        ).collect()
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T,
            np.isin(range(num_hosts), seed_ids),
        )
        assert (
            np.abs(
                [scores[i][column] if i in scores else 0 for i in range(num_hosts)]
                - expected
            ).sum()
            < 1e-3
        )


def test_propagation_step_does_not_shuffle_links(large_spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df, *args):
        plans.append(get_physical_plan(df))
        return materialize_measured(df, *args)

    monkeypatch.setattr(link_graph, "materialize_measured", record_plan_and_materialize)
    links_df = create_local_df(
        large_spark,
        [("hub", str(i)) for i in range(400)],
        "source string, target string",
    )
    scores_df = propagate_trust(
        links_df,
        create_local_df(large_spark, [("hub", True)], SEED_SCHEMA),
        damping=0.5,
    )
    assert collect_multiset(scores_df, "trust") == {(1.0,): 1, (0.5 / 400,): 400}
    plan_above_scan, scan_node, _ = plans[-1].partition("InMemoryTableScan")
    assert scan_node and "Exchange" not in plan_above_scan.rpartition("Join")[2]


def test_distrust_blocks_linking_hosts_unless_offset_by_trust(spark):
    pages = [
        (1, "http://best-casino.test/", make_html_links("victim.test")),
        (2, "http://victim.test/", ""),
        (3, "http://farm.test/", make_html_links("best-casino.test")),
        (4, "http://feeder.test/", make_html_links("farm.test")),
        (5, "http://library.org/fr/", make_html_links("news.test")),
        (6, "http://news.test/", make_html_links("best-casino.test")),
        (7, "http://roads.test/", make_html_links("uncrawled.test")),
        (8, "http://casino.org/fr/", ""),
    ]
    result_df = filter_urls(
        documents(spark, pages, PAGE_SCHEMA),
        create_local_df(spark, queries.URL_RULES, RULE_SCHEMA),
    )
    assert collect_sorted_rows(result_df.filter("verdict = 'block'"), "page_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_linked_hosts_blocked_by_rules_seed_distrust(either_spark):
    crawled_urls = [
        "http://bad.net/",
        "http://example.com/de/",
        "http://a.example.com/de/",
        "http://a.example.com/en/",
    ]
    blocked_hosts = [
        "bad.net",
        "example.com",
        "uncrawled.net",
        "a.banned.test",
        "overruled.example.net",
    ]
    allowed_hosts = [
        "a.example.com",
        "uncrawled.example.com",
        "uncrawled.example.net",
        "uncrawled.test",
    ]
    pages = [(None, url, "") for url in crawled_urls]
    pages += [
        (i, f"http://farm{i}.test/", make_html_links(host))
        for i, host in enumerate(blocked_hosts + allowed_hosts)
    ]
    rules = [
        *queries.URL_RULES,
        ("block", "Banned.test", None),
        ("block", "overruled.example.net", "/"),
    ]
    result_df = filter_urls(
        documents(either_spark, pages, PAGE_SCHEMA),
        create_local_df(either_spark, rules, RULE_SCHEMA),
    )
    expected = [("block", 0.85)] * len(blocked_hosts) + [("allow", 0.0)] * len(
        allowed_hosts
    )
    actual = collect_multiset(
        result_df.dropna(subset="page_id"), "page_id", "verdict", "distrust"
    )
    assert actual == Counter((i, *outcome) for i, outcome in enumerate(expected))


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    chain = [
        (1, "http://a.com/", make_html_links("b.com")),
        (2, "http://b.com/", make_html_links("casino.com")),
    ]
    unrelated_pages = [
        (None, url, "")
        for i in range(1000)
        for url in (f"http://h{i}.net/", f"http://h{i}.org/fr/")
    ]
    rules_df = create_local_df(spark, queries.URL_RULES, RULE_SCHEMA)
    for pages in (chain, chain + unrelated_pages):
        result_rows = (
            filter_urls(documents(spark, pages, PAGE_SCHEMA), rules_df)
            .dropna(subset="page_id")
            .collect()
        )
        assert {row.host: (row.verdict, row.distrust) for row in result_rows} == {
            "a.com": ("block", pytest.approx(0.85**2)),
            "b.com": ("block", pytest.approx(0.85)),
        }


def test_cyclic_graph_converges_within_tolerance(spark):
    damping, tolerance = 0.7, 0.2
    links_df = create_local_df(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    scores = propagate_trust(
        links_df,
        create_local_df(spark, [("a", False)], SEED_SCHEMA),
        damping,
        tolerance,
    ).collect()
    assert sum(row.distrust for row in scores) == pytest.approx(
        1 / (1 - damping), abs=tolerance
    )


def test_handles_empty_pages_and_rules(spark):
    assert (
        filter_urls(
            documents(spark, [], PAGE_SCHEMA), create_local_df(spark, [], RULE_SCHEMA)
        ).count()
        == 0
    )


def test_query_rule_selection_matches_sql(spark, medium_dir):
    result_df = queries.url_filter(spark, medium_dir)
    expected = run_corpus_sql(queries_sql.LONGEST_URL_RULES, medium_dir)
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)
    assert set(collect_multiset(result_df.dropna(), "rule", "verdict")) == {
        (host + path, v) for v, host, path in queries.URL_RULES
    }

"""Tests for URL rule matching and block propagation to aliases. All sites are fictional."""

import random
import time

import pyarrow.parquet as pq
import pytest

from studyloom.llm.queries import URL_RULES, url_verdicts
from studyloom.llm.url_filter import filter_urls, build_rule_table
from tests.llm.corpora import (
    connected_component_labels,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def canonical(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def refresh(target):
    return f'<META http-equiv="Refresh" content="0; URL={target}">'


@pytest.mark.usefixtures("tight_limits")
def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "1" * 200_000
    expected = {
        "https://A.Example.ORG/es/1?x=/y#z": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/de/x": ("É.com", "/de/x", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://tie.net/a": ("tie.net", "/a", "tie.net/", "allow"),
        "http://example.org"
        + long_path: ("example.org", long_path, "example.org/en/1", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    pages_df = table(
        spark, [*rows, rows[0], (None, "http://x.com/de/", "")], PAGES_SCHEMA
    )
    rules_df = build_rule_table(
        spark, [*URL_RULES * 2, ("block", "tie.net/"), ("allow", "tie.net/")]
    )
    rules_df = rules_df.union(
        spark.createDataFrame(
            [(None, "x.com", "/"), ("block", None, None)], rules_df.schema
        )
    )
    result = sorted(filter_urls(with_conflicting_columns(pages_df), rules_df).collect())
    assert [tuple(row[1:5]) for row in result] == list(expected.values())


def test_blocks_propagate_to_aliases_but_stop_at_explicit_allow(spark):
    blocked = {
        "http://bad.test/a/x": "",
        "http://copy.test/1": canonical("HTTPS://bad.test/a/x?utm_source=feed#top"),
        "http://copy.test/deep/er/2": refresh("../.././1"),
        "http://copy.test/3?id=4&amp": canonical("/deep/er/2"),
        "http://other.test/5": canonical("//copy.test/1"),
        "https://www.copy.test/1/": "",
        "http://loop.test/a": refresh("b"),
        "http://loop.test/b": refresh("a") + canonical("http://bad.test/a/x"),
        "http://hop.test/0": None,
        "http://bad.test/lure": refresh("http://good.test/home"),
    }
    allowed = {
        "http://good.test/home": "",
        "http://good.test/copy": canonical("http://bad.test/a/x"),
        "http://friend.test/home": canonical("http://good.test/home"),
        "http://copy.test/3?id=5": "",
        "http://quote.test/": f"<!-- {canonical('http://bad.test/a/x')} -->",
        "http://link.test/": '<a href="http://bad.test/a/x">a link is no alias</a>',
    }
    redirects = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(12)]
    redirects += [
        ("http://hop.test/12", "http://bad.test/gone"),
        (None, "/1"),
        ("http://x.test/", None),
    ]
    pages_df = table(
        spark,
        [(n, *page) for n, page in enumerate((blocked | allowed).items())],
        PAGES_SCHEMA,
    )
    rules_df = build_rule_table(
        spark, [("block", "bad.test/"), ("allow", "good.test/")]
    )
    result = sorted(
        filter_urls(
            pages_df, rules_df, table(spark, redirects, "url string, location string")
        ).collect()
    )
    assert [row.verdict for row in result] == ["block"] * len(blocked) + [
        "allow"
    ] * len(allowed)
    assert [
        (row.rule, row.blocked_alias) for row in (result[0], result[2], result[8])
    ] == [
        ("bad.test/", None),
        (None, "bad.test/a/x"),
        (None, "bad.test/gone"),
    ]


def test_block_propagation_matches_union_find_on_cycles_star_and_chain(spark):
    rng, nodes = random.Random(3), range(600)
    sites = [
        *rng.choices(["bad", "good", "plain"], [1, 1, 10], k=400),
        *["plain"] * 200,
    ]
    sites[0], sites[400], sites[550] = "plain", "bad", "good"
    urls = [f"http://{site}.test/{n}" for n, site in enumerate(sites)]
    edges = [(n, rng.randrange(60, 400)) for n in range(60, 400) if rng.random() < 0.6]
    edges += [(n, 0) for n in range(1, 60)] + [(n, n + 1) for n in range(400, 599)]
    html = {src: rng.choice([canonical, refresh])(urls[dst]) for src, dst in edges[::2]}
    redirects = [
        (urls[src], urls[dst])
        for src, dst in edges[1::2] + [edge[::-1] for edge in edges[::7]]
    ]
    propagating_edges = (
        edge for edge in edges if "good" not in {sites[n] for n in edge}
    )
    components = connected_component_labels(nodes, propagating_edges)

    def get_expected_verdict(node):
        blocked_urls = [
            urls[n][7:]
            for n in nodes
            if components[n] == components[node] and sites[n] == "bad"
        ]
        alias = min(blocked_urls, default=None) if sites[node] == "plain" else None
        return node, "block" if blocked_urls else "allow", alias

    result_df = filter_urls(
        table(spark, [(n, urls[n], html.get(n)) for n in nodes], PAGES_SCHEMA),
        build_rule_table(spark, [("block", "bad.test/"), ("allow", "good.test/")]),
        table(spark, redirects, "url string, location string"),
    )
    expected = list(map(get_expected_verdict, nodes))
    assert (
        sorted(result_df.select("page_id", "verdict", "blocked_alias").collect())
        == expected
    )
    assert (expected[549][1], expected[551][1]) == ("block", "allow")


def test_large_adversarial_pages_are_filtered_within_time_limit(spark):
    size = 1 << 20
    adversarial_html = [
        "<link rel=canonical href=" + " " * size + ">",
        "<meta http-equiv=refresh url=" + " " * size + ">",
        "<link rel" + " " * size + ">",
        "<link" + " href rel = " * (size // 12) + ">",
        "<link rel=canonical" * (size // 19),
        "<!--<script" * (size // 11),
        canonical("a/" * (size // 4) + "../" * (size // 4) + "7"),
    ]
    pages = [
        (n, f"http://site.test/{n}", html) for n, html in enumerate(adversarial_html)
    ]
    rules_df = build_rule_table(spark, [("block", "site.test/7")])
    start_time = time.monotonic()
    result = sorted(filter_urls(table(spark, pages, PAGES_SCHEMA), rules_df).collect())
    assert [row.verdict for row in result] == ["allow"] * 6 + ["block"]
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/b", "")]])
def test_empty_pages_or_rules_block_nothing(spark, rows):
    result = filter_urls(
        table(spark, rows, PAGES_SCHEMA), build_rule_table(spark, [])
    ).collect()
    assert [row.verdict for row in result] == ["allow"] * len(rows)


def test_sample_page_verdicts_match_brute_force_rule_search(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        host, slash, path = (
            page["url"].split("://")[1].split("#")[0].split("?")[0].partition("/")
        )
        matching_rules = [
            (len(rule), rule, action)
            for action, rule in URL_RULES
            if f".{rule}" in f".{host}/{path}"
        ]
        expected[page["page_id"]] = (
            host,
            slash + path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
        )
    assert {
        row.page_id: tuple(row[1:5])
        for row in url_verdicts(spark, sample_dir).collect()
    } == expected

"""Tests for URL rules, link extraction, and trust and distrust propagation. All hosts are fictional."""

import random

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.url_filters import (
    apply_rules,
    filter_urls,
    extract_host_links,
    propagate_trust,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, fetch_rows, make_df, collect_rows


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "http://a.org?to=http://b.com/de/": ("a.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "a.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(pages(spark, enumerate(cases)), queries.URL_RULES)
    assert_rows(
        result_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """
        <a href="http://B.test/x">1</a> <A class=c HREF='https://b.test'>2</A> <a href=//c.test/>3</a>
        <a href="/local">4</a> <a href="http://a.test/self">5</a> <a rel="nofollow" href="http://d.test">6</a>
        <!-- <a href="http://e.test"> --> <script>x = '<a href="http://f.test">'</script> <abbr href="//g.test">
    """
    long_html = "<p>filler</p>" * 100_000 + '<a href="http://b.test">'
    rows = [
        (1, "http://a.test/", html),
        (2, "http://a.test/2", long_html),
        (3, None, html),
        (4, "http://h.test", None),
    ]
    assert_rows(
        extract_host_links(pages(spark, rows)),
        [("a.test", "b.test", 2), ("a.test", "c.test", 1)],
    )


def test_trust_propagation_matches_matrix_solution_with_shuffle_joins(
    spark, as_if_huge
):
    rng = random.Random(2)
    weights = np.zeros((30, 30))
    for _ in range(60):
        weights[tuple(rng.sample(range(30), 2))] += 1
    links = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]

    def solve_page_rank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        teleport = np.isin(np.arange(30), seeds) / len(seeds)
        out_weights = matrix.sum(axis=1, keepdims=True)
        transitions = np.where(
            out_weights > 0, matrix / np.maximum(out_weights, 1), teleport
        )
        return np.linalg.solve(np.eye(30) - 0.3 * transitions.T, 0.7 * teleport)

    seeds_df = make_df(
        spark,
        "host string, verdict string",
        zip("0123", ["allow", "allow", "block", "block"]),
    )
    scores_df = propagate_trust(
        make_df(spark, "host string, target string, weight bigint", links),
        seeds_df,
        0.3,
        iterations=8,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in collect_rows(scores_df):
        actual[int(host)] = host_scores
    assert actual == pytest.approx(
        np.array(
            [solve_page_rank(weights, [0, 1]), solve_page_rank(weights.T, [2, 3])]
        ).T,
        abs=1e-4,
    )


def test_blocks_hosts_leading_to_blocked_seeds_unless_trust_outweighs_distrust(spark):
    cases = {
        "http://library.org/": (["news.test"], "allow"),
        "http://news.test/": (["library.org", "casino.test"], "allow"),
        "http://casino.test/": (["victim.test"], "block"),
        "http://victim.test/": ([], "allow"),
        "http://farm.com/a": (["casino.test"], "block"),
        "http://farm.com/fr/a": (["casino.test"], "allow"),
        "http://feeder.test/": (["farm.com"], "block"),
        None: (["casino.test"], "allow"),
    }
    rows = [
        (None, url, "".join(f'<a href="//{host}">' for host in hosts))
        for url, (hosts, _) in cases.items()
    ] * 2
    verdicts_df = filter_urls(pages(spark, rows), queries.URL_RULES).selectExpr(
        "concat(host, path) AS url", "verdict"
    )
    assert_rows(
        verdicts_df,
        [((url or "").removeprefix("http://"), cases[url][1]) for _, url, _ in rows],
    )


def get_blocked_linking_hosts(spark, links: list[tuple]) -> set[str]:
    """Return the linking hosts that are blocked when ``seed.test`` is the only seed."""
    urls = sorted({f"http://{host}/" for host, _, _ in links})
    edges_df = make_df(spark, "host string, target string, weight bigint", links)
    seeds_df = make_df(spark, "host string, verdict string", [("seed.test", "block")])
    verdicts_df = filter_urls(pages(spark, enumerate(urls)), [], edges_df, seeds_df)
    return {
        host
        for (host,) in collect_rows(
            verdicts_df.filter("verdict = 'block'").select("host")
        )
    }


@pytest.mark.parametrize("size", [10, 100, 10_000])
def test_blocks_link_farm_and_upstream_hosts_regardless_of_size(spark, size):
    links = [(f"farm{i}.test", "seed.test", 1) for i in range(size)]
    links += [(f"feeder{i}.test", f"farm{i}.test", 1) for i in range(size)]
    assert len(get_blocked_linking_hosts(spark, links)) == 2 * size


def test_verdict_depends_on_own_links_despite_skewed_link_weights(spark):
    links = [("busy.test", "seed.test", 1_000_000), ("small.test", "seed.test", 1)]
    links += [("stray.test", "seed.test", 1), ("stray.test", "elsewhere.test", 999)]
    assert get_blocked_linking_hosts(spark, links) == {"busy.test", "small.test"}


def test_empty_input_returns_no_verdicts(spark):
    assert_rows(filter_urls(pages(spark, []), []), [])


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert_rows(
        verdicts_df.select("page_id"),
        fetch_rows(sample_dir, "SELECT page_id FROM pages"),
    )

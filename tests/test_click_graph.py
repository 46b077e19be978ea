import random
from collections import defaultdict
from itertools import combinations

import pytest

from clickwake.operators import related
from clickwake.operators.click_graph import expand_keyword, find_query_components
from clickwake.plans.click_graph import click_graph_components
from tests.duck import assert_same_rows, fetch
from tests.samples import click_log, rows_of, table


def make_click_log_from_edges(spark, edges):
    return click_log(spark, [{"query_word": query, "url": url} for query, url in edges])


def find_reference_components(edges):
    neighbours = defaultdict(set)
    for query, url in edges:
        if query and url:
            neighbours["query", query].add(("url", url))
            neighbours["url", url].add(("query", query))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        queries = [name for node_type, name in component if node_type == "query"]
        summary = (min(queries), len(queries), len(component) - len(queries))
        rows += [(query, *summary) for query in queries]
    return sorted(rows)


def test_components_match_reference_for_chain_hub_and_corner_cases(spark, tiny_pieces):
    chain = [
        (f"q{step}", f"u{step + offset}") for step in range(150) for offset in (0, 1)
    ]
    hub = [(f"h{i}", "portal") for i in range(150)]
    corner_cases = [
        ("same", "x"),
        ("y", "same"),
        ("alone", "own"),
        ("alone", "own"),
        ("", "own"),
        (None, "x"),
        ("y", ""),
    ]
    edges = chain + hub + corner_cases
    assert rows_of(
        find_query_components(make_click_log_from_edges(spark, edges))
    ) == find_reference_components(edges)


def test_components_match_reference_for_sample_data(spark, data_dirs):
    edges = fetch(data_dirs["sf0.01"], "SELECT query_word, url FROM click_log")
    assert rows_of(
        click_graph_components(spark, data_dirs["sf0.01"])
    ) == find_reference_components(edges)


@pytest.mark.parametrize("min_similarity, min_shared", [(0.25, 2), (0.1, 1), (0.6, 3)])
def test_related_queries_match_brute_force_jaccard(
    spark, tiny_pieces, monkeypatch, min_similarity, min_shared
):
    monkeypatch.setattr(related, "SHORT_QUERY", 5)
    rng = random.Random(5)
    urls = {
        f"q{i:02d}": {
            f"u{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 14))
        }
        for i in range(80)
    }
    overlaps = [
        (a, b, len(urls[a] & urls[b]), len(urls[a] | urls[b]))
        for a, b in combinations(urls, 2)
    ]
    expected = [
        (a, b, shared_count, shared_count / union_count)
        for a, b, shared_count, union_count in overlaps
        if shared_count >= min_shared and shared_count / union_count >= min_similarity
    ]
    log = make_click_log_from_edges(
        spark, [(query, url) for query in urls for url in urls[query]] * 2
    )
    assert expected
    assert_same_rows(
        related.find_related_queries(log, min_similarity, min_shared).collect(),
        expected,
    )


def test_url_shared_by_all_queries_adds_no_candidate_pairs(spark):
    edges = [(f"q{i}", url) for i in range(400) for url in ("portal", f"page{i // 2}")]
    ordered_edges = related.build_ordered_links(
        table(spark, "query_word string, url string", edges)
    )
    assert related.generate_candidate_pairs(ordered_edges, 0.25, 2).count() == 200


def test_two_popular_urls_per_query_yield_no_false_positive_candidates(spark):
    rng = random.Random(1)
    popular_urls = {f"q{i}": frozenset(rng.sample(range(20), 2)) for i in range(1000)}
    edges = [
        (query, str(url))
        for query, urls in popular_urls.items()
        for url in (*urls, query)
    ]
    ordered_edges = related.build_ordered_links(
        table(spark, "query_word string, url string", edges)
    )
    expected_count = sum(a == b for a, b in combinations(popular_urls.values(), 2))
    assert (
        related.generate_candidate_pairs(ordered_edges, 0.25, 2).count()
        == expected_count
    )


def test_expand_keyword_scores_after_one_iteration(spark):
    log = make_click_log_from_edges(
        spark, [("rain", "u"), ("wet", "u"), ("wet", "u"), ("wet", "u"), ("dry", "v")]
    )
    assert_same_rows(
        expand_keyword(log, "rain", iterations=1).collect(),
        [("rain", 0.85 * 0.25 + 0.15, True), ("wet", 0.85 * 0.75, False)],
    )
    assert rows_of(expand_keyword(log, "snow", iterations=1)) == []

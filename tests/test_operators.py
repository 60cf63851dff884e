"""Test the skew-safe operators against brute-force reference implementations."""

import random
import statistics
from itertools import combinations

import pytest

from lakeprep.operators import similar_sets
from lakeprep.operators.chains import resolve_chain_ends
from lakeprep.operators.components import connected_components
from lakeprep.operators.joins import join_skewed, join_salted, count_by_key
from lakeprep.operators.ordering import exact_median, with_previous_row
from lakeprep.operators.picks import max_by_key
from lakeprep.operators.similar_sets import cluster_by_jaccard
from lakeprep.session import scoped_settings
from lakeprep.sources.literals import create_local_df
from tests.support import assert_same_rows

SETS_SCHEMA = "scope string, set_id string, members array<string>, weight long"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(150)]
    star = [(500, n) for n in range(501, 650)]
    random_edges = [rng.sample(range(1000, 1200), 2) for _ in range(120)]
    edges = [(f"é{a}", f"é{b}") for a, b in chain + star + random_edges + chain[:5]]
    result_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    assert_same_rows(
        result_df,
        brute_force_components({node for edge in edges for node in edge}, edges),
    )


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        create_local_df(spark, [(1, 1)], "a long, b long")
    ).isEmpty()


def test_resolve_chain_ends_handles_terminal_nodes_and_cycles(spark):
    rng = random.Random(2)
    successor = {n: n + 1 for n in range(70)}
    successor |= {n: 3 for n in range(100, 200)}
    successor |= {n: n + 1 for n in range(300, 500)} | {500: 497}
    successor |= {n: rng.randrange(600, 720) for n in range(600, 700)}

    def follow_chain(node):
        for hops in range(len(successor) + 1):
            if node not in successor:
                return node, hops
            node = successor[node]
        return None, None

    result_df = resolve_chain_ends(
        create_local_df(spark, successor.items(), "node long, successor long")
    )
    assert_same_rows(result_df, [(node, *follow_chain(node)) for node in successor])


def test_previous_row_is_found_across_partitions(spark):
    rows = [
        (key, n, None if n % 7 == 0 else n * n)
        for key, size in (("hot", 90), ("one", 1), (None, 9))
        for n in range(size)
    ]
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        result_df = with_previous_row(
            create_local_df(spark, rows, "k string, n int, v int"), ["k"], ["n"], ["v"]
        )
    value_lookup = {(key, n): v for key, n, v in rows}
    expected = [
        (key, n, n - 1 if n else None, value_lookup.get((key, n - 1)))
        for key, n, _ in rows
    ]
    assert_same_rows(result_df.select("k", "n", "previous.*"), expected)


def test_median_is_exact_across_partitions(spark):
    rng = random.Random(3)
    values = {
        "even": [rng.random() for _ in range(200)],
        "odd": [rng.random() for _ in range(51)],
        "ties": [float(rng.randrange(3)) for _ in range(40)],
        "halves": [1.0] * 5 + [4.0] * 5,
        None: [-2.0],
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        result_df = exact_median(
            create_local_df(spark, rows, "k string, v double"), ["k"], "v", "median"
        )
    assert_same_rows(
        result_df, [(key, statistics.median(group)) for key, group in values.items()]
    )


def test_max_by_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 1, 2),
        ("a", 0, 5),
        (None, None, None),
    ]
    result_df = max_by_key(
        create_local_df(spark, rows, "k string, x int, y int"),
        ["k"],
        ["x", "y"],
        n="count(*)",
    )
    assert_same_rows(result_df, [("a", 1, 2, 4), (None, None, None, 1)])


@pytest.mark.parametrize(("vocabulary", "percent"), [(14, 70), (22, 50)])
def test_jaccard_clusters_match_all_pairs_comparison(spark, vocabulary, percent):
    rng = random.Random(vocabulary)
    sets = {
        f"s{n:03}": (
            rng.choice("xy"),
            {f"m{m}" for m in rng.sample(range(vocabulary), rng.randint(1, 9))},
        )
        for n in range(200)
    }
    edges = [
        (a, b)
        for (a, (scope_a, set_a)), (b, (scope_b, set_b)) in combinations(
            sets.items(), 2
        )
        if scope_a == scope_b
        and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    rows = [
        (scope, set_id, sorted(members), rng.randrange(5))
        for set_id, (scope, members) in sets.items()
    ]
    df = create_local_df(spark, rows, SETS_SCHEMA)
    assert_same_rows(
        cluster_by_jaccard(df, percent).select("set_id", "family"),
        brute_force_components(sets, edges),
    )


def test_sets_differing_by_one_rare_member_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_links = similar_sets._links

    def links_spy(pairs, percent):
        pair_counts.append(pairs.count())
        return original_links(pairs, percent)

    monkeypatch.setattr(similar_sets, "_links", links_spy)
    common = {"apart": "abc", "linked": "abcdef"}
    rows = [
        (scope, f"{scope}{n}", [*members, str(n)], 1)
        for scope, members in common.items()
        for n in range(1000)
    ]
    rows.append(("linked", "typical but unlike the rest", ["a", "b"], 99))
    clusters_df = cluster_by_jaccard(create_local_df(spark, rows, SETS_SCHEMA), 70)
    assert clusters_df.select("family").distinct().count() == 1000 + 1 + 1
    assert sum(pair_counts) < 10 * len(rows)


@pytest.fixture
def uneven(spark):
    """Return skewed data (a third of rows share one key), a lookup missing some keys, and the expected inner join."""
    rows = [(None, -1), *((0 if n % 3 == 0 else n % 50, n) for n in range(300))]
    names = {key: f"name {key}" for key in (None, *range(0, 80, 2))}
    expected = [(key, n, names[key]) for key, n in rows[1:] if key in names]
    return (
        create_local_df(spark, rows, "key int, n int"),
        create_local_df(spark, names.items(), "key int, name string"),
        expected,
    )


@pytest.mark.parametrize("min_share", [1e-5, 0.1, 1.0])
def test_skewed_join_matches_inner_join_at_any_hot_key_threshold(uneven, min_share):
    skewed_df, lookup_df, expected = uneven
    assert_same_rows(
        join_skewed(
            skewed_df, lookup_df, "key", count_by_key(skewed_df, "key"), min_share
        ),
        expected,
    )


def test_salted_join_matches_inner_join(uneven):
    skewed_df, lookup_df, expected = uneven
    assert_same_rows(join_salted(skewed_df, lookup_df, ["key"], ["n"]), expected)

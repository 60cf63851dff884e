"""Test SimHash fingerprints and near-duplicate groups against brute-force Python references."""

import random
from itertools import combinations

import numpy as np
import xxhash

from lakeprep.llm.pivots import iter_close_pairs, find_hamming_edges
from lakeprep.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from lakeprep.session import scoped_settings
from lakeprep.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)
from tests.support import assert_same_rows
from tests.test_operators import brute_force_components


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_groups(fingerprints):
    """Map each ID to the minimum ID in its connected component."""
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return dict(brute_force_components(fingerprints, pairs))


def generate_clustered_fingerprints(rng):
    """Generate random fingerprints, each with a neighbour near the Hamming threshold, plus one dense cluster."""

    def flip_bits(value, distance):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centers = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = (flip_bits(centers[0], rng.randrange(6)) for _ in range(500))
    return sorted(
        {
            *centers,
            *(flip_bits(value, rng.choice([3, 4])) for value in centers),
            *dense_cluster,
        }
    )


def test_pivot_filtering_finds_all_close_pairs():
    values = generate_clustered_fingerprints(random.Random(1))
    pivots = np.random.default_rng(1).integers(0, 1 << 64, 32, np.uint64)
    batches = iter_close_pairs(
        np.array(values, np.uint64), np.arange(len(values)) % 2, pivots, 3
    )
    actual = sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )
    pairs = combinations(range(len(values)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if a % 2 == b % 2 and (values[a] ^ values[b]).bit_count() <= 3
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = {
        to_signed_int64(value): value
        for value in generate_clustered_fingerprints(random.Random(2))
    }
    edges = find_hamming_edges(
        create_local_df(spark, zip(values), "fingerprint bigint"), 3, bucket_size=60
    ).collect()
    assert dict(brute_force_components(values, edges)) == brute_force_groups(values)


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    base = generate_text("base", 150).split()
    near_duplicates = [
        " ".join(base[:n] + [f"edit{n}"] + base[n + 1 :]) for n in range(60)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        None,
        "X",
        "a b",
        "A\n\tB ",
        "É",
        "é",
        generate_text("long", 20_000),
        *["same"] * 40,
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    groups = brute_force_groups(fingerprints)
    assert 1 < len({groups[n] for n in range(60)}) < 50
    expected = [
        (n, to_signed_int64(value), groups[n]) for n, value in fingerprints.items()
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_numbered_corpus(spark, texts)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a"),
        (2, "A"),
        (3, "a"),
        (4, "b"),
        (4, "b"),
        (4, "c"),
        (5, None),
        (6, ""),
        (None, "d"),
    ]
    deduplicated = collect_sorted(drop_near_duplicates(make_corpus(spark, rows)))
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(2, "A"), (4, "b"), (4, "c"), (5, None), (None, "d")],
    )


def test_duplicates_are_dropped_before_single_text_shuffle(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            make_corpus(spark, [(1, "a"), *[(None, "hot")] * 50])
        )
        plan_lines = (
            deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
    partial_limit_index = next(
        n
        for n, line in enumerate(plan_lines)
        if "WindowGroupLimit" in line and "Partial" in line
    )
    assert sum("Exchange" in line for line in plan_lines[:partial_limit_index]) == 1
    assert sum("Exchange" in line for line in plan_lines) == 2

"""Test the sliding-window SimHash search against a brute-force reference. All benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lakeprep.llm.decontamination import (
    SearchConfig,
    flag_contaminated,
    choose_window_sizes,
)
from lakeprep.llm.sliding_simhash import (
    MAX_WINDOW_SIZES,
    MAX_WINDOW_WORDS,
    explode_window_blocks,
)
from lakeprep.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
WIDE_BATCHED_SEARCH = SearchConfig(
    min_similarity=0.4, radius=9, min_window_share=1, broadcast_rows=2000
)


def compute_fingerprints(hashes, size):
    bits = np.unpackbits(
        np.array(hashes, np.uint64).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    return np.packbits(np.array(majority_bits, bool), bitorder="little").view(np.uint64)


def brute_force_matches(texts, items, config):
    def hash_words(text):
        return [
            xxhash.xxh64_intdigest(word.encode(), seed=42)
            for word in re.findall(r"\w+", text.upper())
        ]

    def get_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    items = list(map(hash_words, items))
    sizes = choose_window_sizes(map(len, items), config.min_window_share)
    shingle_counts = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    get_idf = {
        shingle: math.log1p(len(items) / count)
        for shingle, count in shingle_counts.items()
    }.get
    for doc_id, words in enumerate(map(hash_words, texts)):
        for item_id, item in enumerate(items):
            size, item_shingles, candidates = (
                max(size for size in sizes if size <= len(item)),
                get_shingles(item),
                [(0, 0)],
            )
            distances = np.bitwise_count(
                compute_fingerprints(words, size)[:, None]
                ^ compute_fingerprints(item, size)
            )
            for start, offset in np.argwhere(distances <= config.radius).tolist():
                match_start = max(start - offset, 0)
                shared_shingles = item_shingles & get_shingles(
                    words[match_start : start - offset + len(item)]
                )
                candidates.append(
                    (
                        round(
                            sum(map(get_idf, shared_shingles))
                            / sum(map(get_idf, item_shingles)),
                            9,
                        ),
                        -match_start,
                    )
                )
            if max(candidates)[0] >= config.min_similarity:
                yield doc_id, item_id, max(candidates)[0], -max(candidates)[1]


def test_packed_counters_match_reference_simhash_for_every_window(spark):
    hashes = [
        *[(1 << 64) - 1] * 70,
        *np.random.default_rng(1).integers(0, 1 << 64, 80, np.uint64).tolist(),
        *[0] * 61,
    ]
    sizes = [1, 2, 15, 16, 33, 59, MAX_WINDOW_WORDS]
    assert len(sizes) == MAX_WINDOW_SIZES
    hashes_df = create_local_df(
        spark,
        [(np.array(hashes, np.uint64).view(np.int64).tolist(),)],
        "words array<bigint>",
    )
    actual_df = (
        explode_window_blocks(hashes_df, sizes)
        .filter("start + size <= size(words)")
        .select("size", "start", "fingerprint")
    )
    fingerprints_by_size = {
        size: compute_fingerprints(hashes, size).view(np.int64).tolist()
        for size in sizes
    }
    expected = [
        (size, *window)
        for size in sizes
        for window in enumerate(fingerprints_by_size[size])
    ]
    assert_same_rows(actual_df, expected * 4)


@pytest.mark.parametrize("search", [SearchConfig(), WIDE_BATCHED_SEARCH])
def test_search_matches_brute_force_within_hamming_radius(spark, search):
    rng = random.Random(1)
    items = [
        f"which of the following is {generate_text(n, n)}"
        for n in (9, 11, 25, 25, 30, 44)
    ]

    def perturb(item):
        words = item.split()[rng.choice([0, 0, 2]) :]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "other"
        return " ".join(words)

    texts = [
        f"{generate_text(-n, n % 7)} {perturb(rng.choice(items))} {generate_text(n + 99, n % 3)}"
        for n in range(80)
    ]
    actual = collect_sorted(
        flag_contaminated(
            make_numbered_corpus(spark, texts),
            create_local_df(spark, enumerate(items), ITEMS_SCHEMA),
            search,
        )
    )
    expected = list(brute_force_matches(texts, items, search))
    assert 20 < len(expected) < 80 and any(
        similarity < 1 for _, _, similarity, _ in expected
    )
    assert_same_rows(
        [(row.doc_id, *match) for row in actual for match in row.matches], expected
    )


def test_matches_items_of_any_length_case_insensitively_across_tiles(spark):
    item = f"Straße {generate_text('item', 19)}"
    long_item = generate_text("long item", 300)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, "Who, me?"),
        (3, None),
        (4, "?!"),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        None,
        " ".join(reversed(item.split())),
        " ".join(item.split()[:12]),
    ]
    contaminated_cases = [
        (
            20,
            f"{generate_text(1, 4090)} {item.upper().replace(' ', '!!\n')} {generate_text(2, 9000)}",
            [(1, 1.0, 4090)],
        ),
        (
            21,
            f"{generate_text(3, 4000)} {long_item} {item}",
            [(1, 1.0, 4300), (2, 1.0, 4000)],
        ),
        (22, item, [(1, 1.0, 0)]),
        (22, item, [(1, 1.0, 0)]),
        (None, "so who me", [(None, 1.0, 1)]),
    ]
    documents_df = make_corpus(
        spark, [*enumerate(clean_texts), *(case[:2] for case in contaminated_cases)]
    )
    actual = collect_sorted(
        flag_contaminated(documents_df, create_local_df(spark, items, ITEMS_SCHEMA))
    )
    expected = [(False, 0.0, [])] * len(clean_texts) + [
        (True, 1.0, matches) for _, _, matches in contaminated_cases
    ]
    assert [
        (row.contaminated, row.similarity, list(map(tuple, row.matches)))
        for row in actual
    ] == expected


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = collect_sorted(
        flag_contaminated(
            make_numbered_corpus(spark, ["text"]),
            create_local_df(spark, [], ITEMS_SCHEMA),
        )
    )
    assert (row.contaminated, row.similarity, row.matches) == (False, 0.0, [])

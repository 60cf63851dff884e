"""Exact Hamming distance search over 64-bit fingerprints using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance. Pairs whose pivot distances differ by more than the threshold can
therefore be pruned without a direct comparison (Micó, Oncina and Vidal, 1994).

A single table for the whole corpus would still produce a quadratic number of pairs, so fingerprints
are bucketed by their masked bits, with one table per bucket. The masks guarantee that near-duplicates
share a bucket (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, lit

from lakeprep.llm.batches import splitmix64, lengths_to_offsets, segment_ids, parts
from lakeprep.sources.literals import create_local_df
from lakeprep.workspace import stage

_TABLE_ROWS = 1 << 16
_BUCKET_KEYS = ["mask", "masked"]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = 32,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must contain distinct ``fingerprint`` values. Each task emits a spanning forest
    of its verified pairs, so the edge count for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError("max_distance must be between 0 and 10")
    pivots = splitmix64(np.arange(1, n_pivots + 1, dtype=np.uint64))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths()
            for chunk in parts(sizes, _TABLE_ROWS, _TABLE_ROWS):
                members = batch["members"][chunk].flatten().to_numpy()
                bucket_ids = segment_ids(lengths_to_offsets(sizes[chunk].to_numpy()))
                yield _build_spanning_forest(
                    members,
                    iter_close_pairs(
                        members.view(np.uint64), bucket_ids, pivots, max_distance
                    ),
                )

    buckets = _build_buckets(
        fingerprints, max_distance, max(bucket_size, 1 << max_distance)
    )
    return buckets.mapInArrow(build_edges, "a bigint, b bigint")


def iter_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same bucket and within ``max_distance``.

    Each bucket is sorted by distance to the first pivot, and only rows close in that distance are compared.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_key = bucket_ids * 128 + pivot_distances[:, 0]
    order = np.argsort(sort_key)
    sort_key = np.append(sort_key[order], np.iinfo(np.int64).max)
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[sort_key[rows + offset] - sort_key[rows] <= max_distance]
        if not len(rows):
            return
        left, right = order[rows], order[rows + offset]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _expand_mask(mask: int, max_distance: int, agreeing: int) -> list[int]:
    """Return wider masks such that near-duplicates matching on ``mask`` also match on at least one of them.

    The unmasked bits are split into ``max_distance + agreeing`` blocks, so up to ``max_distance``
    differing bits leave at least ``agreeing`` blocks identical.
    """
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    unmasked_bits = [value for value in bit_values if not mask & value]
    n_blocks = max_distance + agreeing
    blocks = [sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]
    return [
        mask + sum(selected_blocks)
        for selected_blocks in combinations(blocks, agreeing)
    ]


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_size`` ``members`` such that every near-duplicate pair shares a bucket.

    Oversized buckets are repeatedly split with wider masks until they fit. This terminates because
    eventually too few bits are unmasked to distinguish more than ``bucket_size`` fingerprints. Masks
    depend only on the parameters, which bounds the number collected to the driver.
    """
    bucketed = fingerprints.withColumn(
        "mask", explode(lit(_expand_mask(0, max_distance, agreeing=3)))
    )
    result_dfs = []
    while True:
        bucketed = bucketed.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS masked"
        )
        sizes = stage(bucketed.groupBy(*_BUCKET_KEYS).count().filter("count > 1"))
        oversized = sizes.filter(col("count") > bucket_size)
        result_dfs.append(
            bucketed.join(
                sizes.filter(col("count") <= bucket_size), _BUCKET_KEYS, "left_semi"
            )
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        mask_pairs = [
            (mask, child)
            for mask in masks
            for child in _expand_mask(mask, max_distance, agreeing=1)
        ]
        result_dfs.append(stage(result_dfs.pop()))
        bucketed = stage(
            bucketed.join(oversized, _BUCKET_KEYS, "left_semi")
            .join(
                broadcast(
                    create_local_df(
                        bucketed.sparkSession, mask_pairs, "mask bigint, wider bigint"
                    )
                ),
                "mask",
            )
            .selectExpr("fingerprint", "wider AS mask")
            .distinct()
        )
    bucket_dfs = (
        df.groupBy(*_BUCKET_KEYS).agg(collect_list("fingerprint").alias("members"))
        for df in result_dfs
    )
    return reduce(DataFrame.union, bucket_dfs).select("members")


def _build_spanning_forest(
    members: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Run union-find on ``pairs`` and return edges linking each component's smallest fingerprint to its other members."""
    values, node_ids = np.unique(members, return_inverse=True)
    root = np.arange(len(values))
    for left, right in pairs:
        a, b = node_ids[left], node_ids[right]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(values)))
    return pa.record_batch([values[root[non_roots]], values[non_roots]], ["a", "b"])

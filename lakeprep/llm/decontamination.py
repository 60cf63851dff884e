"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Fingerprints are split into four blocks. Two fingerprints within a Hamming radius differ by at most a
quarter of it in some block, so a lookup per block finds every such pair (Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    transform,
    upper,
    xxhash64,
)

from lakeprep.llm.columns import (
    with_struct_fields,
    join_document_results,
    document_key,
    elements,
    index_range,
    let,
    make_struct,
    total,
    split_words,
)
from lakeprep.llm.sliding_simhash import (
    BLOCK_BITS,
    N_BLOCKS,
    MAX_WINDOW_SIZES,
    MAX_WINDOW_WORDS,
    explode_window_blocks,
)
from lakeprep.operators.joins import join_summary
from lakeprep.workspace import stage, stage_with_count

# Runs of letters and digits. Kana and Han are written without spaces, so each character counts as a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
# Long texts are searched in overlapping chunks of this many words to bound the row size.
_CHUNK_WORDS = 4096
_MATCH_FIELDS = "similarity: double, first_word: int"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching benchmark items against documents.

    Items of similar length share a window size: a window covers at least ``min_window_share``
    of an item's words, and all such windows of the item are indexed. At 1, every length gets its
    own window size, and every seven sizes cost one pass over the documents. Window size is capped
    at 60 words, so longer items are searched by all their 60-word windows.

    A document window within Hamming distance ``radius`` of an indexed window yields a candidate
    passage as long as the item. The passage matches if it contains at least ``min_similarity``, by
    weight, of the item's distinct shingles of ``shingle_words`` words. A shingle found in ``n`` of
    ``N`` items has the IDF weight ``ln(1 + N / n)``, which down-weights templates shared by many
    items. An item shorter than ``shingle_words`` is a single shingle.

    About ``broadcast_rows`` index entries or words are broadcast at once. A larger benchmark is
    searched in several passes over the documents and verified with a shuffle join, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    min_window_share: float = 0.8
    broadcast_rows: int = 2_000_000


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add ``contaminated``, the maximum ``similarity`` (0 if nothing matches) and ``matches`` to each document.

    ``benchmark_df`` has ``item_id`` and ``text``. Each match holds the ``item_id``, ``similarity`` and
    zero-based ``first_word`` of an item's best passage, with ties going to the earliest. Case, punctuation
    and whitespace are ignored. Texts and items that are null or have no words never match, and
    items are deduplicated.
    """
    items_df, length_counts = _build_weighted_items(benchmark_df, config.shingle_words)
    match_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, {_MATCH_FIELDS}>>"
    if not length_counts:
        return with_struct_fields(
            documents_df, _summarize_matches(array().cast(match_type))
        )
    chunks_df = _chunk_documents(documents_df, overlap=max(length_counts))
    n_words = sum(length * n_items for length, n_items in length_counts.items())
    lookup_df = broadcast(items_df) if n_words <= config.broadcast_rows else items_df
    match_dfs = [
        stage(
            _verify_candidates(
                _find_candidates(chunks_df, index_df, window_sizes, config.radius),
                lookup_df,
                config,
            )
        )
        for index_df, window_sizes in _iter_index_batches(
            items_df,
            choose_window_sizes(length_counts, config.min_window_share),
            config,
        )
    ]
    results_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("document", "item_id")
        .agg(expr("max(struct(similarity, -first_word AS earliness)) AS best"))
        .groupBy("document")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, best.similarity, -best.earliness))) AS matches"
            )
        )
    )
    return join_document_results(
        documents_df,
        stage(results_df.withColumn("matches", col("matches").cast(match_type))),
        lambda result: _summarize_matches(coalesce(result["matches"], array())),
    )


def choose_window_sizes(lengths: Iterable[int], min_share: float) -> list[int]:
    """Pick the fewest window sizes from ``lengths`` that ``min_share`` allows. Each item uses the largest that fits."""
    sizes = {0}
    for length in sorted(lengths):
        if max(sizes) < min_share * length:
            sizes.add(min(length, MAX_WINDOW_WORDS))
    return sorted(sizes - {0})


def _summarize_matches(matches: Column) -> Column:
    similarity = coalesce(array_max(matches["similarity"]), lit(0.0))
    return make_struct(
        contaminated=F.size(matches) > 0, similarity=similarity, matches=matches
    )


def _hash_words(text: Column) -> Column:
    """Hash each word case-insensitively. Unlike lowercasing, uppercasing makes "ß" and "SS" equal."""
    return transform(
        split_words(upper(text), _WORD_PATTERN), lambda word: xxhash64(word)
    )


def _hash_shingles(words: Column, shingle_words: int) -> Column:
    starts = index_range(greatest(F.size(words) - (shingle_words - 1), lit(1)))
    return array_distinct(
        transform(
            starts, lambda start: xxhash64(*elements(words, start, shingle_words))
        )
    )


def _build_weighted_items(
    benchmark_df: DataFrame, shingle_words: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the benchmark items with IDF-weighted shingles, and the item count for each length."""
    items_df = stage(
        benchmark_df.select("item_id", _hash_words(col("text")).alias("words"))
        .distinct()
        .selectExpr(
            "xxhash64(item_id, words) AS item",
            "item_id",
            "words",
            "size(words) AS length",
        )
    ).filter("length > 0")
    length_counts = dict(items_df.groupBy("length").count().collect())
    shingles_df = items_df.select(
        "item", explode(_hash_shingles(col("words"), shingle_words)).alias("shingle")
    )
    idf_df = shingles_df.groupBy("shingle").agg(
        log1p(sum(length_counts.values()) / count("*")).alias("weight")
    )
    weighted_shingles_df = (
        join_summary(shingles_df, idf_df, ["shingle"])
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(shingle, weight))) AS shingles"))
    )
    return stage(items_df.join(weighted_shingles_df, "item")), length_counts


def _iter_index_batches(
    items_df: DataFrame, window_sizes: list[int], config: SearchConfig
) -> Iterator[tuple[DataFrame, Sequence[int]]]:
    """Yield the item window index in batches with few enough rows to broadcast, each with its window sizes.

    Each block is indexed under every value within the per-block radius, so a document needs one lookup per block.
    """
    flip_masks = [
        mask
        for mask in range(1 << BLOCK_BITS)
        if mask.bit_count() <= config.radius // N_BLOCKS
    ]
    window_size = array_max(
        F.filter(lit(window_sizes), lambda size: size <= col("length"))
    )
    sized_items_df = stage(
        items_df.select("item", "words", "length", window_size.alias("window_size"))
    )
    for batch_window_sizes in batched(window_sizes, MAX_WINDOW_SIZES):
        blocks_df, n_blocks = stage_with_count(
            explode_window_blocks(sized_items_df, batch_window_sizes)
            .filter("size = window_size AND start + window_size <= length")
            .selectExpr(
                "block",
                "fingerprint AS wanted",
                "item",
                "length",
                "window_size",
                "start AS offset",
            )
        )
        index_df = blocks_df.withColumn("flips", explode(lit(flip_masks))).withColumn(
            "block", expr("block ^ flips")
        )
        n_buckets = math.ceil(n_blocks * len(flip_masks) / config.broadcast_rows)
        for bucket in range(n_buckets):
            yield index_df.filter(
                f"pmod(xxhash64(item, offset), {n_buckets}) = {bucket}"
            ), batch_window_sizes


def _chunk_documents(documents_df: DataFrame, overlap: int) -> DataFrame:
    """Split documents into overlapping chunks of hashed words.

    A chunk covers the windows that start in the ``_CHUNK_WORDS`` words after its ``lead`` words of overlap.
    """

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            left_overlap = least(start, lit(overlap))
            chunk_words = F.slice(
                words, start - left_overlap + 1, left_overlap + _CHUNK_WORDS + overlap
            )
            return make_struct(
                tile_start=start - left_overlap, lead=left_overlap, words=chunk_words
            )

        return transform(index_range(F.size(words), _CHUNK_WORDS), build_chunk)

    keyed_df = documents_df.select(document_key().alias("document"), "text")
    return keyed_df.select(
        "document", inline(let(_hash_words(col("text")), split_into_chunks))
    )


def _find_candidates(
    chunks_df: DataFrame, index_df: DataFrame, window_sizes: Sequence[int], radius: int
) -> DataFrame:
    """Return passages with a window within ``radius`` bits of an item window. Only these candidates are shuffled."""
    return (
        explode_window_blocks(chunks_df, window_sizes)
        .filter(f"start >= lead AND start < lead + {_CHUNK_WORDS}")
        .join(broadcast(index_df), "block")
        .filter(
            f"bit_count(fingerprint ^ wanted) <= {radius} AND start + window_size <= size(words)"
        )
        .selectExpr(
            "document",
            "item",
            "tile_start + greatest(start - offset, 0) AS first_word",
            "slice(words, greatest(start - offset, 0) + 1, length + least(start - offset, 0)) AS passage",
        )
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, items_df: DataFrame, config: SearchConfig
) -> DataFrame:
    def sum_weights(hashes: Column) -> Column:
        return total(
            F.filter(
                "shingles", lambda entry: array_contains(hashes, entry["shingle"])
            )["weight"],
            "double",
        )

    shared_shingles = array_intersect(
        col("shingles.shingle"), _hash_shingles(col("passage"), config.shingle_words)
    )
    similarity = let(shared_shingles, sum_weights) / total(
        col("shingles.weight"), "double"
    )
    return (
        candidates_df.join(items_df.select("item", "item_id", "shingles"), "item")
        .select(
            "document",
            "item_id",
            "first_word",
            F.round(similarity, 9).alias("similarity"),
        )
        .filter(col("similarity") >= config.min_similarity)
    )

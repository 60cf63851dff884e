"""Near-duplicate document detection with SimHash (Charikar, "Similarity estimation techniques", 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from lakeprep.llm.batches import (
    MAX_CHUNK_BYTES,
    count_set_bits,
    lengths_to_offsets,
    segment_ids,
    parts,
)
from lakeprep.llm.columns import (
    document_key,
    elements,
    index_range,
    let,
    temp_column_name,
    split_words,
)
from lakeprep.llm.pivots import find_hamming_edges
from lakeprep.operators.components import connected_components
from lakeprep.operators.joins import join_salted
from lakeprep.workspace import stage


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, the strict bitwise majority of its shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, including duplicates. A text shorter
    than ``shingle_words`` forms one shingle. Null texts and texts without words have fingerprint zero.
    """

    def hash_shingles(words: Column) -> Column:
        starts = index_range(
            greatest(size(words) - (shingle_words - 1), least(size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", *elements(words, start, shingle_words))
            ),
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["document"]).append_column(
                "fingerprint", _majority_bits(batch["hashes"])
            )

    words = split_words(translate("text", ascii_uppercase, ascii_lowercase))
    hashed = documents.select(
        document_key().alias("document"), let(words, hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(
        fingerprint_batches, f"document {hashed.dtypes[0][1]}, fingerprint bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and the
    groups are the connected components. All texts without words are linked. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _with_group_representative(
        stage(compute_fingerprints(documents, shingle_words)), max_distance
    )
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Ties are broken by text hash, then arbitrarily. Rows with the same id and hash are deduplicated
    within each task before the texts are shuffled, so that they cannot cause skew.
    """
    grouped = _with_group_representative(
        stage(compute_fingerprints(documents, shingle_words)), max_distance
    )
    key_col = temp_column_name(documents)
    # Match the exact type of the staged keys, so the join needs no cast and therefore no extra shuffle.
    keyed = documents.withColumn(
        key_col, document_key().cast(grouped.schema["document"].dataType)
    )
    marker_col = temp_column_name(keyed)
    duplicate_keys = stage(
        grouped.filter("document != leader")
        .select("document", lit(True))
        .distinct()
        .toDF(key_col, marker_col)
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(lit(0)))
    deduplicated = (
        keyed.withColumn(marker_col, row_number)
        .filter(col(marker_col) == 1)
        .drop(marker_col)
    )
    # Avoid an anti join: Spark would push it below the window and shuffle all the duplicate rows.
    return (
        deduplicated.join(duplicate_keys, key_col, "left")
        .filter(col(marker_col).isNull())
        .drop(key_col, marker_col)
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    lengths = hash_lists.value_lengths()
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for chunk in parts(lengths, MAX_CHUNK_BYTES // 8):
        n_hashes = lengths[chunk].to_numpy()
        hash_bytes = (
            hash_lists[chunk].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        bit_counts = count_set_bits(
            hash_bytes, segment_ids(lengths_to_offsets(n_hashes)), len(n_hashes)
        )
        fingerprints[chunk] = np.packbits(
            2 * bit_counts > n_hashes[:, None], bitorder="little"
        ).view(np.int64)
    return pa.array(fingerprints)


def _with_group_representative(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum document key in each row's group. Only distinct fingerprints are searched."""
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    matched_fingerprints = stage(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("size > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = matched_fingerprints.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    lookup = join_salted(
        matched_fingerprints, representatives, ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    joined = join_salted(fingerprints, lookup, ["fingerprint"], ["document"], "left")
    return joined.withColumn("leader", coalesce("leader", "document"))

"""Pack token ids into training sequences using best-fit decreasing bin packing.

Only documents longer than the sequence length are split, and very little padding is needed (Ding et
al., "Fewer truncations improve language modeling", 2024).
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from lakeprep.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    chunk_text_batches,
    sanitize_utf8,
)
from lakeprep.llm.vocabulary import build_bpe_encoder, end_of_text_id, read_vocabulary
from lakeprep.sinks.tables import read_table
from lakeprep.sinks.writers import save_files
from lakeprep.sources.files import Folder
from lakeprep.sources.paths import qualify_path
from lakeprep.workspace import stage, stage_with_count

PACKED_SCHEMA = (
    "shard bigint, sequence_no int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, dtype string"
)
_SEGMENT_SCHEMA = (
    "doc_id bigint, copy_no bigint, doc_offset bigint, length bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    rank_path: str | None = None,
    sequence_length: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents into one row per training sequence, with every token appearing exactly once.

    Each text is encoded with the byte-level BPE ranks at ``rank_path``, terminated with an EOS token
    (the first unused id), and split into segments of at most ``sequence_length`` tokens. Segments are
    hash-partitioned into shards of about ``shard_bytes`` of text, which prevents skew from long or
    duplicated documents and makes shard recomputation deterministic.

    ``input_ids`` (padded with EOS) and ``position_ids`` (reset to 0 for each segment, padded with 0)
    each hold ``sequence_length`` values of the NumPy type ``dtype``. Segment ``i`` spans
    ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and starts at token ``doc_offsets[i]`` of ``doc_ids[i]``.

    Null texts are dropped, empty texts produce only EOS, and null ids are preserved. Duplicate rows
    are packed once per occurrence and distributed across shards. Equal-length segments are packed
    in id order. Other columns are ignored, and empty input returns no rows. Runs of more than
    16,384 characters without a space are encoded in chunks, which still decode to the original text.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    rank_file = read_vocabulary(rank_path, "byte_bpe_50k.tiktoken")
    eos_id = end_of_text_id(rank_file)
    dtype = np.dtype("<u2" if max(eos_id, sequence_length - 1) < 1 << 16 else "<u4")
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = build_bpe_encoder(broadcast_ranks.value)
        for chunk in chunk_text_batches(batches):
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids.astype(dtype), offsets[1:], eos_id)
            yield _split_into_segments(
                chunk.drop_columns("text"),
                ids_with_eos,
                np.diff(offsets) + 1,
                sequence_length,
            )

    def pack_sequences(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, sequence_length, eos_id, dtype)

    texts = documents.filter("text IS NOT NULL").select(
        col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_shards = lit(math.ceil(text_bytes / shard_bytes))
    return (
        _number_duplicate_ids(texts)
        .select("doc_id", "copy_no", sanitize_utf8())
        .mapInArrow(tokenize_and_split, _SEGMENT_SCHEMA)
        .withColumn(
            "shard", pmod(xxhash64("doc_id", "copy_no", "doc_offset", "ids"), n_shards)
        )
        .drop("copy_no")
        .groupBy("shard")
        .applyInArrow(pack_sequences, PACKED_SCHEMA)
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet table at ``path`` and return that table."""
    spark = sequences.sparkSession
    save_files(
        sequences,
        qualify_path(spark, path),
        "parquet",
        "errorifexists",
        {"compression": "zstd"},
    )
    return read_table(spark, path, sequences.schema)


def export_matrices(sequences: DataFrame, path: str) -> int:
    """Write each shard as NumPy files for a data loader, and return the number of shards.

    ``<shard>.npy`` is the token id matrix and can be memory-mapped. ``<shard>.npz`` contains the
    ``position_ids`` matrix and the concatenated ``cu_seqlens``, indexed by ``cu_seqlens_offsets``.
    Each file is written atomically, and task retries write the same arrays.
    """
    folder = Folder(qualify_path(sequences.sparkSession, path))

    def export_shard(shard: pa.Table) -> pa.Table:
        batch = shard.sort_by("sequence_no").combine_chunks().to_batches()[0]
        ids, positions = (
            flatten_to_bytes(batch[name])[0]
            .view(batch["dtype"][0].as_py())
            .reshape(len(batch), -1)
            for name in ("input_ids", "position_ids")
        )
        cu_seqlens = batch["cu_seqlens"]
        npy_buffer = io.BytesIO()
        npz_buffer = io.BytesIO()
        np.save(npy_buffer, ids)
        np.savez_compressed(
            npz_buffer,
            position_ids=positions,
            cu_seqlens=cu_seqlens.flatten(),
            cu_seqlens_offsets=cu_seqlens.offsets,
        )
        name = f"{batch['shard'][0].as_py():08d}"
        folder.write(f"{name}.npy", [npy_buffer.getvalue()])
        folder.write(f"{name}.npz", [npz_buffer.getvalue()])
        return shard.select(["shard"])[:1]

    return sequences.groupBy("shard").applyInArrow(export_shard, "shard bigint").count()


class _CapacitySegmentTree:
    """Segment tree that indexes sequences by remaining capacity.

    Each leaf represents one capacity value and each node stores the maximum remaining capacity
    of any sequence in its subtree, so a best-fit lookup takes logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_no: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_no)
        self._refresh(remaining)

    def take_tightest(self, min_capacity: int) -> tuple[int, int] | None:
        if self._most[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < min_capacity)
        remaining = node - self._leaves
        sequence_no = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_no, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the fullest sequence it fits in, and return the sequence indexes."""
    open_sequences = _CapacitySegmentTree(capacity)
    n_sequences = 0
    assignments = []
    for length in lengths:
        sequence_no, remaining = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_no + 1)
        open_sequences.add(sequence_no, remaining - length)
        assignments.append(sequence_no)
    return assignments


def _number_duplicate_ids(texts: DataFrame) -> DataFrame:
    """Add ``copy_no`` to distinguish rows that share a ``doc_id``. It is null for unique ids.

    The values depend on nondeterministic read order, so they are staged to keep them stable.
    """
    id_counts = texts.groupBy(col("doc_id").alias("repeated_id")).count()
    duplicate_ids, n_duplicate_ids = stage_with_count(
        id_counts.filter("count > 1").drop("count")
    )
    unnumbered = texts.withColumn("copy_no", lit(None).cast("bigint"))
    if not n_duplicate_ids:
        return unnumbered
    is_duplicate = expr("doc_id <=> repeated_id")
    duplicates = texts.join(duplicate_ids, is_duplicate, "left_semi").withColumn(
        "copy_no", monotonically_increasing_id()
    )
    return unnumbered.join(duplicate_ids, is_duplicate, "left_anti").union(
        stage(duplicates)
    )


def _split_into_segments(
    doc_keys: pa.RecordBatch,
    ids: np.ndarray,
    n_tokens: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    segment_offsets = lengths_to_offsets(-(-n_tokens // sequence_length))
    doc_index = segment_ids(segment_offsets)
    doc_offset = segment_positions(segment_offsets) * sequence_length
    lengths = np.minimum(n_tokens[doc_index] - doc_offset, sequence_length)
    columns = [
        *doc_keys.take(doc_index).columns,
        doc_offset,
        lengths,
        to_binary_array(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(
        columns, [*doc_keys.column_names, "doc_offset", "length", "ids"]
    )


def _pack_shard(
    shard: pa.Table, sequence_length: int, eos_id: int, dtype: np.dtype
) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    sorted_shard = shard.sort_by([("length", "descending"), *tiebreakers])
    assignments = np.array(
        pack_best_fit(sorted_shard["length"].to_pylist(), sequence_length)
    )
    segments = (
        sorted_shard.take(np.argsort(assignments, kind="stable"))
        .combine_chunks()
        .to_batches()[0]
    )
    segment_offsets = lengths_to_offsets(np.bincount(assignments))
    n_sequences = len(segment_offsets) - 1

    tokens = flatten_to_bytes(segments["ids"])[0].view(dtype)
    token_offsets = lengths_to_offsets(segments["length"].to_numpy())
    ids = np.full((n_sequences, sequence_length), eos_id, dtype)
    positions = np.zeros_like(ids)
    cu_seqlens = []
    for row in range(n_sequences):
        bounds = token_offsets[segment_offsets[row] : segment_offsets[row + 1] + 1]
        local_offsets = bounds - bounds[0]
        ids[row, : local_offsets[-1]] = tokens[bounds[0] : bounds[-1]]
        positions[row, : local_offsets[-1]] = segment_positions(local_offsets)
        cu_seqlens.append(local_offsets.tolist())

    row_offsets = np.arange(n_sequences + 1) * sequence_length
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], n_sequences),
            "sequence_no": np.arange(n_sequences, dtype=np.int32),
            "n_tokens": pa.array(
                [local_offsets[-1] for local_offsets in cu_seqlens], pa.int32()
            ),
            "input_ids": to_binary_array(ids.ravel(), row_offsets),
            "position_ids": to_binary_array(positions.ravel(), row_offsets),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, segments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(
                segment_offsets, segments["doc_offset"]
            ),
            "dtype": pa.repeat(dtype.str, n_sequences),
        }
    )

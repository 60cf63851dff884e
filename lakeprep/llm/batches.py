"""Helpers for processing Arrow batches on executors in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

MAX_CHUNK_BYTES = 2 << 20
MAX_CHUNK_ROWS = 4096

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def parts(
    sizes: pa.Array, max_size: int = MAX_CHUNK_BYTES, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by ``text`` size and row count."""
    for batch in batches:
        for row_slice in parts(pc.binary_length(batch["text"]), max_rows=max_rows):
            yield batch[row_slice]


def sanitize_utf8(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD so that Python can decode the column, and alias it as ``text``."""
    return make_valid_utf8(column).alias("text")


def make_text_udf(
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_rows: int = MAX_CHUNK_ROWS,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over text. Each task calls ``make_processor`` once and applies the result to every chunk.

    Only the text column is sent to Python. The UDF is marked non-deterministic only to stop
    Spark from evaluating it twice when its result is filtered on.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = make_processor()
        for texts in batches:
            for row_slice in parts(pc.binary_length(texts), max_rows=max_rows):
                yield process_chunk(texts[row_slice])

    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda column: text_udf(sanitize_utf8(column))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_set_bits(
    masks: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the set bits in ``masks`` (rows of little-endian bytes) per group and bit position."""
    bin_offsets = group_ids * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_groups * 256).reshape(-1, 256)
        for byte in masks.T
    )
    return np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

"""Read lines from text files consistently, regardless of file size or name.

Spark's readers skip names that start with ``_`` or ``.`` and do not provide line numbers, so tasks
read the listed files directly. Small files share a task, and large files are split by byte range.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lakeprep.functions.sql import literal
from lakeprep.session import get_io_parallelism
from lakeprep.sources.files import Folder

SPLIT_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_BATCH_HEADERS = 256
_QUOTED_TEXT = rb'(?:[^"]++|"")*+'
_COMPLETE_FIELDS = rb'(?:(?:"%s"|[^,"]*+),)*+' % _QUOTED_TEXT
_ENDS_INSIDE_QUOTES = re.compile(rb'%s"%s' % (_COMPLETE_FIELDS, _QUOTED_TEXT))
_CSV_ROW = re.compile(rb'%s(?:"%s"\r?|[^,"]*+)' % (_COMPLETE_FIELDS, _QUOTED_TEXT))


def read_lines(
    root: Folder,
    listing_df: DataFrame,
    numbered: bool = False,
    csv: bool = False,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Read each line of the listed files as ``object_key``, ``line_no`` (if ``numbered``) and ``body``.

    Lines are split on line feeds, and a leading byte order mark is stripped. With ``csv``, quoted
    fields can span multiple lines; CSV files, like compressed files, are not splittable.
    The string ``passthrough_columns`` are copied from the listing to each line to avoid a join.
    """
    split_bytes = SPLIT_BYTES
    file_columns = ["object_key", *passthrough_columns]

    def open_split(split: dict) -> tuple[dict, Iterator[bytes]]:
        lines = _read_lines_in_range(
            root, split["object_key"], split["start"], split["stop"]
        )
        first_line = next(lines, None)
        return split, iter(()) if first_line is None else chain([first_line], lines)

    def count_lines(batches):
        for batch in batches:
            counts = [
                sum(1 for _ in open_split(split)[1]) if split["stop"] else 0
                for split in batch.to_pylist()
            ]
            yield batch.append_column("n_lines", pa.array(counts, pa.int64()))

    def read_splits(batches):
        rows, buffered_bytes = [], 0
        for split, lines in root.overlapped(
            open_split, (split for batch in batches for split in batch.to_pylist())
        ):
            for line_no, line in zip(
                count(split.get("earlier", 0) + 1),
                _iter_csv_rows(lines) if csv else lines,
            ):
                rows.append((split, line_no, line))
                buffered_bytes += len(line) + len(split["object_key"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_line_batch(rows, file_columns)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _build_line_batch(rows, file_columns)

    is_unsplittable = f"{csv} OR object_key RLIKE {literal(root.compressed_names)}"
    n_tasks = get_io_parallelism(listing_df.sparkSession)
    file_schema = ", ".join(f"{name} string" for name in file_columns)
    splits_df = (
        listing_df.selectExpr(
            *file_columns,
            f"IF({is_unsplittable}, 0, greatest(size_bytes - 1, 0)) AS last",
        )
        .selectExpr("*", f"explode(sequence(0L, last, {split_bytes})) AS start")
        .selectExpr(
            *file_columns,
            "start",
            f"IF(start + {split_bytes} <= last, start + {split_bytes}, NULL) AS stop",
        )
        .repartition(n_tasks, "object_key", "start")
    )
    if numbered and not csv:
        # The counting pass skips the last split of each file, so most files are read only once.
        splits_df = (
            splits_df.mapInArrow(
                count_lines, f"{file_schema}, start bigint, stop bigint, n_lines bigint"
            )
            .selectExpr(
                "*",
                "sum(n_lines) OVER (PARTITION BY object_key ORDER BY start) - n_lines AS earlier",
            )
            .repartition(n_tasks, "object_key", "start")
        )
    lines_df = splits_df.mapInArrow(
        read_splits, f"{file_schema}, line_no bigint, body binary"
    )
    return lines_df.selectExpr(
        *file_columns, *["line_no"] * numbered, "CAST(body AS STRING) AS body"
    )


def read_headers(root: Folder, listing_df: DataFrame) -> DataFrame:
    """Read only the first row of each listed CSV file and add it as ``header``, dropping empty files."""

    def read_header(key: str) -> bytes | None:
        return next(_iter_csv_rows(_read_lines_in_range(root, key, 0, None)), None)

    def append_headers(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_HEADERS):
                batch_slice = batch.slice(start, _BATCH_HEADERS)
                headers = root.overlapped(
                    read_header, batch_slice["object_key"].to_pylist()
                )
                yield batch_slice.append_column(
                    "header", pa.array(headers, pa.binary())
                )

    repartitioned_df = listing_df.repartition(
        get_io_parallelism(listing_df.sparkSession), "object_key"
    )
    headers_df = repartitioned_df.mapInArrow(
        append_headers, f"{listing_df.schema.toDDL()}, header binary"
    ).filter("header IS NOT NULL")
    return headers_df.selectExpr(
        *listing_df.columns, "CAST(header AS STRING) AS header"
    )


def _build_line_batch(
    rows: list[tuple[dict, int, bytes]], file_columns: list[str]
) -> pa.RecordBatch:
    file_arrays = {
        name: pa.array([row[0][name] for row in rows], pa.string())
        for name in file_columns
    }
    line_numbers = pa.array([row[1] for row in rows], pa.int64())
    bodies = pa.array([row[2] for row in rows], pa.binary())
    return pa.record_batch(file_arrays | {"line_no": line_numbers, "body": bodies})


def _read_lines_in_range(
    root: Folder, key: str, start: int, stop: int | None
) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range ``[start, stop)``. Read to EOF if ``stop`` is None."""
    position = max(start - 1, 0)
    for line in _normalize_line_endings(root.read_text(key, position)):
        if stop is not None and position >= stop:
            return
        if position >= start and (
            content := line if position else line.removeprefix(codecs.BOM_UTF8)
        ):
            yield content.removesuffix(b"\n")
        position += len(line)


def _normalize_line_endings(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (line + b"\n" for line in lines)
    if remainder:
        yield remainder


def _iter_csv_rows(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Yield CSV rows, joining well-formed multiline records. An unclosed quote affects only its own line."""
    pushback: deque[bytes] = deque()

    def next_line() -> bytes | None:
        return pushback.popleft() if pushback else next(lines, None)

    for line in iter(next_line, None):
        row_lines, tail = [line], line
        while (
            b'"' in tail
            and _ENDS_INSIDE_QUOTES.fullmatch(tail)
            and (continuation := next_line()) is not None
        ):
            row_lines.append(continuation)
            tail = b'"' + continuation
        if len(row_lines) == 1 or _CSV_ROW.fullmatch(tail):
            yield b"\n".join(row_lines)
        else:
            pushback.extendleft(reversed(row_lines[1:]))
            yield line


# Pickle this module by value so that executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

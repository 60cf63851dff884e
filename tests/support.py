"""Helpers for comparing results and building small test inputs."""

from __future__ import annotations

import csv
import io
import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import LINES_SCHEMA, LISTING_SCHEMA, TABLE_SCHEMAS


def create_duckdb_connection(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the snapshot's tables registered as views."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value:.8e}" for value in row if isinstance(value, float)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by rounding error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: Path | str, statement: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query over the same snapshot."""
    expected = create_duckdb_connection(data_dir).sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run ``action`` and return the given Spark metric, such as ``inputRecords``, for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def serialize_line(line: object) -> str:
    """Return strings unchanged and serialize any other value as JSON."""
    return line if isinstance(line, str) else json.dumps(line)


def make_lines_df(spark: SparkSession, files: Mapping[str, Iterable]) -> DataFrame:
    """Build a DataFrame with one row per line of the given files."""
    rows = [
        (key, n, serialize_line(line))
        for key, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows, LINES_SCHEMA)


def write_files(root: Path, files: Mapping[str, Iterable]) -> None:
    """Write each file's lines under ``root``."""
    for key, lines in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            "".join(f"{serialize_line(line)}\n" for line in lines).encode()
        )


def read_file_tree(root: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def set_mtime(path: Path, modified_at: str) -> None:
    """Set a file's modification time from an ISO timestamp, interpreted as UTC."""
    epoch_seconds = datetime.fromisoformat(modified_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def make_listing_df(
    spark: SparkSession, keys: Iterable[str], modified_at: str = "2019-12-10"
) -> DataFrame:
    """Build a listing of 10-byte objects, each with distinct content."""
    return create_local_df(
        spark,
        [(key, datetime.fromisoformat(modified_at), 10, key) for key in keys],
        LISTING_SCHEMA,
    )


def make_manifest(n_pageview_columns: int, n_user_columns: int) -> dict:
    """Build a manifest with the given pageviews and users column counts, which identify its application."""
    column_counts = {"pageviews": n_pageview_columns, "users": n_user_columns}
    return {
        "tables": [
            {"name": name, "columns": [f"c{n}" for n in range(count)]}
            for name, count in column_counts.items()
        ]
    }


def make_profile(
    user_id: str | None, record_keeper: str = "RK01", owner: str = "alder", **fields
) -> dict:
    """Build a profile in the record keeper's delivery format. All people and figures in the tests are synthetic."""
    return {
        "userId": user_id,
        "recordKeeperId": record_keeper,
        "planOwnerId": owner,
        **fields,
    }


def make_delivery_key(
    record_keeper: str = "RK01",
    owner: str = "alder",
    day: str = "20191209",
    filename: str = "users.json",
) -> str:
    """Build the object key for a delivered file."""
    return f"rni/recordkeeperid={record_keeper}/planownerid={owner}/datenum={day}/{filename}"


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a folder with Python's CSV parser, independently of Spark."""
    texts = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]

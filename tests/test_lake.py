"""Tests for data lake maintenance and the movie reports. Records and malformed lines are synthetic."""

import json

from lakeprep.lake import compaction, inventory
from lakeprep.movies import decades
from lakeprep.sinks.quarantine import QUARANTINE_PARTITION, RECORDS_PARTITION
from lakeprep.sources.literals import create_local_df
from tests.support import (
    assert_same_rows,
    read_file_tree,
    make_lines_df,
    make_listing_df,
)


def test_compaction_preserves_all_fields_and_is_idempotent(spark, store, tmp_path):
    records = [{"a": 1, "nested": {"b": [1, "é", None]}}, {"A": "other case"}, {}, {}]
    files = {
        "t/datenum=1/a": records[:2],
        "t/datenum=1/retry/b": [*records[2:], "cut {"],
        "t/date=x/c": ["[]"],
        "t/loose": [{}],
    }
    lake = store("lake", files)
    files_before = read_file_tree(tmp_path / "lake")
    for _ in range(2):
        counts_df = compaction.compact_folder(lake, "t/", str(tmp_path / "table"))
        assert_same_rows(
            counts_df, [("t/datenum=1/", 2, 4, 1, 1), ("t/date=x/", 1, 0, 1, 0)]
        )
    compacted_df = spark.read.parquet(
        str(tmp_path / "table" / RECORDS_PARTITION)
    ).orderBy("source_key", "line_no")
    assert [
        json.loads(text)
        for (text,) in compacted_df.selectExpr("to_json(record)").collect()
    ] == records
    quarantine_df = spark.read.parquet(
        str(tmp_path / "table" / QUARANTINE_PARTITION)
    ).select("source_key", "line_no", "body")
    assert_same_rows(
        quarantine_df, [("t/datenum=1/retry/b", 3, "cut {"), ("t/date=x/c", 1, "[]")]
    )
    assert read_file_tree(tmp_path / "lake") == files_before


def test_recompaction_removes_stale_records_when_all_lines_are_malformed(
    spark, tmp_path
):
    compaction.compact_partitions(
        make_lines_df(spark, {"t/datenum=1/a": [{}] * 3}), str(tmp_path)
    )
    counts_df = compaction.compact_partitions(
        make_lines_df(spark, {"t/datenum=1/a": ["cut {"]}), str(tmp_path)
    )
    assert_same_rows(counts_df, [("t/datenum=1/", 1, 0, 1, 0)])


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    lines_df = make_lines_df(
        spark, {f"t/datenum=1/{n}": [{"n": n}] * 20 for n in range(30)}
    )
    counts = compaction.compact_partitions(
        lines_df, str(tmp_path / "table"), bytes_per_file=500
    ).first()
    assert counts.record_count == 600 and 1 < counts.written_files < counts.source_files


def test_finds_misplaced_files_outside_valid_date_partitions(spark):
    misplaced_files = [
        ("fees/datenum=20190229/a", "fees/", "bad_date"),
        ("fees/datenum=2019-03-01/a", "fees/", "bad_date"),
        ("fees/late/a", "fees/", "no_partition"),
        ("fees/old/a", "fees/old/", "no_partition"),
        ("heap//users/datenum=20190301/a", "heap//users/", "no_application"),
    ]
    unflagged_keys = [
        "fees/datenum=20200229/a",
        "fees/old/date=2019-03-01/a",
        "fees/_MANIFEST",
        "fees/",
        "notes/a",
    ]
    listing_df = make_listing_df(
        spark, [key for key, _, _ in misplaced_files] + unflagged_keys
    )
    assert_same_rows(
        inventory.find_misplaced_files(listing_df).drop("size_bytes"), misplaced_files
    )


def test_write_by_decade_partitions_movies_and_overwrites_output(spark, tmp_path):
    decade_by_year = {
        " 1999 ": 1990,
        "+2001": 2000,
        "-5": -10,
        "1999.0": None,
        "1234567890": None,
        "١٩٩٩": None,
        None: None,
    }
    movies_df = create_local_df(
        spark,
        [(year, year, None) for year in decade_by_year],
        "movie_title string, year string, rating double",
    )
    decades.write_by_decade(
        movies_df.selectExpr("movie_title", "'1850' AS year", "rating"), str(tmp_path)
    )
    assert_same_rows(
        decades.write_by_decade(movies_df, str(tmp_path)).select(
            "movie_title", "decade"
        ),
        decade_by_year.items(),
    )
    assert (tmp_path / "decade=-10").is_dir() and not (
        tmp_path / "decade=1850"
    ).exists()

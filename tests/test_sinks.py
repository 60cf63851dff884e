"""Test that sinks preserve every value and that reruns neither lose nor duplicate rows."""

import pytest
from pyspark.sql.functions import lit, raise_error

from lakeprep.sinks.csv import read_csv, write_csv
from lakeprep.sinks.tables import (
    MicroBatchTable,
    UpsertTable,
    MergeOnReadTable,
    VersionedTable,
    append_missing,
    write_table,
)
from lakeprep.sources.literals import create_local_df
from tests.support import assert_same_rows, read_csv_rows

SCHEMA = "value string, day string"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        "null",
        " a ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#a",
        "é\U0001f600",
    ]
    rows = [
        (text, number)
        for text in texts
        for number in (None, 0.1 + 0.2, float("nan"), float("-inf"))
    ]
    df = create_local_df(spark, rows, "text string, number double")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, [str(tmp_path / "out")], df.schema), rows)
    assert sorted(row["text"] for row in read_csv_rows(tmp_path / "out")) == sorted(
        text or "" for text, _ in rows
    )


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    write_table(
        create_local_df(spark, [("old", "007"), ("old", "008")], SCHEMA),
        str(tmp_path),
        ["day"],
    )
    result_df = write_table(
        create_local_df(spark, [("new", "008")], SCHEMA), str(tmp_path), ["day"]
    )
    assert_same_rows(result_df, [("old", "007"), ("new", "008")])


def test_only_missing_rows_are_appended(spark, tmp_path):
    rows = [("a", "x"), ("b", "x"), ("c", "y")]
    for batch in (rows[:1], rows, rows):
        append_missing(
            create_local_df(spark, batch, SCHEMA),
            str(tmp_path / "t"),
            ["value"],
            lit(True),
            ["day"],
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "t")), rows)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.replace(create_local_df(spark, [("a", "1")], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("day", raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), [("a", "1")])


def test_merge_writes_deltas_and_commits_nothing_on_failure(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, lambda df: df.distinct(), whole_every=3
    )
    rows = [(str(n), "1") for n in range(100)]
    table.replace(create_local_df(spark, rows, SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            table.read().withColumn("day", raise_error("stopped").cast("string"))
        )
    for value in "aabc":
        table.merge(create_local_df(spark, [(value, "2")], SCHEMA))
    assert [
        spark.read.parquet(f"{tmp_path}/merge_no={n}").count() for n in range(5)
    ] == [100, 1, 1, 102, 1]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "merge_no=3",
        "merge_no=4",
    }
    assert_same_rows(table.read(), [*rows, *((value, "2") for value in "abc")])


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    table = MicroBatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id, value in ((0, "a"), (1, "b"), (1, "b")):
        table.write(create_local_df(spark, [(value, "01")], SCHEMA), batch_id, ["day"])
    assert_same_rows(table.read(), [("a", "01"), ("b", "01")])


def test_upsert_table_skips_batches_before_last_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["day"], whole_every=2)
    for batch_id, row in (
        (0, ("z", "1")),
        (1, ("y", "2")),
        (2, ("x", "3")),
        (2, ("x", "3")),
        (3, (None, "2")),
    ):
        table.write(create_local_df(spark, [row], SCHEMA), batch_id)
    assert_same_rows(table.read(), [("z", "1"), (None, "2"), ("x", "3")])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }

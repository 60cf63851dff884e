"""Tests for listing, reading and copying a store's files, and for managing scratch space."""

import gzip
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from lakeprep import workspace
from lakeprep.queries import QUERIES
from lakeprep.session import scoped_settings
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    read_file_tree,
    make_lines_df,
    set_mtime,
    write_files,
)

PLAN_SCHEMA = "source_key string, target_key string"


def test_listing_includes_nested_empty_and_hidden_files(store, tmp_path):
    source = store(
        "s",
        {
            "in/a/b/c/d.json": ["x"],
            "in/_MANIFEST": [],
            "in/é +%.json": ["yz"],
            "out/e": [],
        },
    )
    for path in (tmp_path / "s").rglob("*"):
        set_mtime(path, "2019-12-10T23:30")
    mtime = datetime(2019, 12, 10, 23, 30)
    assert_same_rows(
        source.listing("in/"),
        [
            ("in/a/b/c/d.json", mtime, 2),
            ("in/_MANIFEST", mtime, 0),
            ("in/é +%.json", mtime, 3),
        ],
    )
    assert source.listing("absent/").isEmpty()


def test_large_nested_folder_is_listed_by_multiple_tasks(store, monkeypatch):
    monkeypatch.setattr("lakeprep.sources.listing.SUBFOLDERS_PER_TASK", 5)
    keys = [f"a/b/c/huge/{n}/inner/f" for n in range(80)] + ["a/small/f"]
    listing_df = store("s", dict.fromkeys(keys, [])).listing()
    assert_same_rows(listing_df.select("object_key"), zip(keys))
    counts_per_task = (
        listing_df.selectExpr("input_file_name() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts_per_task) < 40


@pytest.mark.parametrize("split_bytes", [2, 7, 1 << 20])
def test_read_lines_is_independent_of_split_size_and_file_name(
    store, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("lakeprep.sources.lines.SPLIT_BYTES", split_bytes)
    keys = ["t/a.json", "t/_b.json", "_custom/.c.json"]
    source = store("s", dict.fromkeys([*keys, "t/.a.json.crc"], ["x"]))
    for key in keys:
        # Include a byte order mark, CRLF, and an intentionally invalid UTF-8 byte.
        (tmp_path / "s" / key).write_bytes(
            b"\xef\xbb\xbf{}\r\n\n\xff\xc3\xa9\n\xef\xbb\xbfend"
        )
    expected_lines = [b"{}\r", b"", b"\xff\xc3\xa9", b"\xef\xbb\xbfend"]
    assert_same_rows(
        source.read_lines([""], numbered=True).selectExpr(
            "object_key", "line_no", "binary(body)"
        ),
        [(key, *line) for key in keys for line in enumerate(expected_lines, start=1)],
    )


def test_csv_preserves_quoted_newlines_and_limits_unclosed_quote_to_one_line(store):
    rows = [
        'a,"b\n""c""\n",d,"e\nf"',
        'cut,"open',
        'g,"",h',
        'i,"j"',
        'stray"quote',
        '"open at the end',
        "k",
    ]
    source = store("s", {"f.csv": rows})
    assert_same_rows(
        source.lines_of(source.listing(), True, csv=True).drop("object_key"),
        enumerate(rows, start=1),
    )


def test_plain_store_supports_empty_path_segments(spark, store):
    plan = [("a", key) for key in ("x//y", "x/@/y", "x/@@/y@", "x/y")]
    target = store("target")
    target.copy_from(
        store("source", {"a": ["line"]}), create_local_df(spark, plan, PLAN_SCHEMA)
    )
    assert_same_rows(target.read_lines(["x/"]), [(key, "line") for _, key in plan])


@pytest.mark.parametrize("split_bytes", [100, 2000, 1 << 20])
def test_lines_are_numbered_across_splits_and_batches(
    spark, store, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("lakeprep.sources.lines.SPLIT_BYTES", split_bytes)
    files = {
        "d [1]/large +é.json": [f"line {n}" * (n % 5) for n in range(900)],
        "d [1]/small": ["a\r", "", "b"],
    }
    source = store("s", files)
    (tmp_path / "s/d [1]/packed.gz").write_bytes(gzip.compress(b"x\ny\n"))
    (tmp_path / "s/d [1]/unended").write_bytes(b"x\ny")
    expected_df = make_lines_df(
        spark, files | {"d [1]/packed.gz": ["x", "y"], "d [1]/unended": ["x", "y"]}
    )

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_same_rows(
            source.read_lines(["d [1]/", "d [1]/inner/", "absent/"], numbered=True),
            expected_df,
        )
        assert_same_rows(source.read_lines([""]), expected_df.drop("line_no"))


def test_restored_store_supports_arbitrary_object_keys(spark):
    keys = [
        "a",
        "a/b",
        "a//b",
        "a/_MANIFEST",
        "a/.hidden",
        "a/x.gz",
        "a/../c",
        "a/é %20+@:*?.json",
    ]
    lines_df = make_lines_df(spark, {key: [key, "", "last"] for key in keys})
    restored_store = Snapshot(spark, "unused").store("odd", lines=lines_df)
    assert_same_rows(restored_store.read_lines([""], numbered=True), lines_df)
    assert_same_rows(restored_store.listing().select("object_key"), zip(keys))


def test_failed_copy_is_reported_without_aborting_other_copies(spark, store, tmp_path):
    plan = [("a", "x/a"), ("absent", "x/b"), ("a", "../escaped")]
    result_df = store("target").copy_from(
        store("source", {"a": ["é"]}), create_local_df(spark, plan, PLAN_SCHEMA)
    )
    assert_same_rows(result_df.filter("error IS NOT NULL").drop("error"), plan[1:])
    assert read_file_tree(tmp_path) == {
        "source/a": "é\n".encode(),
        "target/x/a": "é\n".encode(),
    }


def test_copy_balances_bytes_across_tasks(spark, store):
    sizes = [1 << 30 if n % 10 == 0 else n for n in range(160)]
    rows = [("a", f"x/{n}", size, n < 80) for n, size in enumerate(sizes)]
    plan_df = create_local_df(
        spark, rows, f"{PLAN_SCHEMA}, size_bytes bigint, wanted boolean"
    ).coalesce(1)
    result_df = store("target").copy_from(
        store("source", {"a": []}), plan_df, when="wanted"
    )
    assert_same_rows(result_df.drop("error"), rows)
    by_task = (
        result_df.filter("wanted")
        .selectExpr("input_file_name() AS task", "size_bytes")
        .groupBy("task")
    )
    assert [total_bytes >> 30 for _, total_bytes in by_task.sum().collect()] == [2] * 4
    assert [n_files for _, n_files in by_task.count().collect()] == [20] * 4


def test_failed_copy_raises_with_stop_on_error(spark, store):
    with pytest.raises(Exception, match="absent"):
        store("target").copy_from(
            store("source"),
            create_local_df(spark, [("absent", "b")], PLAN_SCHEMA),
            stop_on_error=True,
        )


def test_scratch_context_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.own_scratch(spark):
        temp_file = Path(
            workspace.stage(spark.range(2)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_file.exists()
        )
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_trial_run_cleans_up_everything_except_its_result(spark, data_dir):
    def list_artifacts():
        folders = Path(spark.conf.get("spark.checkpoint.dir")).glob("lakeprep/*")
        return {folder.name for folder in folders} | {
            database.name for database in spark.catalog.listDatabases()
        }

    initial_artifacts = list_artifacts()
    assert QUERIES["crawl_raw_zones"](spark, data_dir).collect()
    assert [
        name.partition("-")[0] for name in list_artifacts() - initial_artifacts
    ] == ["crawl_raw_zones"]


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda session: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(spark, "anything")


@pytest.mark.parametrize("budget", [3, 2000])
def test_cleanup_tasks_delete_restored_store_without_following_symlinks(
    spark, tmp_path, monkeypatch, budget
):
    monkeypatch.setattr(workspace, "REMOVALS_PER_FOLDER", budget)
    monkeypatch.setattr(
        workspace, "passing_folder", lambda *args: nullcontext(f"file:{tmp_path}/block")
    )
    write_files(tmp_path / "outside", {"kept": ["x"]})
    with workspace.own_scratch(spark):
        lines_df = make_lines_df(spark, {f"a/{n % 4}/{n}": ["x"] for n in range(20)})
        root = Path(Snapshot(spark, "unused").store("many", lines=lines_df).files.base)
        assert len(read_file_tree(root)) == 20
        (root / "link").symlink_to(tmp_path / "outside")
    assert read_file_tree(root) == {} and not (root / "link").is_symlink()
    assert read_file_tree(tmp_path / "outside") == {"kept": b"x\n"}


def test_interrupted_write_retry_does_not_corrupt_file(store, tmp_path):
    def yield_then_fail():
        yield b"ab"
        raise InterruptedError

    files = store("s").files
    files.fill("new/folder/f", [b"a longer content"])
    inode = (tmp_path / "s/new/folder/f").stat().st_ino
    files.fill("new/folder/f", [b"ab", b"cd"])
    with pytest.raises(InterruptedError):
        files.fill("new/folder/f", yield_then_fail())
    assert read_file_tree(tmp_path / "s") == {"new/folder/f": b"abcd"}
    assert (tmp_path / "s/new/folder/f").stat().st_ino == inode


def test_target_folder_is_created_once_for_multiple_copies(store, tmp_path):
    source = store("source", {"a": ["x"]}).files
    target = store("target").files
    target.filesystem = Mock(wraps=target.filesystem, type_name="local")
    for n in range(5):
        target.copy(source, "a", f"day/{n}")
    assert target.filesystem.create_dir.call_count == 1
    assert read_file_tree(tmp_path / "target") == {f"day/{n}": b"x\n" for n in range(5)}


@pytest.mark.parametrize("split_bytes", [3, 1 << 20])
def test_listing_columns_are_propagated_to_lines(store, monkeypatch, split_bytes):
    monkeypatch.setattr("lakeprep.sources.lines.SPLIT_BYTES", split_bytes)
    source = store("s", {"a": ["one", "two"], "b": ["three"]})
    listing_df = source.listing().selectExpr(
        "*", "IF(object_key = 'a', 'first', NULL) AS label"
    )
    assert_same_rows(
        source.lines_of(listing_df, numbered=True, carried=["label"]),
        [("a", "first", 1, "one"), ("a", "first", 2, "two"), ("b", None, 1, "three")],
    )


def test_folders_with_many_entries_are_listed_by_multiple_tasks(store, monkeypatch):
    monkeypatch.setattr("lakeprep.sources.listing.ENTRIES_PER_TASK", 100)
    keys = [f"a/{day}/{n}" for day in range(80) for n in range(5)]
    listing_df = store("s", dict.fromkeys(keys, [])).listing("a/")
    assert_same_rows(listing_df.select("object_key"), zip(keys))
    counts_per_task = (
        listing_df.selectExpr("input_file_name() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts_per_task) < 200

"""Tests for restoring a store's files from a snapshot on demand."""

from pathlib import Path

import pytest

from lakeprep.queries import QUERIES
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import Snapshot
from tests.support import assert_same_rows, read_file_tree, make_lines_df


def test_files_are_restored_lazily_without_overwriting_copies(spark):
    snapshot = Snapshot(spark, "unused", on_demand=True)
    source = snapshot.store(
        "source", lines=make_lines_df(spark, {"new": ["new"], "idle": ["idle"]})
    )
    saved_files = {
        "a/replaced": ["old"],
        "a//_deep/f": ["one", "two"],
        "ab/f": ["beside"],
        "top": ["top"],
    }
    target = snapshot.store("target", lines=make_lines_df(spark, saved_files))
    target.copy_from(
        source,
        create_local_df(
            spark, [("new", "a/replaced")], "source_key string, target_key string"
        ),
    )
    assert list(read_file_tree(Path(source.files.base)).values()) == [b"new\n"]
    assert_same_rows(
        target.read_lines(["a/"]).select("body"), zip(["new", "one", "two"])
    )
    assert len(read_file_tree(Path(target.files.base))) == 2
    assert_same_rows(
        target.read_lines([""], numbered=True),
        make_lines_df(spark, saved_files | {"a/replaced": ["new"]}),
    )


@pytest.mark.parametrize(
    "name",
    [
        "vendor_to_catalog_refresh",
        "sync_resume_after_stop",
        "sync_incremental_copy",
        "sync_load_tables",
        "latest_sync_copy",
        "crawl_raw_zones",
    ],
)
def test_job_reading_part_of_a_store_does_not_restore_eagerly(
    spark, data_dir, monkeypatch, name
):
    make_store = Snapshot.store

    def assert_empty_and_abort(*args, **kwargs):
        assert not read_file_tree(Path(make_store(*args, **kwargs).files.base))
        raise InterruptedError

    monkeypatch.setattr(Snapshot, "store", assert_empty_and_abort)
    with pytest.raises(InterruptedError):
        QUERIES[name](spark, data_dir)

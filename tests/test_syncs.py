"""Tests for copying and loading vendor syncs. All records and corrupt files are synthetic."""

from datetime import date

import pytest

from lakeprep.sources.literals import create_local_df
from lakeprep.syncs import copying, events, loading, manifests
from lakeprep.syncs.visitors import SiteUsers
from tests.support import (
    assert_same_rows,
    read_file_tree,
    make_lines_df,
    make_manifest,
    set_mtime,
    write_files,
)

USERS_PARTITION = "heap/lpw/users/datenum=20191209"


@pytest.fixture
def vendor(store, tmp_path):
    vendor_store = store(
        "vendor",
        {
            "manifests/sync_1.json": [make_manifest(33, 6)],
            "sync_1/users/a.json": [{"user_id": 1}, {"user_id": 1}, "cut {"],
            "sync_1/users/retry/users/b.json": [{"user_id": 2}],
            "sync_1/users/_MANIFEST": [{"receipt": True}],
            "sync_1/property_definitions.json": [{}],
            "manifests/sync_10.json": [make_manifest(40, 9)],
            "sync_10/users/c.json": [{"user_id": 3}],
            "manifests/sync_2.json": ['{"tables": ['],
            "sync_2/users/d.json": [{"user_id": 4}],
            "manifests/sync_3.json": [
                "{",
                '"tables": [{"name": "users", "columns": null}]',
                "}",
            ],
            "manifests/readme.txt": ["no manifest"],
        },
    )
    for path in (tmp_path / "vendor/manifests").iterdir():
        set_mtime(path, "2019-12-10T23:00")
    return vendor_store


def test_unclassified_manifests_are_quarantined(spark, vendor, tmp_path):
    verdicts_df = manifests.classify_store(vendor, str(tmp_path / "quarantine"))
    quarantined_rows = [
        ("sync_10", "unknown_counts"),
        ("sync_2", "unreadable"),
        ("sync_3", "missing_table"),
    ]
    assert_same_rows(
        verdicts_df.select("sync_id", "verdict"), [("sync_1", "ok"), *quarantined_rows]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("sync_id", "verdict"),
        quarantined_rows,
    )


def test_pending_syncs_are_copied_once_and_marked_done(vendor, store, tmp_path, caplog):
    copying.copy_pending_syncs(vendor, store("lake"))
    source_by_target = {
        f"{USERS_PARTITION}/a.json": "sync_1/users/a.json",
        f"{USERS_PARTITION}/retry/b.json": "sync_1/users/retry/users/b.json",
        f"{USERS_PARTITION}/_MANIFEST": "sync_1/users/_MANIFEST",
        "heap/@/users/datenum=20191209/c.json": "sync_10/users/c.json",
        "heap/manifests/sync_1.json": "manifests/sync_1.json",
        "heap/manifests/sync_10.json": "manifests/sync_10.json",
    }
    vendor_files = read_file_tree(tmp_path / "vendor")
    assert read_file_tree(tmp_path / "lake") == {
        target: vendor_files[source] for target, source in source_by_target.items()
    }
    assert "unexpected columns: 3" in caplog.text
    assert copying.copy_pending_syncs(vendor, store("lake")).isEmpty()


def test_audit_reports_only_files_corrupted_after_copy(vendor, store):
    copying.copy_pending_syncs(vendor, store("lake"))
    assert copying.audit_lake(vendor, store("lake")).isEmpty()
    lake = store("lake", {f"{USERS_PARTITION}/retry/b.json": [{"user_id": 9}]})
    problems_df = copying.audit_lake(vendor, lake).select("target_key", "problem")
    assert_same_rows(problems_df, [(f"{USERS_PARTITION}/retry/b.json", "differs")])


def test_underscore_prefixed_paths_are_loaded(store):
    files = {
        f"s/{key}": [{"user_id": 1}]
        for key in ("users/a.json", "users/_b.json", "_custom/c.json")
    }
    counts_df = loading.load_pending_syncs(
        store("v", files | {"manifests/s.json": [make_manifest(33, 6)]}), store("lake")
    )
    assert_same_rows(
        counts_df.select("table_name", "record_count"), [("users", 2), ("_custom", 1)]
    )


def test_rerun_does_not_duplicate_events_when_event_day_changes(spark, store, tmp_path):
    files = {
        "manifests/a.json": [make_manifest(33, 6)],
        "a/clicks/f": [
            {"event_id": 1, "time": 86_400_000, "user_id": 1},
            {"event_id": 2},
        ],
        "a/users/f": [{"user_id": 2, "segment": "new"}],
        "unknown/user_migrations/f": [{"from_user_id": 1, "to_user_id": 2}],
    }
    events.build_event_table(store("v", files), str(tmp_path / "t"))
    vendor = store(
        "v",
        {"a/clicks/late": [{"event_id": 1, "time": 0, "user_id": 1, "button": "left"}]},
    )
    events_df = events.build_event_table(vendor, str(tmp_path / "t"))
    actual_df = events_df.selectExpr(
        "event_day",
        "final_user_id",
        "segment",
        "variant_get(record, '$.button', 'string')",
    )
    assert_same_rows(actual_df, [(date(1970, 1, 1), 2, "new", "left")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "t/quarantine/lines")),
        [("a/clicks/f", 2, '{"event_id": 2}')],
    )


def test_sync_with_failed_copy_stays_pending(vendor, store, tmp_path):
    lake = store(
        "lake", {f"{USERS_PARTITION}/retry": ["a file where a folder is needed"]}
    )
    assert (
        copying.copy_pending_syncs(vendor, lake).filter("error IS NOT NULL").count()
        == 1
    )
    assert set(read_file_tree(tmp_path / "lake/heap/manifests")) == {"sync_10.json"}


def test_resume_copies_only_missing_or_mismatched_files(vendor, store, tmp_path):
    write_files(tmp_path / "vendor", {"sync_1/users/intact.json": ["same"]})
    lake = store(
        "lake",
        {
            f"{USERS_PARTITION}/intact.json": ["same"],
            f"{USERS_PARTITION}/retry/b.json": [{"user_id": 9}],
        },
    )
    original_inode = (tmp_path / "lake" / USERS_PARTITION / "intact.json").stat().st_ino
    assert_same_rows(
        copying.resume_pending_syncs(vendor, lake).select("target_key", "action"),
        [
            (f"{USERS_PARTITION}/a.json", "copy"),
            (f"{USERS_PARTITION}/intact.json", "skip"),
            (f"{USERS_PARTITION}/retry/b.json", "replace"),
        ],
    )
    assert (
        tmp_path / "lake" / USERS_PARTITION / "intact.json"
    ).stat().st_ino == original_inode
    assert (
        tmp_path / "lake" / USERS_PARTITION / "retry/b.json"
    ).read_text() == '{"user_id": 2}\n'
    assert copying.resume_pending_syncs(vendor, lake).isEmpty()


def test_copy_latest_sync_writes_previous_day_partition_and_breaks_ties_by_smallest_key(
    vendor, store, tmp_path
):
    copying.copy_latest_sync(vendor, store("lake"), date(2020, 3, 1))
    names = ("a.json", "retry/users/b.json", "_MANIFEST")
    assert set(read_file_tree(tmp_path / "lake")) == {
        f"heap/users/datenum=20200229/{name}" for name in names
    }
    assert copying.copy_latest_sync(store("nothing"), store("lake")).isEmpty()


def test_crash_between_data_write_and_ledger_update_does_not_lose_or_duplicate_records(
    spark, vendor, store, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "mark_done", simulate_crash)
        loading.load_pending_syncs(vendor, store("lake"))

    write_files(
        tmp_path / "vendor",
        {
            "manifests/sync_4.json": [make_manifest(33, 6)],
            "sync_4/users/a.json": [{"user_id": 5}],
        },
    )
    set_mtime(tmp_path / "vendor/manifests/sync_4.json", "2019-12-10T01:00")
    counts_df = loading.load_pending_syncs(vendor, store("lake"), syncs_per_load=1)
    assert_same_rows(counts_df, [("lpw", "users", "20191209", 2, 3, 4, 1)])
    records_df = spark.read.parquet(str(tmp_path / "lake" / loading.RECORDS_FOLDER))
    assert_same_rows(
        records_df.selectExpr("variant_get(record, '$.user_id', 'int')"),
        zip([1, 1, 2, 5]),
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "lake" / loading.REJECTED_LINES_FOLDER)
        ).count()
        == 1
    )
    assert set(read_file_tree(tmp_path / "lake/heap/manifests")) == {
        "sync_1.json",
        "sync_4.json",
    }


def test_site_users_merge_is_idempotent_and_order_independent(spark, tmp_path):
    files = {
        "old/users/f": [
            {"user_id": 1, "last_modified": 1, "segment": "older"},
            {"user_id": "1"},
        ],
        "new/users/f": [
            {"user_id": 1, "last_modified": 2},
            {"user_id": 1, "segment": "undated"},
        ],
    }
    users = SiteUsers(spark, str(tmp_path))
    for sync_id in ("new", "old", "old"):
        users.merge(
            make_lines_df(spark, files),
            create_local_df(
                spark, [(sync_id, "lpw")], "sync_id string, application string"
            ),
        )
    assert_same_rows(users.publish(), [("lpw", 1, 2, None, None, "new", 2)])
    assert users.quarantine.read().count() == 1


def test_backlog_is_loaded_in_daily_batches(store, tmp_path):
    for i in range(4):
        vendor = store(
            "v",
            {
                f"manifests/s{i}.json": [make_manifest(33, 6)],
                f"s{i}/users/f": [{"user_id": i}],
            },
        )
        set_mtime(tmp_path / f"v/manifests/s{i}.json", f"2019-12-1{i % 2}T12:00")
    counts_df = loading.load_pending_syncs(vendor, store("lake"), syncs_per_load=2)
    assert_same_rows(
        counts_df,
        [("lpw", "users", day, 2, 2, 2, 0) for day in ("20191209", "20191210")],
    )
    parquet_files = (tmp_path / "lake" / loading.RECORDS_FOLDER).rglob("*.parquet")
    assert sorted(path.parent.name for path in parquet_files) == [
        "datenum=20191209",
        "datenum=20191210",
    ]

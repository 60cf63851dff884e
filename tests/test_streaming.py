"""Tests for stream restarts with late and duplicate input. All records and malformed lines are synthetic."""

from datetime import datetime, timedelta

import pytest

from lakeprep.catalog.client import TableDefinition
from lakeprep.layout import RAW_DATABASE
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import TABLE_SCHEMAS
from lakeprep.streaming import notices, watch
from lakeprep.streaming.job import StreamJob
from tests.support import assert_same_rows, make_manifest, make_profile, set_mtime

NOON = datetime(2019, 12, 9, 12)


class CrashBeforeCommitJob(StreamJob):
    """A job that fails after writing a batch but before committing it to the checkpoint."""

    def run(self, stream_df, write_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        super().run(stream_df, write_and_crash, mode)


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"))


def run_with_restart(run_stream, job):
    """Crash the first attempt of ``run_stream`` before it commits, then restart it and return the result."""
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stream(CrashBeforeCommitJob(job.spark, job.folder))
    return run_stream(job)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def announce(spark, tmp_path):
    """Provide a function that appends one-byte object notices as (key, minutes after noon) and returns their stream."""

    def append_notices(*events):
        schema = TABLE_SCHEMAS["object_notices"]
        folder = str(tmp_path / "notices")
        rows = [
            (minutes, key, 1, minutes_after_noon(minutes), datetime.now())
            for key, minutes in events
        ]
        create_local_df(spark, rows, schema).write.mode("append").parquet(folder)
        return spark.readStream.schema(schema).parquet(folder)

    return append_notices


def test_hourly_arrivals_use_event_time_and_deduplicate_notices(announce, job):
    notices.aggregate_hourly_arrivals(
        announce(("s/t/a", 0), ("manifests/s.json", 9000)), job
    )
    stream_df = announce(("s/t/a", 0), ("s/t/b", 59), ("s/t/_MANIFEST", 60))
    assert_same_rows(
        run_with_restart(
            lambda stream_job: notices.aggregate_hourly_arrivals(stream_df, stream_job),
            job,
        ),
        [
            (minutes_after_noon(0), "data", 2, 2),
            (minutes_after_noon(60), "other", 1, 1),
            (minutes_after_noon(9000), "manifest", 1, 1),
        ],
    )


def test_late_notice_merges_two_sessions(announce, job):
    assert (
        notices.sessionize_uploads(
            announce(("s/a", 1), ("s/b", 61), ("s/c", 92)), job
        ).count()
        == 3
    )
    sessions_df = notices.sessionize_uploads(announce(("s/", 31), ("s/a", 1)), job)
    assert_same_rows(
        sessions_df,
        [
            ("s", minutes_after_noon(1), minutes_after_noon(61), 3, 3),
            ("s", minutes_after_noon(92), minutes_after_noon(92), 1, 1),
        ],
    )


def test_file_is_matched_to_manifest_regardless_of_arrival_order(announce, job):
    day_minutes = 24 * 60
    initial_df = announce(
        ("s/t/same", 0),
        ("s/t/edge", day_minutes),
        ("s/t/beyond", day_minutes + 1),
        ("manifests/r.json", 0),
    )
    assert notices.find_files_after_manifest(initial_df, job).isEmpty()
    stream_df = announce(
        ("manifests/s.json", 0),
        ("manifests/r.json", 0),
        ("r/t/a", 1),
        ("s/t/edge", day_minutes),
    )
    assert_same_rows(
        run_with_restart(
            lambda stream_job: notices.find_files_after_manifest(stream_df, stream_job),
            job,
        ),
        [
            ("s", "s/t/edge", minutes_after_noon(day_minutes), minutes_after_noon(0)),
            ("r", "r/t/a", minutes_after_noon(1), minutes_after_noon(0)),
        ],
    )


def test_each_new_manifest_is_recorded_once(store, job):
    lake = store("lake", {"heap/manifests/done.json": []})
    vendor = store(
        "vendor",
        {
            "manifests/a.json": [make_manifest(39, 9)],
            "a/t/f": ["xy"],
            "manifests/done.json": [{}],
        },
    )
    assert watch.watch_manifests(vendor, lake, job).count() == 1
    store("vendor", {"manifests/b.json": ["cut {"]})
    syncs_df = run_with_restart(
        lambda stream_job: watch.watch_manifests(vendor, lake, stream_job), job
    )
    assert_same_rows(
        syncs_df.select("sync_id", "outcome", "total_bytes"),
        [("a", "accepted", 3), ("b", "quarantined", 0)],
    )


def test_redelivered_records_are_deduplicated(spark, store, job, tmp_path):
    def write_manifest(sync_id, users):
        store("vendor", {f"manifests/{sync_id}.json": [make_manifest(33, users)]})
        set_mtime(tmp_path / f"vendor/manifests/{sync_id}.json", "2019-12-10")

    record_1, record_2 = {"n": 1}, {"n": 2}
    files = {
        "a/t/1": [record_1, record_1, "cut {"],
        "b/t/1": [record_1, record_2, "cut {"],
        "b/other/1": [record_1],
        "c/t/1": [{}],
    }
    vendor = store("vendor", files)
    lake = store("lake")
    write_manifest("a", users=6)
    assert_same_rows(
        watch.watch_sync_records(vendor, lake, job), [("lpw", "t", "20191209", 1)]
    )
    write_manifest("b", users=6)
    write_manifest("c", users=7)
    counts_df = run_with_restart(
        lambda stream_job: watch.watch_sync_records(vendor, lake, stream_job), job
    )
    assert_same_rows(
        counts_df.select("table_name", "record_count"), [("t", 2), ("other", 1)]
    )
    assert spark.read.parquet(f"{job.folder}/records").count() == 3
    quarantine_df = spark.read.parquet(f"{job.folder}/quarantine").select(
        "source_key", "fault"
    )
    assert_same_rows(
        quarantine_df,
        [("a/t/1", "malformed"), ("b/t/1", "malformed"), ("c/t/1", "unknown_sync")],
    )


def test_files_arriving_before_or_after_manifest_are_ingested_once(spark, store, job):
    vendor = store("vendor", {"s/t/early": [{"n": 1}]})
    lake = store("lake")
    assert watch.watch_sync_records(vendor, lake, job).isEmpty()
    store("vendor", {"manifests/s.json": [make_manifest(33, 6)]})
    assert watch.watch_sync_records(vendor, lake, job).first().record_count == 1
    store("vendor", {"s/t/_late": [{"n": 2}]})
    assert (
        run_with_restart(
            lambda stream_job: watch.watch_sync_records(vendor, lake, stream_job), job
        )
        .first()
        .record_count
        == 2
    )
    assert_same_rows(
        spark.read.parquet(f"{job.folder}/records").select("source_key"),
        [("s/t/early",), ("s/t/_late",)],
    )


def test_landing_file_is_ingested_once_regardless_of_age(store, job, tmp_path):
    landing = store("landing", {"rni/k/o/new": [{}, ""]})
    set_mtime(tmp_path / "landing/rni/k/o/new", "2019-12-10T23:30")
    watch.watch_landing(landing, job)
    store("landing", {"rni/k/o/old": [{}, {}]})
    set_mtime(tmp_path / "landing/rni/k/o/old", "2015-01-01")
    assert_same_rows(
        run_with_restart(
            lambda stream_job: watch.watch_landing(landing, stream_job), job
        ),
        [("k", "o", "20191209", 1, 1, 1), ("k", "o", "20141231", 1, 2, 0)],
    )


def test_older_profile_does_not_overwrite_newer_profile(store, job):
    source = store(
        "in",
        {
            "rni/1": [
                make_profile("u", lastUpdated="2019-12", salary=1),
                make_profile(None),
            ]
        },
    )
    watch.watch_profiles(source, job)
    store(
        "in",
        {
            "rni/2": [
                make_profile("u", lastUpdated="2019-01", salary=2),
                make_profile("v", salary="much"),
            ]
        },
    )
    latest_df = run_with_restart(
        lambda stream_job: watch.watch_profiles(source, stream_job), job
    )
    assert_same_rows(
        latest_df.select("userid", "salary", "record_count"),
        [("u", 1.0, 2), ("v", None, 1)],
    )


def test_unknown_column_counts_accumulate_across_runs(catalog, store, job):
    catalog.create_table(
        TableDefinition(RAW_DATABASE, "fees", "fees", columns={"known": "bigint"})
    )
    store(
        "lake",
        {"fees/b": [{"KNOWN": 1, "New": None, "new": 1}], "fees2/a": [{"outside": 1}]},
    )
    watch.watch_columns(catalog, "", job)
    store("lake", {"fees/a": [{"new": 2}]})
    assert_same_rows(
        watch.watch_columns(catalog, "", job),
        [(RAW_DATABASE, "fees", "new", 2, "fees/a")],
    )

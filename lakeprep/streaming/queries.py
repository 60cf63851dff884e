"""Streaming queries that each replay a table from the snapshot in ``data_dir`` as several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources.snapshot import Snapshot
from lakeprep.streaming import current, ingest, notices
from lakeprep.streaming.job import StreamJob
from lakeprep.workspace import leaves_only_its_result, new_scratch_folder

_FILE_BY_FILE = ("object_key", "line_no")
_AS_WRITTEN = ("last_modified", "object_key")


def _create_job(spark: SparkSession) -> StreamJob:
    return StreamJob(spark, new_scratch_folder(spark, "stream"))


def _stream_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).stream(
        "object_notices", ("received_at", "notice_id")
    )


@leaves_only_its_result
def stream_manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending syncs that were accepted or quarantined as their manifests arrived."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_manifests(
        snapshot.stream("sync_manifests", _AS_WRITTEN),
        snapshot.store("vendor", snapshot.table("vendor_objects")),
        snapshot.table("lake_objects"),
        _create_job(spark),
    ).drop("verdict")


@leaves_only_its_result
def stream_sync_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct vendor records written to each lake partition."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_sync_records(
        snapshot.stream("sync_lines", _FILE_BY_FILE),
        snapshot.table("sync_manifests"),
        snapshot.table("lake_objects"),
        _create_job(spark),
    )


@leaves_only_its_result
def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of ingested landing files and lines per record keeper, plan owner and day."""
    files = Snapshot(spark, data_dir).stream("landing_files", _AS_WRITTEN)
    return ingest.ingest_landed_files(files, _create_job(spark))


@leaves_only_its_result
def stream_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile after all deliveries have been processed."""
    lines = Snapshot(spark, data_dir).stream("profile_lines", _FILE_BY_FILE)
    return current.stream_latest_profiles(lines, _create_job(spark))


@leaves_only_its_result
def stream_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields in lake files that are missing from their catalog table's schema."""
    snapshot = Snapshot(spark, data_dir)
    lines = snapshot.stream("lake_lines", _FILE_BY_FILE)
    return current.detect_unknown_columns(
        lines, snapshot.table("catalog_tables"), _create_job(spark)
    )


@leaves_only_its_result
def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of objects and bytes that the vendor wrote per hour."""
    return notices.aggregate_hourly_arrivals(
        _stream_notices(spark, data_dir), _create_job(spark)
    )


@leaves_only_its_result
def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload sessions (bursts) of each sync."""
    return notices.sessionize_uploads(
        _stream_notices(spark, data_dir), _create_job(spark)
    )


@leaves_only_its_result
def stream_files_after_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for data files written after their sync's manifest."""
    return notices.find_files_after_manifest(
        _stream_notices(spark, data_dir), _create_job(spark)
    )

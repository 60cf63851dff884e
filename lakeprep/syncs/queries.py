"""Sync job entry points. Each reads the snapshot in ``data_dir`` and writes any output to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeprep.sources.snapshot import Snapshot
from lakeprep.syncs import (
    checks,
    copying,
    events,
    ledger,
    loading,
    manifests,
    traffic,
    visitors,
)
from lakeprep.workspace import leaves_only_its_result, new_scratch_folder, stage


@leaves_only_its_result
def manifest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's column counts, application and verdict."""
    snapshot = Snapshot(spark, data_dir)
    documents = snapshot.table("sync_manifests")
    vendor = snapshot.store("vendor", documents.drop("body"), documents=documents)
    return manifests.classify_store(vendor, new_scratch_folder(spark, "quarantine"))


def manifest_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared tables with delivered folders for each sync."""
    snapshot = Snapshot(spark, data_dir)
    return checks.check_tables(
        snapshot.table("sync_manifests"), snapshot.table("vendor_objects")
    )


def manifest_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive syncs of an application."""
    return manifests.detect_column_changes(
        Snapshot(spark, data_dir).table("sync_manifests")
    )


def sync_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in vendor records that their manifest does not declare."""
    snapshot = Snapshot(spark, data_dir)
    return checks.find_undeclared_fields(
        snapshot.table("sync_manifests"), snapshot.table("sync_lines")
    )


def vendor_notice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor objects whose notification was lost or arrived more than an hour late."""
    snapshot = Snapshot(spark, data_dir)
    return checks.find_notice_gaps(
        snapshot.table("vendor_objects"), snapshot.table("object_notices")
    )


def sync_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and size of every known sync."""
    snapshot = Snapshot(spark, data_dir)
    return ledger.compute_backlog(
        snapshot.table("vendor_objects"), snapshot.table("lake_objects")
    )


def sync_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sync latency and backlog."""
    snapshot = Snapshot(spark, data_dir)
    return ledger.compute_load_delay(
        snapshot.table("vendor_objects"), snapshot.table("lake_objects")
    )


@leaves_only_its_result
def sync_incremental_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all pending syncs into the lake and return the files and done markers written."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    return copying.copy_pending_syncs(
        snapshot.vendor_store(), snapshot.lake_store()
    ).drop("error")


@leaves_only_its_result
def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume partially copied syncs and return the action taken for each file."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    return copying.resume_pending_syncs(
        snapshot.vendor_store(), snapshot.lake_store(whole=True)
    ).drop("error")


@leaves_only_its_result
def latest_sync_copy(
    spark: SparkSession, data_dir: str, run_date: date = date(2019, 12, 11)
) -> DataFrame:
    """Copy the latest sync into the partitions for the day before ``run_date`` and return the copied files."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    listing = snapshot.table("vendor_objects")
    lines = snapshot.table("sync_lines")
    vendor = snapshot.store("vendor", listing, listing, lines)
    line_counts = lines.groupBy(expr("object_key AS source_key")).agg(
        expr("count(*) AS line_count")
    )
    copied = copying.copy_latest_sync(vendor, snapshot.store("lake"), run_date)
    return copied.join(line_counts, "source_key", "left").fillna(0, ["line_count"])


@leaves_only_its_result
def sync_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files of completed syncs whose lake copy is missing or corrupt."""
    snapshot = Snapshot(spark, data_dir)
    vendor, lake = (
        snapshot.store(name, snapshot.table(f"{name}_objects"))
        for name in ("vendor", "lake")
    )
    return copying.audit_copies(snapshot.table("sync_manifests"), vendor, lake)


@leaves_only_its_result
def sync_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all pending syncs and return counts per lake partition."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    return loading.load_pending_syncs(
        snapshot.vendor_store(listed=False), snapshot.lake_store()
    )


@leaves_only_its_result
def site_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visitors in two chronological batches of sync days and return the current table."""
    snapshot = Snapshot(spark, data_dir)
    verdicts = manifests.classify_manifests(snapshot.table("sync_manifests"))
    syncs = stage(
        verdicts.filter("verdict = 'ok'").select("sync_id", "application", "datenum")
    )
    days = sorted(row.datenum for row in syncs.select("datenum").distinct().collect())
    users = visitors.SiteUsers(spark, new_scratch_folder(spark, "site_users"))
    for batch in (days[: len(days) // 2], days[len(days) // 2 :]):
        users.merge(
            snapshot.table("sync_lines"), syncs.filter(col("datenum").isin(batch))
        )
    return users.publish()


@leaves_only_its_result
def site_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated site events, enriched with each visitor's final id and current segment."""
    snapshot = Snapshot(spark, data_dir)
    documents = snapshot.table("sync_manifests")
    vendor = snapshot.store(
        "vendor",
        documents.drop("body"),
        lines=snapshot.table("sync_lines"),
        documents=documents,
    )
    return events.build_event_table(
        vendor, new_scratch_folder(spark, "site_events")
    ).drop("record")


@leaves_only_its_result
def visitor_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every merged visitor id to its final id."""
    return visitors.resolve_visitor_ids(Snapshot(spark, data_dir).table("sync_lines"))


def pageviews_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views, visitors and sessions per application."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.aggregate_daily_traffic(
        snapshot.table("sync_lines"), snapshot.table("sync_manifests")
    )


def sync_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the lag between event date and partition date."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.compute_partition_lag(
        snapshot.table("sync_lines"), snapshot.table("sync_manifests")
    )


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages have at least one percent of all views."""
    return traffic.estimate_frequent_pages(
        Snapshot(spark, data_dir).table("sync_lines")
    )

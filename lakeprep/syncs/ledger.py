"""Track sync completion: a sync is done once the lake has a copy of its manifest, the *done marker*."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.operators.ordering import exact_median
from lakeprep.reporting import log_findings
from lakeprep.sources.store import ObjectStore
from lakeprep.syncs.manifests import VERDICT_COLUMNS, classify_manifests
from lakeprep.workspace import stage


def parse_done_markers(lake_listing: DataFrame) -> DataFrame:
    """Return the ``sync_id`` and ``done_time`` of every done marker."""
    return layout.SYNC_DONE_MARKER.select(lake_listing).selectExpr(
        "sync_id", "last_modified AS done_time"
    )


def filter_pending_manifests(
    vendor_listing: DataFrame, lake_listing: DataFrame
) -> DataFrame:
    """Return the manifests in ``vendor_listing`` that have no done marker."""
    done_keys = parse_done_markers(lake_listing).select(
        layout.MANIFEST.build().alias("object_key")
    )
    return vendor_listing.filter(layout.MANIFEST.matches()).join(
        done_keys, "object_key", "left_anti"
    )


def list_done_markers(lake: ObjectStore) -> DataFrame:
    """List done markers directly from the lake, since an inventory would miss those from the previous run."""
    return lake.live_listing(layout.SYNC_DONE_MARKER.prefix)


def get_pending_syncs(vendor: ObjectStore, lake: ObjectStore) -> DataFrame:
    """Classify and return the syncs that have no done marker, reading only their manifests."""
    pending = filter_pending_manifests(
        vendor.listing(layout.MANIFEST.prefix), list_done_markers(lake)
    )
    syncs = stage(
        classify_manifests(vendor.with_bodies(pending)).select(*VERDICT_COLUMNS)
    )
    log_findings(
        syncs.filter("verdict != 'ok'"),
        "Manifests unreadable or with unexpected columns",
        logging.ERROR,
    )
    return syncs


def mark_done(vendor: ObjectStore, lake: ObjectStore, syncs: DataFrame) -> DataFrame:
    """Write done markers for ``syncs``. Call this only after their data is in the lake."""
    plan = syncs.withColumns(
        {
            "source_key": layout.MANIFEST.build(),
            "target_key": layout.SYNC_DONE_MARKER.build(),
        }
    )
    return lake.copy_from(vendor, plan, stop_on_error=True)


def compute_backlog(vendor_listing: DataFrame, lake_listing: DataFrame) -> DataFrame:
    """Return the state and size of every sync that has a manifest, a done marker or a data file."""
    manifests = layout.MANIFEST.select(vendor_listing).selectExpr(
        "sync_id", "last_modified AS manifest_time"
    )
    files = layout.filter_sync_data_files(
        vendor_listing.filter(layout.IS_OUTSIDE_MANIFESTS)
    )
    state_expr = """CASE
        WHEN manifest_time IS NOT NULL THEN IF(done_time IS NULL, 'pending', 'done')
        ELSE IF(done_time IS NULL, 'incomplete', 'expired') END"""
    return (
        manifests.unionByName(
            parse_done_markers(lake_listing), allowMissingColumns=True
        )
        .unionByName(files.select("sync_id", "size_bytes"), allowMissingColumns=True)
        .groupBy("sync_id")
        .agg(
            expr("max(manifest_time) AS manifest_time"),
            expr("max(done_time) AS done_time"),
            expr("count(size_bytes) AS file_count"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
        )
        .selectExpr(
            "sync_id",
            f"{state_expr} AS sync_state",
            "manifest_time",
            "done_time",
            "file_count",
            "total_bytes",
        )
    )


def compute_load_delay(vendor_listing: DataFrame, lake_listing: DataFrame) -> DataFrame:
    """Compute sync latency (manifest to done marker) and the end-of-day backlog for each arrival day."""
    syncs = stage(
        layout.MANIFEST.select(vendor_listing)
        .join(parse_done_markers(lake_listing), "sync_id", "left")
        .selectExpr(
            "CAST(last_modified AS DATE) AS arrival_day",
            "CAST(done_time AS DATE) AS done_day",
            "CAST(CAST(done_time - last_modified AS DECIMAL(20, 6)) AS DOUBLE) AS delay",
        )
    )
    # A sync adds 1 to the backlog on arrival and subtracts 1 on completion, but never before its arrival day.
    backlog_deltas_expr = """stack(2,
        arrival_day, 1, delay,
        IF(done_day IS NULL, NULL, greatest(done_day, arrival_day)), -1, NULL) AS (day, step, waited)"""
    daily_stats = (
        syncs.selectExpr(backlog_deltas_expr)
        .filter("day IS NOT NULL")
        .groupBy(expr("day AS arrival_day"))
        .agg(
            expr("count_if(step = 1) AS sync_count"),
            expr("count(waited) AS done_count"),
            expr("max(waited) AS max_delay_s"),
            expr("sum(step) AS growth"),
        )
        .selectExpr("*", "sum(growth) OVER (ORDER BY arrival_day) AS backlog")
        .filter("sync_count > 0")
    )
    medians = exact_median(syncs, ["arrival_day"], "delay", "median_delay_s")
    return daily_stats.join(medians, "arrival_day", "left").select(
        "arrival_day",
        "sync_count",
        "done_count",
        "median_delay_s",
        "max_delay_s",
        "backlog",
    )

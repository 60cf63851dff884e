"""Copy vendor sync files into the lake and audit earlier copies."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lakeprep import layout
from lakeprep.plans import syncs as plans
from lakeprep.plans.collisions import with_collision_winner_flag
from lakeprep.reporting import log_findings
from lakeprep.sources.store import ObjectStore
from lakeprep.syncs.ledger import parse_done_markers, mark_done, get_pending_syncs
from lakeprep.syncs.manifests import classify_manifests, read_manifests
from lakeprep.workspace import stage

_IS_INTACT = "size_bytes = target_bytes AND etag = target_etag"


def _get_routable_syncs(syncs: DataFrame) -> DataFrame:
    """Return syncs that can be routed to a lake folder. Unknown column counts map to an empty application name."""
    return syncs.filter("verdict IN ('ok', 'unknown_counts')").selectExpr(
        "sync_id", "coalesce(application, '') AS application", "datenum"
    )


def copy_and_mark_done(
    vendor: ObjectStore,
    lake: ObjectStore,
    syncs: DataFrame,
    plan: DataFrame,
    when: str = "TRUE",
) -> tuple[DataFrame, DataFrame]:
    """Execute ``plan``, mark the ``syncs`` with no failures as done, and return the copies and markers.

    A sync with a failed copy stays pending, so the next run retries it.
    """
    copies = lake.copy_from(
        vendor, with_collision_winner_flag(plan), when=f"kept AND {when}"
    )
    failed = copies.filter("error IS NOT NULL").select(
        "source_key", "target_key", "error"
    )
    if log_findings(failed, "Sync files that could not be copied", logging.ERROR):
        syncs = syncs.join(
            copies.join(failed, "target_key", "left_semi"), "sync_id", "left_anti"
        )
    return copies, mark_done(vendor, lake, syncs)


def copy_pending_syncs(vendor: ObjectStore, lake: ObjectStore) -> DataFrame:
    """Copy all pending syncs into their application's daily partitions. Return one row per file and done marker."""
    syncs = _get_routable_syncs(get_pending_syncs(vendor, lake))
    plan = plans.plan_full_syncs(vendor.listing_of(syncs, "sync_id"), syncs)
    copies, markers = copy_and_mark_done(vendor, lake, syncs, plan)
    output_columns = ["source_key", "target_key", "sync_id", "application", "datenum"]
    return copies.selectExpr(*output_columns, "FALSE AS is_mark", "error").union(
        markers.selectExpr(*output_columns, "TRUE AS is_mark", "error")
    )


def resume_pending_syncs(vendor: ObjectStore, lake: ObjectStore) -> DataFrame:
    """Resume the recognised pending syncs, copying only the files that are missing or differ.

    If a store has no inventory, only files with matching sizes are read to compare their content.
    """
    syncs = _get_routable_syncs(
        get_pending_syncs(vendor, lake).filter("verdict = 'ok'")
    )
    plan = plans.plan_data_files(vendor.listing_of(syncs, "sync_id"), syncs)
    plan = _with_source_and_target_metadata(plan, vendor, lake)
    plan = plan.selectExpr(
        "source_key",
        "sync_id",
        "target_key",
        "size_bytes",
        f"IF({_IS_INTACT}, 'skip', IF(target_bytes IS NULL, 'copy', 'replace')) AS action",
        f"IF({_IS_INTACT}, 0, size_bytes) AS bytes_to_copy",
    )
    copies, _ = copy_and_mark_done(vendor, lake, syncs, plan, when="action != 'skip'")
    return copies.drop("kept", "size_bytes")


def _with_source_and_target_metadata(
    plan: DataFrame, vendor: ObjectStore, lake: ObjectStore
) -> DataFrame:
    """Return ``plan`` with the size and ETag of each source object and its target in the lake."""
    plan = plans.with_target_metadata(plan, lake.listing(layout.SYNC_COPY.prefix))
    plan = vendor.with_etags(
        plan, "etag", "IF(size_bytes = target_bytes, source_key, NULL)"
    )
    return lake.with_etags(
        plan, "target_etag", "IF(size_bytes = target_bytes, target_key, NULL)"
    )


def get_latest_sync_folder(listing: DataFrame) -> str | None:
    """Return the folder of the sync with the latest manifest, breaking ties by smallest object key."""
    latest = (
        layout.MANIFEST.select(listing)
        .orderBy(desc("last_modified"), "object_key")
        .select("sync_id")
        .first()
    )
    return latest.sync_id.partition(".")[0] + "/" if latest else None


def copy_latest_sync(
    vendor: ObjectStore, lake: ObjectStore, run_date: date | None = None
) -> DataFrame:
    """Copy the latest sync's tables into the partitions for the day before ``run_date``.

    ``run_date`` defaults to today in UTC. Done markers are ignored, and any failed copy fails the job.
    """
    partition_date = (run_date or datetime.now(UTC).date()) - timedelta(days=1)
    manifests = vendor.listing(layout.MANIFEST.prefix)
    folder = get_latest_sync_folder(manifests)
    objects = vendor.listing(folder) if folder else manifests.filter("FALSE")
    plan = plans.plan_latest_sync(objects, f"{partition_date:%Y%m%d}")
    return lake.copy_from(vendor, plan, stop_on_error=True).drop("error")


def audit_lake(vendor: ObjectStore, lake: ObjectStore) -> DataFrame:
    """List the data files of completed syncs whose lake copy is missing or differs from the source."""
    return audit_copies(read_manifests(vendor), vendor, lake)


def audit_copies(
    manifests: DataFrame, vendor: ObjectStore, lake: ObjectStore
) -> DataFrame:
    """Run the same audit as :func:`audit_lake` on ``manifests`` that have already been read."""
    # Stage this join, or the next would inherit its partitioning and be unable to split a skewed sync's partition.
    completed_syncs = stage(
        _get_routable_syncs(classify_manifests(manifests)).join(
            parse_done_markers(lake.listing(layout.SYNC_DONE_MARKER.prefix)), "sync_id"
        )
    )
    problem_expr = """CASE
        WHEN target_bytes IS NOT NULL THEN 'differs'
        WHEN last_modified > done_time THEN 'arrived_late'
        ELSE 'missing' END"""
    return (
        _with_source_and_target_metadata(
            plans.plan_data_files(vendor.listing(), completed_syncs), vendor, lake
        )
        .filter(f"({_IS_INTACT}) IS NOT TRUE")
        .selectExpr(
            "source_key",
            "sync_id",
            "target_key",
            f"{problem_expr} AS problem",
            "size_bytes AS source_bytes",
            "target_bytes",
        )
    )

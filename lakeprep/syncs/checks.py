"""Reconcile the vendor's manifests and notifications with the data it delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.fields import field_names
from lakeprep.syncs.manifests import classify_manifests, get_declared_columns
from lakeprep.workspace import stage


def check_tables(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare the tables declared in each readable manifest with the folders the vendor delivered."""
    readable = classify_manifests(manifests).filter("verdict != 'unreadable'")
    declared = (
        readable.selectExpr("sync_id", "posexplode(tables) AS (place, entry)")
        .filter("entry.name IS NOT NULL")
        .groupBy("sync_id", expr("entry.name AS table_name"))
        .agg(
            expr("CAST(count(*) AS INT) AS entry_count"),
            expr("min_by(array_size(entry.columns), place) AS column_count"),
        )
    )
    delivered = (
        layout.filter_sync_data_files(listing)
        .groupBy("sync_id", "table_name")
        .agg(expr("count(*) AS file_count"), expr("sum(size_bytes) AS total_bytes"))
        .join(readable.select("sync_id"), "sync_id")
    )
    return (
        declared.join(delivered, ["sync_id", "table_name"], "full")
        .fillna(0, ["entry_count", "file_count", "total_bytes"])
        .selectExpr(
            "*",
            "IF(entry_count = 0, 'undeclared', IF(file_count = 0, 'no_files', 'ok')) AS verdict",
        )
    )


def find_undeclared_fields(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Find fields that appear in the records of recognised syncs but not in their manifests.

    Applications are identified by their declared columns, so this schema drift is an early warning
    that the next manifest will match no rule. All fields of an undeclared table are included.
    """
    syncs = stage(classify_manifests(manifests).filter("verdict = 'ok'"))
    join_keys = ["sync_id", "table_name", "column_name"]
    declared = get_declared_columns(syncs).selectExpr(
        "sync_id", "table_name", "explode(columns) AS column_name"
    )
    # Force a sort-merge join: column lists compress so well that their size on disk would wrongly trigger a broadcast.
    declared = declared.hint("merge")
    return (
        field_names(layout.filter_sync_data_files(lines), keep_case=True)
        .selectExpr("sync_id", "table_name", "explode(names) AS column_name")
        .groupBy(*join_keys)
        .count()
        .join(declared, join_keys, "left_anti")
        .join(syncs.select("sync_id", "application", "datenum"), "sync_id")
        .groupBy("application", "table_name", "column_name")
        .agg(
            expr("count(*) AS sync_count"),
            expr("sum(count) AS record_count"),
            expr("min(datenum) AS first_datenum"),
            expr("max(datenum) AS last_datenum"),
        )
    )


def find_notice_gaps(
    listing: DataFrame, notices: DataFrame, late_minutes: int = 60
) -> DataFrame:
    """Find objects whose latest write has no notification, or one delayed by more than ``late_minutes``.

    Notifications trigger the sync job, so a manifest in the result means its sync was not picked up on time.
    """
    join_keys = ["object_key", "last_modified"]
    received = (
        notices.withColumnRenamed("event_time", "last_modified")
        .groupBy(*join_keys)
        .agg(expr("min(received_at) AS first_received"))
    )
    return (
        listing.join(received, join_keys, "left")
        .filter(
            f"first_received IS NULL OR first_received > last_modified + INTERVAL {late_minutes} MINUTES"
        )
        .select(
            "object_key",
            layout.MANIFEST.matches().alias("is_manifest"),
            "last_modified",
            "first_received",
            expr("IF(first_received IS NULL, 'lost', 'late') AS problem"),
        )
    )

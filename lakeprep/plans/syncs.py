"""Copy plans for ingesting vendor sync files into the lake.

``syncs`` always has one row per sync, with ``sync_id``, ``application`` and ``datenum``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakeprep import layout


def plan_full_syncs(listing: DataFrame, syncs: DataFrame) -> DataFrame:
    """Plan a copy of all objects in ``syncs`` except each sync's own folder marker and property file.

    A file at the root of a sync folder is routed using its file name as the table name.
    """
    objects = (
        layout.SYNC_OBJECT.select(listing)
        .filter(f"tail NOT IN ('', '{layout.PROPERTY_FILE_NAME}')")
        .selectExpr(
            *listing.columns,
            "sync_id",
            "substring_index(tail, '/', 1) AS table_name",
            "tail AS rest",
        )
    )
    return _with_target_keys(objects, syncs)


def plan_table_folders(listing: DataFrame, syncs: DataFrame) -> DataFrame:
    """Plan a copy of all objects in the table folders of ``syncs``."""
    return _with_target_keys(layout.SYNC_FILE.select(listing), syncs)


def plan_data_files(listing: DataFrame, syncs: DataFrame) -> DataFrame:
    """Plan a copy of the data files in ``syncs``, excluding folder markers and receipts."""
    return _with_target_keys(layout.filter_sync_data_files(listing), syncs)


def plan_latest_sync(listing: DataFrame, datenum: str) -> DataFrame:
    """Plan a copy of the table folders in ``listing`` to one date partition, regardless of application."""
    return (
        layout.SYNC_FILE.select(listing)
        .withColumn("datenum", lit(datenum))
        .withColumn("target_key", layout.LATEST_SYNC_COPY.build())
        .selectExpr(
            "object_key AS source_key",
            "sync_id",
            "table_name",
            "datenum",
            "target_key",
            "size_bytes",
        )
    )


def with_target_metadata(plan: DataFrame, lake_listing: DataFrame) -> DataFrame:
    """Add ``target_bytes`` and ``target_etag`` from the lake, or nulls if the target does not exist."""
    targets = lake_listing.drop("last_modified").withColumnsRenamed(
        {
            "object_key": "target_key",
            "size_bytes": "target_bytes",
            "etag": "target_etag",
        }
    )
    return plan.join(targets, "target_key", "left")


def _with_target_keys(objects: DataFrame, syncs: DataFrame) -> DataFrame:
    # Strip every occurrence of "<table>/", not only the leading one, to match existing keys in the lake.
    target_key = layout.SYNC_COPY.build(
        rest="replace(rest, concat(table_name, '/'), '')"
    )
    return (
        objects.join(syncs, "sync_id")
        .withColumn("target_key", target_key)
        .withColumnRenamed("object_key", "source_key")
        .drop("rest")
    )

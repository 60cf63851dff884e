"""Inventory reports on the lake's object listing: folder tree, duplicate files and misplaced files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lakeprep import layout
from lakeprep.functions.dates import strict_date
from lakeprep.functions.keys import parent_folder, explode_ancestor_folders
from lakeprep.operators.joins import join_summary


def build_folder_tree(listing_df: DataFrame) -> DataFrame:
    """Return each folder's subfolder count, file counts, total bytes and latest file modification time.

    Objects are pre-aggregated by parent folder, so only one row per folder is exploded to its ancestors.
    """
    folder_stats_df = listing_df.groupBy(parent_folder().alias("leaf")).agg(
        expr(f"count_if({layout.IS_FILE}) AS files"),
        expr(f"sum(IF({layout.IS_FILE}, size_bytes, 0)) AS bytes"),
        expr(f"max(last_modified) FILTER (WHERE {layout.IS_FILE}) AS newest"),
    )
    subfolder_sql = "IF(leaf = folder, NULL, split_part(leaf, '/', depth + 1))"
    return (
        explode_ancestor_folders(folder_stats_df, "leaf")
        .groupBy("folder", "depth")
        .agg(
            expr(f"count(DISTINCT {subfolder_sql}) AS subfolder_count"),
            expr("sum(IF(leaf = folder, files, 0)) AS direct_files"),
            expr("sum(files) AS total_files"),
            expr("sum(bytes) AS total_bytes"),
            expr("max(newest) AS newest_file"),
        )
    )


def find_duplicate_files(listing_df: DataFrame) -> DataFrame:
    """Return files that duplicate the content of an earlier file in the same table, with the original's key."""
    dedup_keys = ["etag", "table_root", "size_bytes"]
    files_df = layout.filter_date_folders(
        listing_df.filter(f"size_bytes > 0 AND {layout.IS_DATA_FILE}")
    )
    originals_df = (
        files_df.groupBy(*dedup_keys)
        .agg(
            expr("min(struct(last_modified, object_key)).object_key AS original_key"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_summary(files_df, originals_df, dedup_keys)
        .filter("object_key != original_key")
        .select("object_key", "table_root", "original_key", "size_bytes")
    )


def find_misplaced_files(listing_df: DataFrame) -> DataFrame:
    """Return data files in date-partitioned tables that a query over valid dates would miss.

    ``problem`` is ``no_application`` for copies of unrecognised syncs, ``bad_date`` for an invalid
    partition date, and ``no_partition`` for a file under a table root but outside its date partitions.
    """
    files_df = listing_df.filter(layout.IS_DATA_FILE)
    partitioned_df = layout.filter_date_folders(files_df)
    iso_folder_sql = r"regexp_replace(date_folder, r'\Adatenum=(\d{4})(\d\d)(\d\d)\z', 'date=$1-$2-$3')"
    is_missing_app = col("object_key").startswith(
        layout.APPLICATION_FOLDER.format(application="")
    )
    invalid_df = partitioned_df.filter(
        is_missing_app
        | strict_date(f"substr({iso_folder_sql}, length('date=') + 1)").isNull()
    ).select(
        "object_key",
        "table_root",
        when(is_missing_app, "no_application").otherwise("bad_date"),
        "size_bytes",
    )
    table_roots_df = partitioned_df.selectExpr("table_root AS folder").distinct()
    unpartitioned_df = (
        join_summary(
            explode_ancestor_folders(layout.exclude_date_folders(files_df)),
            table_roots_df,
            ["folder"],
        )
        .groupBy("object_key", "size_bytes")
        .agg(expr("max(folder) AS table_root"))
        .selectExpr(
            "object_key", "table_root", "'no_partition' AS problem", "size_bytes"
        )
    )
    return unpartitioned_df.union(invalid_df)

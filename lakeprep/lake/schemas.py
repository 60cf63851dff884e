"""Detect schema drift over time and schema differences between files in the same folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.fields import discover_columns, field_names
from lakeprep.operators.joins import join_summary
from lakeprep.operators.similar_sets import cluster_by_jaccard
from lakeprep.workspace import stage

_DATE_PARTITION_PATTERN = "datenum=[0-9]{8}|date=[0-9]{4}-[0-9]{2}-[0-9]{2}"


def build_drift_timeline(lines_df: DataFrame) -> DataFrame:
    """Return the partition dates on which each table's columns were added, were dropped or changed type."""
    partition_keys = ["table_root", "day"]
    partitioned_df = layout.filter_date_folders(
        lines_df.filter(layout.IS_NOT_RECEIPT), _DATE_PARTITION_PATTERN
    ).selectExpr("table_root", "substring_index(date_folder, '=', -1) AS day", "body")
    columns_df = stage(
        discover_columns(partitioned_df, partition_keys).select(
            *partition_keys, "column_name", "found_type"
        )
    )
    window_sql = "OVER (PARTITION BY table_root ORDER BY day)"
    adjacent_days_df = (
        columns_df.select(*partition_keys)
        .distinct()
        .selectExpr(
            "*",
            f"lag(day) {window_sql} AS day_before",
            f"lead(day) {window_sql} AS day_after",
        )
    )
    # Emit each column's type twice: as the new type for its partition and the old type for the table's next one.
    unpivot_sql = """stack(2,
        IF(day_before IS NULL, NULL, day), NULL, found_type,
        day_after, found_type, NULL) AS (partition_value, old, new)"""
    return (
        columns_df.filter("column_name IS NOT NULL")
        .join(adjacent_days_df, partition_keys)
        .selectExpr("table_root", "column_name", unpivot_sql)
        .groupBy("table_root", "partition_value", "column_name")
        .agg(expr("max(old) AS old_type"), expr("max(new) AS new_type"))
        .filter("partition_value IS NOT NULL AND NOT old_type <=> new_type")
        .selectExpr(
            "table_root",
            "partition_value",
            "column_name",
            "IF(old_type IS NULL, 'appeared', IF(new_type IS NULL, 'vanished', 'retyped')) AS change_kind",
            "old_type",
            "new_type",
        )
    )


def cluster_files_by_schema(
    lines_df: DataFrame, min_similarity_pct: int = 70
) -> DataFrame:
    """Cluster each raw folder's files, linking those that share at least ``min_similarity_pct`` of their fields.

    Identical field sets are deduplicated first, so Jaccard similarity is only computed between distinct schemas.
    """
    files_df = stage(
        field_names(layout.filter_raw_folders(lines_df))
        .selectExpr("object_key", "raw_folder AS scope", "names")
        .distinct()
        .selectExpr("object_key", "scope", "explode(names) AS name")
        .groupBy("object_key", "scope")
        .agg(expr("sort_array(collect_set(name)) AS members"))
    )
    schemas_df = stage(
        files_df.groupBy("scope", "members").agg(
            expr("min(object_key) AS set_id"), expr("count(*) AS weight")
        )
    )
    clusters_df = cluster_by_jaccard(schemas_df, min_similarity_pct)
    cluster_sizes_df = clusters_df.groupBy("family").agg(
        expr("sum(weight) AS family_files")
    )
    return files_df.join(
        join_summary(clusters_df, cluster_sizes_df, ["family"]), ["scope", "members"]
    ).selectExpr(
        "object_key",
        "scope AS raw_folder",
        "family AS family_key",
        "size(members) AS field_count",
        "family_files",
    )

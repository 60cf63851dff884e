"""Register partitions and validate registered partitions against the lake.

``tables_df`` and ``partitions_df`` are DataFrames of catalog metadata; see :mod:`.client`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeprep import layout
from lakeprep.catalog.client import Catalog
from lakeprep.functions.fields import FILLED_COLUMN_NAMES, record_fields
from lakeprep.functions.keys import (
    with_trailing_slash,
    parent_folder,
    explode_ancestor_folders,
)
from lakeprep.sources.literals import create_local_df
from lakeprep.workspace import stage

TABLE = ["database_name", "table_name"]
PARTITION_KEYS = [*TABLE, "partition_value"]


def register_days(
    catalog: Catalog, database: str, table_name: str, start: date, days: int = 20
) -> DataFrame:
    """Register the ``days`` daily partitions before ``start`` and return their record counts.

    Existing partitions keep their location. Raises if the table is missing or not partitioned.
    """
    table = catalog.get(database, table_name)
    if not table.partition_key:
        raise ValueError(f"{database}.{table_name} is not partitioned")
    partition_values = [
        (start - timedelta(days=offset)).isoformat() for offset in range(days, 0, -1)
    ]
    added_values = catalog.add_partitions(
        table,
        {
            value: f"{table.table_location}{table.partition_key}={value}/"
            for value in partition_values
        },
    )
    partitions = catalog.partitions(table, partition_values)
    counts_df = (
        catalog.record_counts(partitions)
        .groupBy("partition_value")
        .agg(expr("sum(records) AS records"))
    )
    return (
        catalog.partitions_frame(partitions)
        .join(counts_df, "partition_value", "left")
        .select(
            "partition_value",
            "partition_location",
            (~col("partition_value").isin(sorted(added_values))).alias(
                "was_registered"
            ),
            expr("coalesce(records, 0) AS record_count"),
        )
    )


def find_unregistered_folders(
    tables_df: DataFrame, partitions_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Return partition folders that contain data files but are not registered in the catalog."""
    table_roots_df = tables_df.filter(
        "table_location IS NOT NULL AND partition_key IS NOT NULL"
    ).select(
        *TABLE, "partition_key", with_trailing_slash("table_location").alias("folder")
    )
    folder_stats_df = (
        listing_df.filter(layout.IS_DATA_FILE)
        .groupBy(parent_folder().alias("leaf"))
        .agg(expr("count(*) AS files"), expr("sum(size_bytes) AS bytes"))
    )
    return (
        explode_ancestor_folders(folder_stats_df, "leaf")
        .join(table_roots_df, "folder")
        .selectExpr("*", "concat(folder, partition_key, '=') AS start")
        .selectExpr(
            "*",
            "substring_index(substr(leaf, length(start) + 1), '/', 1) AS partition_value",
        )
        .filter("startswith(leaf, start) AND partition_value != ''")
        .groupBy(
            *PARTITION_KEYS,
            expr("concat(start, partition_value, '/') AS partition_location"),
        )
        .agg(expr("sum(files) AS file_count"), expr("sum(bytes) AS total_bytes"))
        .join(partitions_df, PARTITION_KEYS, "left_anti")
    )


def recover_database(catalog: Catalog, database: str) -> DataFrame:
    """Register a database's unregistered partition folders that contain data files."""
    tables = catalog.definitions(database)
    rows = [
        (database, table.table_name, value)
        for table in tables
        for value in catalog.partition_values(table)
    ]
    partitions_df = create_local_df(
        catalog.spark,
        rows,
        "database_name string, table_name string, partition_value string",
    )
    return recover_partitions(catalog, catalog.tables_frame(tables), partitions_df)


def recover_partitions(
    catalog: Catalog, tables_df: DataFrame, partitions_df: DataFrame
) -> DataFrame:
    """Register and return the partitions found by :func:`find_unregistered_folders`."""
    unregistered_df = stage(
        find_unregistered_folders(tables_df, partitions_df, catalog.lake.listing())
    )
    locations_by_table: dict[tuple[str, str], dict[str, str]] = {}
    for row in unregistered_df.toLocalIterator():
        locations_by_table.setdefault((row.database_name, row.table_name), {})[
            row.partition_value
        ] = row.partition_location
    for (database, table_name), partition_locations in locations_by_table.items():
        catalog.add_partitions(catalog.get(database, table_name), partition_locations)
    return unregistered_df


def audit_partitions(
    tables_df: DataFrame, partitions_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Return file statistics per registered partition, flagging any orphaned, outside the table location or empty."""
    partition_folders_df = partitions_df.withColumn(
        "folder", with_trailing_slash("partition_location")
    )
    file_stats_df = (
        explode_ancestor_folders(listing_df.filter(layout.IS_DATA_FILE))
        .join(partition_folders_df, "folder")
        .groupBy(*PARTITION_KEYS)
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("count_if(last_modified > create_time) AS late_files"),
        )
    )
    metric_columns = ["file_count", "total_bytes", "late_files"]
    status_sql = """CASE
        WHEN root IS NULL THEN 'no_table'
        WHEN NOT startswith(folder, root) THEN 'outside'
        WHEN total_bytes = 0 THEN 'empty'
        ELSE 'ok' END"""
    return (
        partition_folders_df.join(
            tables_df.select(
                *TABLE, with_trailing_slash("table_location").alias("root")
            ),
            TABLE,
            "left",
        )
        .join(file_stats_df, PARTITION_KEYS, "left")
        .fillna(0, metric_columns)
        .selectExpr(*PARTITION_KEYS, f"{status_sql} AS verdict", *metric_columns)
    )


def compute_column_completeness(
    tables_df: DataFrame, partitions_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Count the records in each registered partition that populate each of the table's current columns.

    Counts are pre-aggregated by folder and field before the join. A null field name marks the total record count.
    """
    field_counts_df = (
        record_fields(lines_df.filter(layout.IS_NOT_RECEIPT))
        .withColumn("leaf", parent_folder())
        .selectExpr(
            "leaf", f"explode(array_append({FILLED_COLUMN_NAMES}, NULL)) AS name"
        )
        .groupBy("leaf", "name")
        .count()
    )
    table_columns_df = tables_df.selectExpr(
        *TABLE, "array_distinct(array_compact(table_columns.column_name)) AS columns"
    )
    partition_columns_df = partitions_df.join(table_columns_df, TABLE).withColumn(
        "folder", with_trailing_slash("partition_location")
    )
    return (
        explode_ancestor_folders(field_counts_df, "leaf")
        .join(partition_columns_df, "folder")
        .selectExpr(
            "*",
            "explode(filter(columns, known -> name IS NULL OR lower(known) = name)) AS column_name",
        )
        .groupBy(*PARTITION_KEYS, "column_name")
        .agg(
            expr("sum(IF(name IS NULL, count, 0)) AS record_count"),
            expr("sum(IF(name IS NULL, 0, count)) AS filled_count"),
        )
    )

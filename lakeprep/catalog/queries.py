"""Catalog jobs. Each runs against the snapshot in ``data_dir`` using its own isolated databases."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeprep import layout
from lakeprep.catalog import (
    boundaries,
    crawl,
    extracts,
    mismatches,
    nested,
    partitions,
    refresh,
    statistics,
)
from lakeprep.catalog.client import Catalog, MissingTableError, TableDefinition
from lakeprep.functions.sql import literal
from lakeprep.reporting import log
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import Snapshot
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import leaves_only_its_result, register_scratch_cleanup

CRAWLED_APPLICATION = "lpw"


def _restore_catalog(
    lake: ObjectStore,
    tables: DataFrame | None = None,
    partitions_df: DataFrame | None = None,
) -> Catalog:
    """Restore tables and partitions into a uniquely prefixed catalog that is dropped on scratch cleanup."""
    catalog = Catalog(lake, prefix=f"trial_{uuid.uuid4().hex[:12]}_")

    def drop_databases() -> None:
        for (database,) in lake.spark.sql(
            f"SHOW DATABASES LIKE '{catalog.prefix}*'"
        ).collect():
            lake.spark.sql(f"DROP DATABASE {database} CASCADE")

    register_scratch_cleanup(drop_databases)
    locations_by_table: dict[tuple[str, str], dict[str, str]] = {}
    for row in partitions_df.toLocalIterator() if partitions_df is not None else ():
        locations_by_table.setdefault((row.database_name, row.table_name), {})[
            row.partition_value
        ] = row.partition_location
    for row in (
        tables.filter("table_location IS NOT NULL").collect()
        if tables is not None
        else ()
    ):
        table = TableDefinition.from_row(row)
        catalog.create_table(table)
        if table.partition_key:
            catalog.add_partitions(
                table,
                locations_by_table.get((table.database_name, table.table_name), {}),
            )
    return catalog


def _get_raw_tables(snapshot: Snapshot) -> DataFrame:
    return snapshot.table("catalog_tables").filter(
        f"database_name = '{layout.RAW_DATABASE}'"
    )


@leaves_only_its_result
def crawl_app_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the application's tables and return their columns after merging in new ones."""
    snapshot = Snapshot(spark, data_dir)
    existing_tables_df = _get_raw_tables(snapshot)
    catalog = _restore_catalog(snapshot.lines_store("lake_lines"), existing_tables_df)
    crawled_df = crawl.crawl_application(catalog, CRAWLED_APPLICATION)
    return crawl.compare_with_catalog(crawled_df, existing_tables_df).selectExpr(
        "table_name",
        "column_name",
        "IF(outcome = 'added', found_type, old_type) AS data_type",
        "found_type",
        "outcome = 'added' AS is_new",
    )


@leaves_only_its_result
def crawl_raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw folders and report the changes to their table definitions."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    existing_tables_df = _get_raw_tables(snapshot)
    crawled_df = crawl.crawl_raw_folders(
        _restore_catalog(snapshot.lines_store("lake_lines"), existing_tables_df)
    )
    return crawl.compare_with_catalog(crawled_df, existing_tables_df).withColumnRenamed(
        "found_type", "new_type"
    )


@leaves_only_its_result
def crawl_nested_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in the lake and delivery records with its nested catalog type."""
    snapshot = Snapshot(spark, data_dir)
    catalog = _restore_catalog(
        snapshot.lines_store("lake_lines"), _get_raw_tables(snapshot)
    )
    return nested.crawl_nested(
        catalog, snapshot.lines_store("profile_lines"), CRAWLED_APPLICATION
    )


@leaves_only_its_result
def crawl_published_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, types and daily column completeness of the published CSV extracts."""
    snapshot = Snapshot(spark, data_dir)
    return extracts.crawl_extracts(
        _restore_catalog(snapshot.lines_store("extract_lines"))
    )


def crawl_table_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lake's folders as tables or partitions."""
    snapshot = Snapshot(spark, data_dir)
    return boundaries.find_table_boundaries(
        snapshot.table("lake_objects"), snapshot.table("lake_lines")
    )


def crawl_sampled_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw folder's columns from a sample of up to 400 files."""
    return statistics.infer_sampled_schema(
        Snapshot(spark, data_dir).table("lake_lines")
    )


def approx_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the raw tables' string columns."""
    return statistics.compute_text_column_statistics(
        Snapshot(spark, data_dir).table("lake_lines")
    )


def catalog_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in lake files that are incompatible with their catalog column type."""
    snapshot = Snapshot(spark, data_dir)
    return mismatches.find_type_mismatches(
        snapshot.table("catalog_tables"), snapshot.table("lake_lines")
    )


@leaves_only_its_result
def vendor_to_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawled application's pending syncs and return record counts per partition."""
    snapshot = Snapshot(spark, data_dir, on_demand=True)
    catalog = _restore_catalog(snapshot.lake_store(whole=True))
    existing_partitions_df = snapshot.table("catalog_partitions").selectExpr(
        *partitions.PARTITION_KEYS, "TRUE AS known"
    )
    return (
        refresh.refresh_application(
            snapshot.vendor_store(listed=False), catalog, CRAWLED_APPLICATION
        )
        .join(existing_partitions_df, partitions.PARTITION_KEYS, "left")
        .selectExpr(
            "table_name",
            "partition_value AS datenum",
            "record_count",
            "copied_count",
            "known IS NOT NULL AS was_registered",
        )
    )


@leaves_only_its_result
def partition_range_register(
    spark: SparkSession,
    data_dir: str,
    database: str = "eventbus",
    table: str = "household_job_updated",
    start: date = date(2019, 12, 10),
) -> DataFrame:
    """Register the 20 daily partitions before ``start`` and return record counts; empty if the table is missing."""
    snapshot = Snapshot(spark, data_dir)
    table_filter = (
        f"database_name = {literal(database)} AND table_name = {literal(table)}"
    )
    definition_df = (
        snapshot.table("catalog_tables")
        .filter(table_filter)
        .fillna({"partition_key": "date"})
    )
    partitions_df = snapshot.table("catalog_partitions").filter(table_filter)
    lake = snapshot.lines_store("lake_lines")
    try:
        return partitions.register_days(
            _restore_catalog(lake, definition_df, partitions_df), database, table, start
        )
    except MissingTableError as error:
        log.error("%s", error)
        schema = "partition_value string, partition_location string, was_registered boolean, record_count bigint"
        return create_local_df(spark, [], schema)


@leaves_only_its_result
def partition_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the date partitions missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    tables_df = snapshot.table("catalog_tables")
    partitions_df = snapshot.table("catalog_partitions")
    catalog = _restore_catalog(
        snapshot.store("lake", snapshot.table("lake_objects")), tables_df, partitions_df
    )
    return partitions.recover_partitions(catalog, tables_df, partitions_df)


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit status of every registered partition."""
    input_dfs = map(
        Snapshot(spark, data_dir).table,
        ("catalog_tables", "catalog_partitions", "lake_objects"),
    )
    return partitions.audit_partitions(*input_dfs)


def partition_schema_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered partition's column completeness against its table's current schema."""
    snapshot = Snapshot(spark, data_dir)
    tables_df = snapshot.table("catalog_tables")
    partitions_df = snapshot.table("catalog_partitions")
    return partitions.compute_column_completeness(
        tables_df, partitions_df, snapshot.table("lake_lines")
    )

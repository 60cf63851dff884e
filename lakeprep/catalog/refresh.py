"""Daily pipeline from the vendor's store to queryable catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from lakeprep import layout
from lakeprep.catalog.client import Catalog
from lakeprep.catalog.crawl import (
    PARTITION_KEY,
    list_application_files,
    crawl_application_files,
)
from lakeprep.plans import syncs as plans
from lakeprep.sinks.tables import VersionedTable
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.store import ObjectStore
from lakeprep.syncs.copying import copy_and_mark_done
from lakeprep.syncs.ledger import get_pending_syncs
from lakeprep.workspace import stage

STATE_FOLDER = "crawl_state/"

_PARTITION = ["table_name", "partition_value"]
_STATE_SCHEMA = (
    "table_name string, partition_value string, signature bigint, record_count bigint"
)


def refresh_application(
    vendor: ObjectStore,
    catalog: Catalog,
    application: str,
    database: str = layout.RAW_DATABASE,
) -> DataFrame:
    """Copy an application's pending syncs, crawl its folder, and count each partition's records.

    ``copied_count`` is the number of records copied by this run. A state table in the lake stores each
    partition's record count and a hash of its file metadata, so only changed or unregistered partitions
    are read. State is written last, so restarting after any step produces the same lake and catalog.
    """
    lake = catalog.lake
    copied_df = _copy_pending(vendor, lake, application)
    state_table = VersionedTable(
        lake.spark,
        lake.files.folder_uri(f"{STATE_FOLDER}{database}/{application}/"),
        _STATE_SCHEMA,
    )
    partition_value_sql = (
        f"regexp_extract(rest, '^{PARTITION_KEY}=([^/]+)/', 1) AS partition_value"
    )
    files_df = list_application_files(lake, application).selectExpr(
        "*", partition_value_sql
    )
    signature = expr(
        "bit_xor(xxhash64(object_key, last_modified, size_bytes)) AS signature"
    )
    previous_state_df = state_table.read().join(
        _get_registered_partitions(catalog, database), _PARTITION
    )
    partitions_df = stage(
        files_df.groupBy(*_PARTITION)
        .agg(signature)
        .join(previous_state_df, [*_PARTITION, "signature"], "left")
    )

    changed_df = partitions_df.filter("record_count IS NULL")
    crawl_application_files(
        catalog,
        application,
        files_df.join(changed_df, _PARTITION, "left_semi"),
        database,
    )
    counts_df = stage(
        partitions_df.join(
            _count(catalog, database, changed_df, copied_df), _PARTITION, "left"
        ).selectExpr(
            *_PARTITION,
            "signature",
            "coalesce(record_count, records, 0) AS record_count",
            "coalesce(new_records, 0) AS copied_count",
        )
    )
    state_table.replace(counts_df)
    return counts_df.filter("record_count > 0").select(
        lit(database).alias("database_name"),
        *_PARTITION,
        "record_count",
        "copied_count",
    )


def _copy_pending(
    vendor: ObjectStore, lake: ObjectStore, application: str
) -> DataFrame:
    pending_df = get_pending_syncs(vendor, lake)
    syncs_df = pending_df.filter(col("application") == application).select(
        "sync_id", "application", "datenum"
    )
    copy_results_df, _ = copy_and_mark_done(
        vendor,
        lake,
        syncs_df,
        plans.plan_table_folders(vendor.listing_of(syncs_df, "sync_id"), syncs_df),
    )
    return copy_results_df.filter("kept AND error IS NULL").selectExpr(
        "target_key AS object_key", "TRUE AS is_new"
    )


def _get_registered_partitions(catalog: Catalog, database: str) -> DataFrame:
    """Return the registered partitions, plus an empty value per table for its unpartitioned files."""
    tables = catalog.definitions(database)
    rows = [
        (table.table_name, value)
        for table in tables
        for value in {"", *catalog.partition_values(table)}
    ]
    return create_local_df(
        catalog.spark, rows, "table_name string, partition_value string"
    )


def _count(
    catalog: Catalog, database: str, partitions_df: DataFrame, copied_df: DataFrame
) -> DataFrame:
    registered_partitions = []
    for table_name, partition_values in (
        partitions_df.groupBy("table_name")
        .agg(collect_set("partition_value"))
        .collect()
    ):
        if table := catalog.find(database, table_name):
            registered_partitions += catalog.partitions(table, set(partition_values))
    return (
        catalog.record_counts(registered_partitions)
        .filter(layout.IS_NOT_RECEIPT)
        .join(copied_df, "object_key", "left")
        .groupBy(*_PARTITION)
        .agg(
            expr("sum(records) AS records"),
            expr("sum(IF(is_new, records, 0)) AS new_records"),
        )
    )

"""Classify sync manifests by application and detect schema changes in their declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.dates import datenum_before
from lakeprep.functions.records import with_json_fields
from lakeprep.operators.ordering import with_previous_row
from lakeprep.sinks.tables import save_table
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage

# A manifest does not name its application, so it is inferred from the column counts of (pageviews, users).
APPLICATION_BY_COLUMN_COUNTS = {(39, 9): "fpt", (33, 13): "main", (33, 6): "lpw"}

VERDICT_COLUMNS = (
    "sync_id",
    "datenum",
    "pageviews_columns",
    "users_columns",
    "application",
    "verdict",
)


def classify_manifests(manifests: DataFrame) -> DataFrame:
    """Classify each manifest in a DataFrame of documents with ``object_key``, ``last_modified`` and ``body``.

    Return one row per manifest with ``VERDICT_COLUMNS``, ``last_modified`` and the declared ``tables``. The verdict
    is ``unreadable``, ``missing_table``, ``unknown_counts`` or ``ok``; only ``ok`` rows have an application.
    """

    def build_column_count_expr(table: str) -> str:
        entry_expr = f"get(filter(tables, entry -> entry.name = '{table}'), 0)"
        return f"array_size({entry_expr}.columns) AS {table}_columns"

    when_clauses = " ".join(
        f"WHEN pageviews_columns = {pageviews_count} AND users_columns = {users_count} THEN '{application}'"
        for (
            pageviews_count,
            users_count,
        ), application in APPLICATION_BY_COLUMN_COUNTS.items()
    )
    verdict_expr = """CASE
        WHEN NOT is_record THEN 'unreadable'
        WHEN pageviews_columns IS NULL OR users_columns IS NULL THEN 'missing_table'
        WHEN application IS NULL THEN 'unknown_counts'
        ELSE 'ok' END"""
    schema = "tables array<struct<name: string, columns: array<string>>>"
    return (
        with_json_fields(layout.MANIFEST.select(manifests), schema)
        .selectExpr(
            "*", build_column_count_expr("pageviews"), build_column_count_expr("users")
        )
        .withColumns(
            {
                "application": expr(f"CASE {when_clauses} END"),
                "datenum": datenum_before("last_modified"),
            }
        )
        .withColumn("verdict", expr(verdict_expr))
        .select(*VERDICT_COLUMNS, "last_modified", "tables")
    )


def get_recognised_syncs(manifests: DataFrame) -> DataFrame:
    """Return the ``sync_id`` and ``application`` of the syncs that match a classification rule."""
    return (
        classify_manifests(manifests)
        .filter("verdict = 'ok'")
        .select("sync_id", "application")
    )


def read_manifests(vendor: ObjectStore) -> DataFrame:
    """Read each vendor manifest as one document, with its object key and modification time."""
    return vendor.with_bodies(
        vendor.listing(layout.MANIFEST.prefix).filter(layout.MANIFEST.matches())
    )


def classify_store(vendor: ObjectStore, quarantine_path: str) -> DataFrame:
    """Classify all vendor manifests and overwrite the quarantine table with those that are not ``ok``."""
    verdicts = stage(
        classify_manifests(read_manifests(vendor)).select(*VERDICT_COLUMNS)
    )
    save_table(verdicts.filter("verdict != 'ok'"), quarantine_path)
    return verdicts


def get_declared_columns(syncs: DataFrame) -> DataFrame:
    """Return the distinct ``columns`` of each table in classified ``syncs``, using its first manifest entry."""
    first_entries = "filter(tables, (entry, place) -> array_position(tables.name, entry.name) = place + 1)"
    return (
        syncs.selectExpr(
            "application",
            "sync_id",
            "last_modified",
            f"inline({first_entries}) AS (table_name, columns)",
        )
        .filter("columns IS NOT NULL")
        .withColumn("columns", expr("array_distinct(array_compact(columns))"))
    )


def detect_column_changes(manifests: DataFrame) -> DataFrame:
    """Return the columns added to or removed from each table since the application's previous sync."""
    declared = get_declared_columns(
        stage(classify_manifests(manifests).filter("verdict = 'ok'"))
    )
    versions = with_previous_row(
        declared,
        ["application", "table_name"],
        ["last_modified", "sync_id"],
        ["columns"],
    )
    schema_diff_expr = """stack(2,
        'added', array_except(columns, previous.columns),
        'removed', array_except(previous.columns, columns)) AS (change_kind, names)"""
    return (
        versions.filter("columns != previous.columns")
        .selectExpr("*", schema_diff_expr)
        .selectExpr(
            "sync_id",
            "table_name",
            "explode(names) AS column_name",
            "application",
            "previous.sync_id AS previous_sync_id",
            "change_kind",
        )
    )

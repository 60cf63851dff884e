"""Crawlers that infer the schemas of lake folders and sync them to the catalog.

Spark infers the schemas of all folders in a single pass over the data. Only the aggregated result,
one row per table and column, is used to generate DDL statements.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.catalog.client import Catalog, TableDefinition
from lakeprep.functions.fields import discover_columns
from lakeprep.functions.keys import KeyPattern
from lakeprep.functions.sql import literal
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage

PARTITION_KEY = "datenum"
MAX_FIELDS = 100_000
_TABLE = ("table_name", "table_location")


def crawl_application(
    catalog: Catalog, application: str, database: str = layout.RAW_DATABASE
) -> DataFrame:
    """Register each of an application's folders as a prefixed table, and return the inferred columns.

    New columns are added to existing tables. Existing columns are never dropped and keep their types.
    """
    return crawl_application_files(
        catalog,
        application,
        list_application_files(catalog.lake, application),
        database,
    )


def crawl_application_files(
    catalog: Catalog, application: str, files: DataFrame, database: str
) -> DataFrame:
    """Like :func:`crawl_application`, but read only the given ``files``."""
    lines = catalog.lake.lines_of(files)
    return _crawl(
        catalog,
        database,
        filter_application_tables(lines, application),
        catalog.add_columns,
    )


def list_application_files(lake: ObjectStore, application: str) -> DataFrame:
    """List an application's current data files and the table each belongs to."""
    files = lake.live_listing(layout.APPLICATION_FOLDER.format(application=application))
    return filter_application_tables(files, application)


def filter_application_tables(df: DataFrame, application: str) -> DataFrame:
    """Filter to an application's data files, adding ``table_name``, ``table_location`` and the key suffix ``rest``."""
    root = layout.APPLICATION_FOLDER.format(application=application)
    prefix = layout.APPLICATION_TABLE_PREFIX.format(application=application)
    return (
        KeyPattern(f"{root}<folder>/<rest...>")
        .select(df.filter(layout.IS_NOT_RECEIPT))
        .selectExpr(
            "* EXCEPT (folder)",
            f"concat({literal(prefix)}, folder) AS table_name",
            f"concat({literal(root)}, folder, '/') AS table_location",
        )
    )


def filter_raw_tables(df: DataFrame) -> DataFrame:
    """Filter to rows under the raw folders, adding ``table_name`` and ``table_location``."""
    return layout.filter_raw_folders(df).selectExpr(
        "*",
        "replace(raw_folder, '-', '_') AS table_name",
        "concat(raw_folder, '/') AS table_location",
    )


def collect_schema(inferred_fields: DataFrame) -> list[Row]:
    """Collect the inferred schema rows to the driver, raising ``ValueError`` if they exceed ``MAX_FIELDS``.

    Without the limit, records that use IDs as field names would produce an unbounded schema.
    """
    rows = inferred_fields.take(MAX_FIELDS + 1)
    if len(rows) > MAX_FIELDS:
        raise ValueError(
            f"The crawl found more than {MAX_FIELDS} fields; do records use ids as field names?"
        )
    return rows


def crawl_raw_folders(
    catalog: Catalog, database: str = layout.RAW_DATABASE
) -> DataFrame:
    """Register each raw folder as a table, replacing any existing schema, and return the inferred columns."""
    lines = filter_raw_tables(catalog.lake.read_lines(layout.RAW_FOLDERS))
    return _crawl(catalog, database, lines, catalog.replace_columns)


def _crawl(
    catalog: Catalog,
    database: str,
    lines: DataFrame,
    update_columns: Callable[[TableDefinition, Mapping[str, str]], None],
) -> DataFrame:
    inferred_columns = stage(discover_columns(lines.select(*_TABLE, "body"), _TABLE))
    columns_by_table: dict[tuple[str, str], dict[str, str]] = {}
    for row in collect_schema(inferred_columns):
        columns = columns_by_table.setdefault((row.table_name, row.table_location), {})
        if row.column_name is not None:
            columns[row.column_name] = row.found_type
    for (name, location), unsorted_columns in columns_by_table.items():
        columns = dict(sorted(unsorted_columns.items()))
        if table := catalog.find(database, name):
            update_columns(table, columns)
        else:
            table = TableDefinition(
                database, name, location, partition_key=PARTITION_KEY, columns=columns
            )
            catalog.create_table(table)
        register_partition_folders(catalog, table, location)
    return inferred_columns


def register_partition_folders(
    catalog: Catalog, table: TableDefinition, location: str
) -> None:
    """Register the Hive-style ``<partition key>=<value>`` subfolders of ``location`` as partitions."""
    if table.partition_key:
        prefix = f"{location}{table.partition_key}="
        folders = [
            folder
            for folder in catalog.lake.files.subfolders(location)
            if folder.startswith(prefix)
        ]
        catalog.add_partitions(
            table,
            {
                value: folder
                for folder in folders
                if (value := folder[len(prefix) : -1])
            },
        )


def compare_with_catalog(
    inferred_columns: DataFrame,
    old_tables: DataFrame,
    database: str = layout.RAW_DATABASE,
) -> DataFrame:
    """Diff each crawled table's inferred columns against its previous definition, reporting ``old_type``.

    ``outcome`` is ``added``, ``dropped`` (not found by the crawl), ``retyped`` or ``same``.
    """
    old_columns = (
        old_tables.filter(f"database_name = {literal(database)}")
        .join(inferred_columns, "table_name", "left_semi")
        .selectExpr("table_name", "posexplode(table_columns) AS (place, entry)")
        .filter("entry.column_name IS NOT NULL")
        .groupBy("table_name", "entry.column_name")
        .agg(
            expr("min_by(entry.data_type, place) AS old_type"),
            expr("min(place) AS old_place"),
        )
    )
    outcome_sql = """CASE
        WHEN old_place IS NULL THEN 'added'
        WHEN found_type IS NULL THEN 'dropped'
        WHEN found_type = old_type THEN 'same'
        ELSE 'retyped' END"""
    return (
        inferred_columns.filter("column_name IS NOT NULL")
        .join(old_columns, ["table_name", "column_name"], "full")
        .selectExpr(
            "table_name",
            "column_name",
            "old_type",
            "found_type",
            f"{outcome_sql} AS outcome",
            "coalesce(has_conflict, FALSE) AS has_conflict",
            "coalesce(filled_count, 0) AS filled_count",
        )
    )

"""Spark catalog client for external tables backed by object store folders."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, field, replace
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lakeprep.functions.keys import with_trailing_slash, explode_ancestor_folders
from lakeprep.functions.records import with_record_flag
from lakeprep.functions.sql import identifier, literal
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.paths import batched_listing, escape_glob
from lakeprep.sources.store import ObjectStore

TABLES_SCHEMA = (
    "database_name string, table_name string, table_location string, input_format string, "
    "output_format string, serde_name string, partition_key string, "
    "table_columns array<struct<column_name: string, data_type: string>>"
)
PARTITIONS_SCHEMA = "database_name string, table_name string, partition_value string, partition_location string"

# Maps catalog types to Spark types. Values nested in structs and arrays are kept as JSON strings.
_SPARK_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "struct": "map<string, string>",
    "array": "array<string>",
}
_FILE_FORMATS = ("json", "parquet", "orc", "csv")
_PROPERTY_PREFIX = "lakeprep."
_PROPERTY_FIELDS = (
    "database_name",
    "table_name",
    "table_location",
    "input_format",
    "output_format",
    "serde_name",
)
# Spark requires at least one data column, so tables with no known columns get the corrupt record column.
_PLACEHOLDER_COLUMN = "_corrupt_record"
_PARTITIONS_PER_STATEMENT = 500
_PARALLEL_LOOKUPS = 8
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
_STAGING_PREFIX = "lakeprep_draft_"


class MissingTableError(LookupError):
    """Raised when the catalog has no file-based table with the requested name."""


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table. ``table_location`` is an object key in the lake.

    Multiple partition keys are slash-separated, as are the corresponding partition values.
    """

    database_name: str
    table_name: str
    table_location: str
    input_format: str | None = None
    output_format: str | None = None
    serde_name: str | None = "json"
    partition_key: str | None = None
    columns: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> TableDefinition:
        """Build a definition from a ``TABLES_SCHEMA`` row, keeping the first of any duplicate column names."""
        values = row.asDict()
        columns: dict[str, str] = {}
        for entry in values.pop("table_columns") or []:
            if entry and entry.column_name is not None:
                columns.setdefault(entry.column_name.lower(), entry.data_type)
        return cls(**values, columns=columns)

    @property
    def file_format(self) -> str:
        """The Spark data source format used to read the table's files."""
        return next(
            (name for name in _FILE_FORMATS if name in (self.serde_name or "").lower()),
            "json",
        )

    @property
    def partition_keys(self) -> list[str]:
        """The partition column names."""
        return self.partition_key.split("/") if self.partition_key else []

    def data_columns(self, columns: Mapping[str, str]) -> dict[str, str]:
        """Return ``columns`` without the partition columns."""
        keys = {key.lower() for key in self.partition_keys}
        return {
            name: data_type
            for name, data_type in columns.items()
            if name.lower() not in keys
        }


class Partition(NamedTuple):
    """A registered partition. ``partition_location`` is an object key in the lake."""

    database_name: str
    table_name: str
    partition_value: str
    partition_location: str


class Catalog:
    """Creates, alters and reads tables backed by ``lake``. Data files are never modified.

    ``prefix`` is prepended to database names to isolate environments and trial runs.
    """

    def __init__(self, lake: ObjectStore, prefix: str = "") -> None:
        self.lake = lake
        self.spark = lake.spark
        self.prefix = prefix
        self._databases: set[str] = set()
        # Cache partition locations, since Spark can only look them up one at a time.
        self._locations: dict[tuple[str, str], str] = {}

    def sql_name(self, database: str, table: str) -> str:
        """Return the table's qualified name for use in Spark SQL."""
        return f"{self._database(database)}.{sanitize_name(table)}"

    def find(self, database: str, table: str) -> TableDefinition | None:
        """Return the table definition, or None if no such file-based table exists."""
        name = self.sql_name(database, table)
        exists = self.spark.catalog.tableExists(name) or self._finish_redefinition(
            database, table
        )
        metadata = self._describe(name) if exists else {}
        if "location" not in metadata:
            return None
        keys = metadata.get("partition_columns", [])
        key = "/".join(keys) or None
        columns = {
            column["name"].lower(): column["type"]["name"].replace("map", "struct")
            for column in metadata["columns"]
            if column["name"] not in (*keys, _PLACEHOLDER_COLUMN)
        }
        location = self.lake.folder_key(metadata["location"])
        definition = TableDefinition(
            database,
            table,
            location,
            serde_name=metadata.get("provider"),
            partition_key=key,
            columns=columns,
        )
        properties = metadata.get("table_properties", {})
        if f"{_PROPERTY_PREFIX}table_name" not in properties:
            return definition
        return replace(
            definition,
            **{
                attr: properties.get(_PROPERTY_PREFIX + attr)
                for attr in _PROPERTY_FIELDS
            },
        )

    def get(self, database: str, table: str) -> TableDefinition:
        """Return the table definition, or raise :class:`MissingTableError` if it is not found."""
        if definition := self.find(database, table):
            return definition
        raise MissingTableError(
            f"The catalog has no table {database}.{table} with a location"
        )

    def definitions(self, database: str) -> list[TableDefinition]:
        """Return the definitions of all file-based tables in a database."""
        if not self.spark.catalog.databaseExists(self._database(database)):
            return []
        rows = self.spark.sql(f"SHOW TABLES IN {self._database(database)}").collect()
        names = {
            row.tableName.removeprefix(_STAGING_PREFIX)
            for row in rows
            if not row.isTemporary
        }
        return list(filter(None, (self.find(database, name) for name in sorted(names))))

    def tables_frame(self, definitions: Iterable[TableDefinition]) -> DataFrame:
        """Convert table definitions to a DataFrame with ``TABLES_SCHEMA``."""
        rows = [
            (*astuple(definition)[:-1], list(definition.columns.items()))
            for definition in definitions
        ]
        return create_local_df(self.spark, rows, TABLES_SCHEMA)

    def partitions_frame(self, partitions: Iterable[Partition]) -> DataFrame:
        """Convert partitions to a DataFrame with ``PARTITIONS_SCHEMA``."""
        return create_local_df(self.spark, partitions, PARTITIONS_SCHEMA)

    def create_database(self, database: str) -> None:
        """Create a database if it does not exist."""
        if database not in self._databases:
            location = self._uri(f"databases/{sanitize_name(database)}/")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database(database)} LOCATION {location}"
            )
            self._databases.add(database)

    def create_table(
        self, table: TableDefinition, like: TableDefinition | None = None
    ) -> None:
        """Create the table and its database if they do not exist, copying the exact schema of ``like`` if given."""
        self._create(
            self._name(table),
            table,
            (
                f"LIKE {self._name(like)}"
                if like
                else _table_spec_sql(table, _build_schema(table))
            ),
        )

    def define_table(
        self, table: TableDefinition, schema: StructType
    ) -> TableDefinition:
        """Create or update the table to have exactly the columns in ``schema``, and return its definition.

        An existing table keeps its location, format and partitions. Spark cannot drop a column or change
        its type in a file-based table, so a complete staging table is built first and then swapped in.
        """
        existing = self.find(table.database_name, table.table_name)
        table, name = existing or table, self._name(table)
        if not existing:
            self._create(name, table, _table_spec_sql(table, schema))
        elif _table_spec_sql(table, self.spark.table(name).schema) != _table_spec_sql(
            table, schema
        ):
            if self._describe(name)["type"] != "EXTERNAL":
                raise ValueError(
                    f"{name} is not external, so redefining it would delete its files"
                )
            staging_name = self._draft_name(table.database_name, table.table_name)
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
            self._create(staging_name, table, _table_spec_sql(table, schema))
            self._register(
                staging_name,
                table,
                {value: location for *_, value, location in self.partitions(table)},
            )
            self.spark.sql(f"DROP TABLE {name}")
            self._finish_redefinition(table.database_name, table.table_name)
        return self.get(table.database_name, table.table_name)

    def add_columns(self, table: TableDefinition, columns: Mapping[str, str]) -> None:
        """Append any ``columns`` missing from the table. They are read as null from older files."""
        missing = {
            name: dtype
            for name, dtype in table.data_columns(columns).items()
            if name not in table.columns
        }
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD COLUMNS ({_column_list_sql(missing)})"
            )

    def replace_columns(
        self, table: TableDefinition, columns: Mapping[str, str]
    ) -> None:
        """Replace the table's columns with ``columns``, preserving partitions and the order of retained columns."""
        target_columns = table.data_columns(columns)
        if target_columns != table.columns:
            ordered = {
                name: target_columns[name]
                for name in table.columns
                if name in target_columns
            } | target_columns
            self.define_table(table, _build_schema(replace(table, columns=ordered)))

    def partition_values(self, table: TableDefinition) -> set[str]:
        """Return the table's registered partition values."""
        if not table.partition_key:
            return set()
        rows = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        return {unquote(re.sub("(?<![^/])[^=]*=", "", row.partition)) for row in rows}

    def partitions(
        self, table: TableDefinition, values: Collection[str] | None = None
    ) -> list[Partition]:
        """Return the table's registered partitions, optionally filtered to ``values``."""
        selected = sorted(
            value
            for value in self.partition_values(table)
            if values is None or value in values
        )
        with ThreadPoolExecutor(_PARALLEL_LOOKUPS) as pool:
            locations = pool.map(lambda value: self._location(table, value), selected)
            return [
                Partition(table.database_name, table.table_name, *pair)
                for pair in zip(selected, locations)
            ]

    def add_partitions(
        self, table: TableDefinition, locations: Mapping[str, str]
    ) -> set[str]:
        """Register the partitions in ``locations`` that do not exist yet, and return their values."""
        existing_values = self.partition_values(table) if locations else ()
        new_locations = {
            value: location
            for value, location in locations.items()
            if value not in existing_values
        }
        self._register(self._name(table), table, new_locations)
        self._locations.update(
            {
                (self._name(table), value): location
                for value, location in new_locations.items()
            }
        )
        return set(new_locations)

    def record_counts(self, partitions: Collection[Partition]) -> DataFrame:
        """Return the ``records`` count per file (``object_key``) in registered partitions, with partition metadata.

        Files are read in their table's format. Unlike ``spark.table``, this includes partition subfolders,
        where retried uploads are stored, and counts a JSON line only if it is a single object.
        """
        tables = {
            table_key: self.get(*table_key)
            for table_key in {partition[:2] for partition in partitions}
        }
        json_partitions = [
            partition
            for partition in partitions
            if tables[partition[:2]].file_format == "json"
        ]
        lines = self.lake.read_lines(
            [_partition_folder(partition) for partition in json_partitions]
        )
        counts = self._per_file(
            with_record_flag(lines).filter("is_record"), json_partitions
        )
        for table_key, table in tables.items():
            table_partitions = [
                partition for partition in partitions if partition[:2] == table_key
            ]
            if table.file_format != "json" and (
                folders := self.lake.files.existing(
                    sorted(set(map(_partition_folder, table_partitions)))
                )
            ):
                paths = [
                    escape_glob(self.lake.files.folder_uri(folder))
                    for folder in folders
                ]
                schema = (
                    self.spark.table(self._name(table))
                    .drop(*table.partition_keys)
                    .schema
                )
                options = (
                    self._describe(self._name(table)).get("storage_properties", {})
                    | _RECURSIVE_LOOKUP_OPTIONS
                )
                with batched_listing(self.spark):
                    records = self.spark.read.options(**options).load(
                        paths, table.file_format, schema
                    )
                counts = counts.union(
                    self._per_file(
                        records.select(self.lake.object_key()), table_partitions
                    )
                )
        return counts

    def _per_file(
        self, records: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        partitions_df = self.partitions_frame(partitions).withColumn(
            "folder", with_trailing_slash("partition_location")
        )
        counts = records.groupBy("object_key").agg(count("*").alias("records"))
        return explode_ancestor_folders(counts).join(partitions_df, "folder")

    def _create(self, name: str, table: TableDefinition, spec_sql: str) -> None:
        self.create_database(table.database_name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {spec_sql} "
            f"LOCATION {self._uri(table.table_location)} TBLPROPERTIES ({_table_properties_sql(table)})"
        )

    def _register(
        self, name: str, table: TableDefinition, locations: Mapping[str, str]
    ) -> None:
        for batch in batched(sorted(locations), _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"{_partition_spec_sql(table, value)} LOCATION {self._uri(locations[value])}"
                for value in batch
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _draft_name(self, database: str, table: str) -> str:
        return self.sql_name(database, _STAGING_PREFIX + sanitize_name(table))

    def _finish_redefinition(self, database: str, table: str) -> bool:
        """Promote a dropped table's staging table, if any. The original is only dropped once staging is complete."""
        staging_name = self._draft_name(database, table)
        if staging_exists := self.spark.catalog.tableExists(staging_name):
            self.spark.sql(
                f"ALTER TABLE {staging_name} RENAME TO {self.sql_name(database, table)}"
            )
        return staging_exists

    def _database(self, database: str) -> str:
        return sanitize_name(self.prefix + database)

    def _name(self, table: TableDefinition) -> str:
        return self.sql_name(table.database_name, table.table_name)

    def _uri(self, location: str) -> str:
        """Return the location URI as a SQL literal. Lake folders are created here, as the catalog is slower at it."""
        if _is_uri(location):
            return literal(location)
        self.lake.files.make_folder(location)
        return literal(self.lake.files.folder_uri(location))

    def _describe(self, target: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {target} AS JSON").collect()[0][0]
        )

    def _location(self, table: TableDefinition, value: str) -> str:
        cache_key = (self._name(table), value)
        if cache_key not in self._locations:
            metadata = self._describe(
                f"{self._name(table)} {_partition_spec_sql(table, value)}"
            )
            self._locations[cache_key] = self.lake.folder_key(metadata["location"])
        return self._locations[cache_key]


def _is_uri(location: str) -> bool:
    return re.match(r"[a-z][a-z0-9]*:/", location) is not None


def sanitize_name(name: str) -> str:
    """Convert a name to a valid lowercase Spark identifier. Changed names get a hash suffix to avoid collisions."""
    sanitized = re.sub("[^a-z0-9_]", "_", name.lower())
    return (
        sanitized
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def _partition_folder(partition: Partition) -> str:
    return partition.partition_location.removesuffix("/") + "/"


def _build_schema(table: TableDefinition) -> StructType:
    return StructType.fromDDL(f"struct<{_column_list_sql(table.columns)}>")


def _table_spec_sql(table: TableDefinition, schema: StructType) -> str:
    fields = list(table.data_columns({field.name: field for field in schema}).values())
    columns_ddl = (
        StructType(fields).toDDL() if fields else f"{_PLACEHOLDER_COLUMN} STRING"
    )
    if table.partition_key:
        partition_ddl = ", ".join(
            f"{identifier(key)} string" for key in table.partition_keys
        )
        return f"({columns_ddl}) USING {table.file_format} PARTITIONED BY ({partition_ddl})"
    # Without this option, Spark would infer partitions from subfolder names.
    return f"({columns_ddl}) USING {table.file_format} OPTIONS (recursiveFileLookup 'true')"


def _table_properties_sql(table: TableDefinition) -> str:
    properties = {
        _PROPERTY_PREFIX + name: getattr(table, name) for name in _PROPERTY_FIELDS
    }
    return ", ".join(
        f"{literal(name)} = {literal(value)}"
        for name, value in properties.items()
        if value is not None
    )


def _column_list_sql(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{identifier(name)} {_SPARK_TYPES.get(dtype, 'string')}"
        for name, dtype in columns.items()
    )


def _partition_spec_sql(table: TableDefinition, partition_value: str) -> str:
    pairs = zip(
        table.partition_keys, partition_value.split("/", len(table.partition_keys) - 1)
    )
    return f"PARTITION ({', '.join(f'{identifier(key)} = {literal(value)}' for key, value in pairs)})"

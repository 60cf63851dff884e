"""Crawler that infers full nested schemas so that fields can be queried at any depth."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from lakeprep import layout
from lakeprep.catalog.client import Catalog, TableDefinition
from lakeprep.catalog.crawl import (
    PARTITION_KEY,
    list_application_files,
    collect_schema,
    filter_application_tables,
    filter_raw_tables,
    register_partition_folders,
)
from lakeprep.functions.fields import merged_type
from lakeprep.functions.json_paths import (
    ANY_FIELD_STEP,
    ELEMENT_STEP,
    STEP,
    field_step,
    path_counts,
    readable,
)
from lakeprep.session import limit_codegen_method_size
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.store import ObjectStore

PROFILE_TABLE = "rni"

_TABLE_KEYS = ("table_name", "table_location")
# Using the folder names as partition keys would shadow the JSON fields recordKeeperId and planOwnerId.
_PROFILE_PARTITION_KEYS = ("keeper", "plan_owner", "datenum")
_ACCOUNTS_PATH = field_step("accounts")
# Evaluated for every field of every record, so check the length first to avoid lowercasing most paths.
_IS_ID_KEYED_MAP = (
    f"octet_length(node.path) = {len(_ACCOUNTS_PATH)}"
    f" AND table_name = '{PROFILE_TABLE}' AND lower(node.path) = '{_ACCOUNTS_PATH}'"
)
_RESULT_SCHEMA = (
    "table_name string, field_path string, data_type string, value_count bigint"
)
_PRIMITIVE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


@dataclass
class _SchemaNode:
    """Schema information for one case-insensitive JSON path, aggregated across all records."""

    bits: int = 0
    spellings: Counter[str] = field(default_factory=Counter)
    below: dict[str, _SchemaNode] = field(
        default_factory=lambda: defaultdict(_SchemaNode)
    )

    def parts(self) -> dict[str, _SchemaNode]:
        """Return the child nodes that belong to the merged type. A node with conflicting types has none."""
        match merged_type(self.bits):
            case "array":
                return {ELEMENT_STEP: self.below[ELEMENT_STEP]}
            case "struct":
                return dict(sorted(self.below.items()))
        return {}

    def data_type(self, preserve_case: bool = False) -> DataType:
        """Return the node's Spark type, with lowercase field names by default.

        With ``preserve_case``, names use their most common casing in the data, as the JSON reader requires.
        """
        children = self.parts()
        if ELEMENT_STEP in children:
            return ArrayType(children[ELEMENT_STEP].data_type(preserve_case))
        if ANY_FIELD_STEP in children:
            return MapType(
                StringType(), children[ANY_FIELD_STEP].data_type(preserve_case)
            )
        return (
            self.struct(preserve_case)
            if children
            else _PRIMITIVE_TYPES.get(merged_type(self.bits), StringType())
        )

    def struct(self, preserve_case: bool) -> StructType:
        """Build a ``StructType`` from the fields of the objects at this path."""
        schema = StructType()
        for step, child in sorted(self.below.items()):
            name = (
                max(sorted(child.spellings), key=child.spellings.get)
                if preserve_case
                else step
            )
            schema.add(
                name.removeprefix(field_step("")), child.data_type(preserve_case)
            )
        return schema


def crawl_nested(
    catalog: Catalog,
    deliveries: ObjectStore,
    application: str,
    database: str = layout.RAW_DATABASE,
) -> DataFrame:
    """Infer and register nested schemas for an application's tables, the raw tables and the profile deliveries.

    Returns each field path with its full type and value count. Profile accounts are keyed by ID, so they
    are typed as a map. Spark aggregates the values to one row per path before collecting to the driver.
    """
    lake = catalog.lake
    app_lines = filter_application_tables(
        lake.lines_of(list_application_files(lake, application)), application
    )
    raw_lines = filter_raw_tables(lake.read_lines(layout.RAW_FOLDERS))
    # The table location is part of every value's grouping key, so use the short object key instead of the full URI.
    profile_table_keys = (lit(PROFILE_TABLE), lit(layout.DELIVERY_FOLDER))
    delivery_files = deliveries.live_listing("")
    lines = (
        app_lines.select(*_TABLE_KEYS, "body")
        .union(raw_lines.select(*_TABLE_KEYS, "body"))
        .union(deliveries.lines_of(delivery_files).select(*profile_table_keys, "body"))
    )
    with limit_codegen_method_size(lake.spark):
        roots = _infer_schema_trees(lines)
    result_rows = []
    for (name, folder), root in roots.items():
        location = (
            deliveries.files.folder_uri(folder) if name == PROFILE_TABLE else folder
        )
        key = (
            "/".join(_PROFILE_PARTITION_KEYS)
            if name == PROFILE_TABLE
            else PARTITION_KEY
        )
        table = catalog.define_table(
            TableDefinition(database, name, location, partition_key=key),
            root.struct(True),
        )
        if name == PROFILE_TABLE:
            catalog.add_partitions(
                table, _get_delivery_folder_uris(deliveries, delivery_files)
            )
        else:
            register_partition_folders(catalog, table, location)
        result_rows += [
            (name, *row)
            for step, child in root.below.items()
            for row in _describe(step, child)
        ]
    return create_local_df(lake.spark, result_rows, _RESULT_SCHEMA)


def _infer_schema_trees(lines: DataFrame) -> dict[tuple[str, str], _SchemaNode]:
    path_stats = (
        path_counts(lines, _IS_ID_KEYED_MAP)
        .groupBy(*_TABLE_KEYS, "path")
        .agg(
            expr("bit_or(type_bit) AS bits"),
            expr("sum(IF(type_bit != 0, n_values, 0)) AS value_count"),
        )
    )
    roots: dict[tuple[str, str], _SchemaNode] = defaultdict(_SchemaNode)
    for row in collect_schema(path_stats):
        node = roots[row.table_name, row.table_location]
        steps = [STEP + step for step in row.path.split(STEP)[1:]]
        for step in steps:
            node = node.below[step.lower()]
        node.bits |= row.bits
        node.spellings[steps[-1]] += row.value_count
    return roots


def _describe(path: str, node: _SchemaNode) -> Iterator[tuple[str, str, int]]:
    yield readable(path), node.data_type().simpleString(), node.spellings.total()
    for step, child in node.parts().items():
        yield from _describe(path + step, child)


def _get_delivery_folder_uris(
    deliveries: ObjectStore, files: DataFrame
) -> dict[str, str]:
    folders = layout.DELIVERED_FILE.select(files).select(
        concat_ws("/", *_PROFILE_PARTITION_KEYS),
        layout.DELIVERED_FILE.build(file_name="''"),
    )
    return {
        value: deliveries.files.folder_uri(folder)
        for value, folder in folders.distinct().toLocalIterator()
    }

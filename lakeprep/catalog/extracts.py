"""Crawl the published CSV extracts into a single typed table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bit_or, col, expr, sha2

from lakeprep import layout
from lakeprep.catalog.client import Catalog, TableDefinition, sanitize_name
from lakeprep.catalog.crawl import (
    PARTITION_KEY,
    collect_schema,
    register_partition_folders,
)
from lakeprep.functions.csv_rows import csv_fields, field_type_bit, cast_field
from lakeprep.functions.fields import merged_type
from lakeprep.functions.sql import identifier, literal
from lakeprep.profiles.rebuild import list_published_extracts, published_rows
from lakeprep.session import limit_codegen_method_size
from lakeprep.sinks.tables import replace_table, save_table
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage, stage_by

TABLE_FOLDER = "tables/rni_user/"
REJECTED_ROWS_FOLDER = "quarantine/published_rows/"


def crawl_extracts(
    catalog: Catalog, database: str = layout.RAW_DATABASE, table_name: str = "rni_user"
) -> DataFrame:
    """Load the published extracts into a table partitioned by day, and return daily column completeness.

    Column names come from each file's header, and types are inferred across all files. A CSV-backed
    table could not handle the files' varying columns, repeated headers and malformed rows, so the
    table is backed by a Parquet copy and malformed rows are quarantined.
    """
    lake, files = catalog.lake, catalog.lake.files
    names_sql = f"transform({csv_fields('header')}, name -> lower(name)) AS names"
    file_no_sql = "monotonically_increasing_id() AS file_no"
    headers = stage(
        lake.with_headers(list_published_extracts(lake)).selectExpr(
            "*", names_sql, file_no_sql
        )
    )
    data_rows = stage_by(_parse_data_rows(lake, headers), "is_record")
    rejected_rows = data_rows.filter("NOT is_record").select(
        "object_key", "line_no", "body"
    )
    save_table(rejected_rows, files.folder_uri(REJECTED_ROWS_FOLDER))

    records = data_rows.filter("is_record")
    column_types = _infer_column_types(records, headers)
    positions_sql = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in column_types
    )
    with_positions = records.join(
        headers.selectExpr("object_key", f"array({positions_sql}) AS places"),
        "object_key",
    )
    cast_exprs = (
        f"{cast_field(f'get(fields, places[{i}])', dtype, known_to_fit=True)} AS {_stored(name)}"
        for i, (name, dtype) in enumerate(column_types.items())
    )
    typed_records = with_positions.selectExpr(
        "object_key AS `source key`", *cast_exprs, PARTITION_KEY
    )
    with limit_codegen_method_size(catalog.spark):
        replace_table(typed_records, files.folder_uri(TABLE_FOLDER), [PARTITION_KEY])
    definition = TableDefinition(
        database,
        table_name,
        TABLE_FOLDER,
        serde_name="parquet",
        partition_key=PARTITION_KEY,
    )
    register_partition_folders(
        catalog, catalog.define_table(definition, typed_records.schema), TABLE_FOLDER
    )
    catalog.spark.catalog.refreshTable(catalog.sql_name(database, table_name))
    return _compute_daily_completeness(
        catalog.spark.table(catalog.sql_name(database, table_name)), column_types
    )


def _parse_data_rows(lake: ObjectStore, headers: DataFrame) -> DataFrame:
    """Parse CSV rows into ``fields``, skipping headers unless they are a malformed first line.

    ``is_record`` is true if the field count matches the file's header. Only invalid rows keep their ``body``.
    """
    header_metadata = {
        "file_no": col("file_no").cast("string"),
        "digest": sha2("header", 256),
        "width": array_size("names").cast("string"),
    }
    # Avoid a join: Spark estimates the size of the unread rows from their file listing and would broadcast them.
    return (
        published_rows(
            lake, headers.withColumns(header_metadata), carried=list(header_metadata)
        )
        .filter("sha2(body, 256) != digest OR line_no = 1 AND width IS NULL")
        .selectExpr("*", f"{csv_fields('body')} AS fields")
        .selectExpr(
            "*", "coalesce(array_size(fields) = int(width), FALSE) AS is_record"
        )
        .withColumns(
            {
                "file_no": expr("bigint(file_no)"),
                "body": expr("IF(is_record, NULL, body)"),
            }
        )
        .drop("digest", "width")
    )


def _stored(name: str) -> str:
    """Return a safe column identifier for any header name, including one that collides with the partition key."""
    return identifier(
        sanitize_name(f"{name} " if name in ("", PARTITION_KEY) else name)
    )


def _infer_column_types(records: DataFrame, headers: DataFrame) -> dict[str, str]:
    """Infer each column's merged type, in header order. Duplicate names in a header use the first occurrence."""
    positions_sql = "transform(array_distinct(names), name -> (name, int(array_position(names, name)) - 1 AS place))"
    positions = headers.selectExpr("file_no", f"inline({positions_sql})")
    # Every field is grouped by file, and the numeric file_no is faster to hash than the object key.
    type_bits = (
        records.selectExpr("file_no", "posexplode(fields) AS (place, field)")
        .groupBy("file_no", "place")
        .agg(expr(f"bit_or({field_type_bit('field')}) AS bits"))
    )
    merged = (
        positions.join(type_bits, ["file_no", "place"], "left")
        .groupBy("name")
        .agg(F.min("place"), bit_or("bits"))
    )
    sorted_columns = sorted(
        (position, name, bits) for name, position, bits in collect_schema(merged)
    )
    return {name: merged_type(bits or 0) for _, name, bits in sorted_columns}


def _compute_daily_completeness(
    df: DataFrame, column_types: dict[str, str]
) -> DataFrame:
    stats_sql = ", ".join(
        f"({literal(name)}, '{dtype}', count({_stored(name)}))"
        for name, dtype in column_types.items()
    )
    stats_type = (
        "array<struct<column_name: string, data_type: string, filled_count: bigint>>"
    )
    return (
        df.groupBy(PARTITION_KEY)
        .agg(
            expr("count(*) AS record_count"),
            expr(f"CAST(array({stats_sql}) AS {stats_type}) AS columns"),
        )
        .selectExpr(PARTITION_KEY, "record_count", "inline(columns)")
        .select(
            PARTITION_KEY, "column_name", "data_type", "record_count", "filled_count"
        )
    )

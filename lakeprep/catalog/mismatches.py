"""Detect values that are incompatible with a table's declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from lakeprep import layout
from lakeprep.functions.fields import field_types
from lakeprep.functions.keys import (
    with_trailing_slash,
    parent_folder,
    explode_ancestor_folders,
)

_COLUMN_KEYS = ["database_name", "table_name", "column_name"]
_IS_COMPATIBLE_TYPE = "data_type IN (value_type, 'string') OR (data_type = 'double' AND value_type = 'bigint')"


def find_type_mismatches(tables: DataFrame, lines: DataFrame) -> DataFrame:
    """Count values that are incompatible with the declared type, per catalog column and JSON type.

    A crawl that only adds columns never updates existing types, so readers silently get null for
    these values. Counts are pre-aggregated per folder before the join with the catalog.
    """
    declared_types = (
        tables.withColumn("folder", with_trailing_slash("table_location"))
        .selectExpr("*", "posexplode(table_columns) AS (place, entry)")
        .withColumn("column_name", lower("entry.column_name"))
        .groupBy(*_COLUMN_KEYS, "folder")
        .agg(expr("min_by(entry.data_type, place) AS data_type"))
    )
    observed_types = (
        field_types(
            lines.filter(layout.IS_NOT_RECEIPT).withColumn("leaf", parent_folder())
        )
        .groupBy("leaf", "object_key", "column_name", "value_type")
        .count()
        .groupBy("leaf", "column_name", "value_type")
        .agg(expr("sum(count) AS values"), expr("min(object_key) AS first_key"))
    )
    return (
        explode_ancestor_folders(observed_types, "leaf")
        .join(declared_types, ["folder", "column_name"])
        .filter(f"NOT ({_IS_COMPATIBLE_TYPE})")
        .groupBy(*_COLUMN_KEYS, "data_type", "value_type")
        .agg(expr("sum(values) AS value_count"), expr("min(first_key) AS example_key"))
    )

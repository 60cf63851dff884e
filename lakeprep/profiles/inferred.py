"""User extracts with column types inferred from each delivery's JSON instead of a declared schema.

Use this module to reproduce extracts as consumers of schema-on-read pipelines see them, or to inspect
what a record keeper actually sends. A single string value widens an entire column to string; the
declared schema in :mod:`lakeprep.profiles.extract` keeps the types stable.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from lakeprep import layout
from lakeprep.functions.records import parse_json_records, with_record
from lakeprep.functions.schema import has_path, struct_of, get_type_at_path
from lakeprep.functions.sql import literal
from lakeprep.profiles.extract import EXTRACT_COLUMNS, LINE_COLUMNS, write_extracts
from lakeprep.profiles.schema import COMPANY_STOCK_PCT, EVENTS, HOLDINGS, PROFILE_FIELDS
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.store import ObjectStore


class ColumnMapping(NamedTuple):
    """A column's source SQL and type for one delivery. ``branch`` is set if they depend on an optional field."""

    sql: str
    data_type: str
    branch: str | None = None


def infer_schemas(lines_df: DataFrame) -> dict[str, StructType]:
    """Infer the merged schema of the profile fields per ``extract_name`` in a single pass.

    Accounts are inferred as an array so that their IDs do not become millions of struct fields.
    """
    variant_schema = struct_of(dict.fromkeys(PROFILE_FIELDS, VariantType()))
    profile_sql = f"to_variant_object(struct({', '.join(PROFILE_FIELDS)}))"
    schemas_df = (
        parse_json_records(lines_df, variant_schema)
        .withColumn(
            "accounts", expr("map_values(try_cast(accounts AS map<string, variant>))")
        )
        .groupBy("extract_name")
        .agg(
            expr(f"replace(schema_of_variant_agg({profile_sql}), 'OBJECT<', 'STRUCT<')")
        )
    )
    return {name: StructType.fromDDL(ddl) for name, ddl in schemas_df.collect()}


def resolve_column_mappings(schema: StructType) -> dict[str, ColumnMapping]:
    """Resolve the source SQL and type of every extract column from a delivery's inferred schema.

    For the four columns computed per user, ``sql`` selects the profile section they are derived from.
    """

    def map_field(path: str) -> ColumnMapping:
        data_type = _to_csv_type(get_type_at_path(schema, path))
        return ColumnMapping(
            f"try_variant_get(record, '$.{path}', '{data_type}')", data_type
        )

    def map_empty_flag(path: str) -> ColumnMapping:
        return ColumnMapping(
            f"try_variant_get(record, '$.{path}[0]') IS NULL", "boolean"
        )

    def map_section(name: str, data_type: str) -> ColumnMapping:
        declared_type = PROFILE_FIELDS[name].simpleString()
        return ColumnMapping(
            f"try_variant_get(record, '$.{name}', '{declared_type}')", data_type
        )

    def map_optional(
        path: str, if_present: ColumnMapping, if_absent: ColumnMapping
    ) -> ColumnMapping:
        if has_path(schema, path):
            return if_present._replace(branch="present")
        return if_absent._replace(branch="absent")

    null_mapping = ColumnMapping("NULL", "string")
    wrapped_path = "initContribPct.double"
    enrollment = map_optional(
        f"{EVENTS}.lastServiceTierChange",
        map_section("enrollmentData", "string"),
        null_mapping,
    )
    payout = map_optional(
        "accounts.investmentObjective", map_section("accounts", "double"), null_mapping
    )
    overrides = {
        "personalizationlistempty": map_empty_flag("personalizationData"),
        "outsideaccountholdingslistempty": map_optional(
            f"{HOLDINGS}.assetId",
            map_empty_flag(HOLDINGS),
            ColumnMapping("'True'", "string"),
        ),
        "initContribPct": map_optional(
            wrapped_path, map_field(wrapped_path), map_field("initContribPct")
        ),
        "unrestrictedCompanyStockPercent": map_optional(
            COMPANY_STOCK_PCT,
            map_field(COMPANY_STOCK_PCT),
            map_field(COMPANY_STOCK_PCT.rpartition(".")[0]),
        ),
        "enrollmentReason": enrollment,
        "enrollmentChannel": enrollment,
        "investmentobjectiveiexists": payout._replace(data_type="boolean"),
        "sumpayoutamount": payout,
    }
    return {
        name: overrides.get(name) or map_field(path)
        for name, path in EXTRACT_COLUMNS.items()
    }


def extract_inferred(deliveries: ObjectStore, output: ObjectStore) -> DataFrame:
    """Write the extracts of all deliveries with inferred types and return a per-column summary."""
    return extract_with_inferred_types(
        deliveries.read_lines([layout.DELIVERY_FOLDER]), output
    )


def extract_with_inferred_types(lines_df: DataFrame, output: ObjectStore) -> DataFrame:
    """Write each run's extract with the types inferred from its delivery and summarize the result.

    Returns one row per extract and column with its type, the branch taken and its non-null count.
    """
    lines_df = layout.DELIVERED_FILE.select(lines_df).withColumn(
        "extract_name", layout.EXTRACT_NAME.build()
    )
    mappings = {
        name: resolve_column_mappings(schema)
        for name, schema in infer_schemas(lines_df).items()
    }
    profiles = with_record(lines_df).selectExpr(
        "*",
        f"{_per_extract_sql(mappings, 'enrollmentReason', PROFILE_FIELDS['enrollmentData'])} AS enrollmentData",
        f"{_per_extract_sql(mappings, 'sumpayoutamount', PROFILE_FIELDS['accounts'])} AS accounts",
    )
    string_exprs = {
        column: _per_extract_sql(mappings, column, StringType())
        for column in LINE_COLUMNS
    }
    extracts_df = write_extracts(profiles, string_exprs, output).read()

    non_null_counts_df = (
        extracts_df.groupBy("extract_name")
        .agg(
            expr("count(*) AS row_count"),
            *(expr(f"count({c}) AS {c}") for c in EXTRACT_COLUMNS),
        )
        .unpivot(["extract_name", "row_count"], None, "column_name", "filled_count")
    )
    column_metadata_df = create_local_df(
        output.spark,
        (
            (name, column, position, mapping.data_type, mapping.branch)
            for name, columns in mappings.items()
            for position, (column, mapping) in enumerate(columns.items(), start=1)
        ),
        "extract_name string, column_name string, column_no int, data_type string, branch string",
    )
    return column_metadata_df.join(non_null_counts_df, ["extract_name", "column_name"])


def _to_csv_type(data_type: DataType | None) -> str:
    """Return the CSV type: string for mixed, nested, missing or all-null values, as in Spark's JSON inference."""
    if isinstance(data_type, FractionalType):
        return "double"
    return (
        data_type.simpleString()
        if isinstance(data_type, (LongType, BooleanType))
        else "string"
    )


def _per_extract_sql(
    mappings: dict[str, dict[str, ColumnMapping]], column: str, result_type: DataType
) -> str:
    """Build SQL that applies each extract's column mapping, so one query plan covers all deliveries."""
    extracts_by_sql = defaultdict(list)
    for name, columns in mappings.items():
        extracts_by_sql[
            f"CAST({columns[column].sql} AS {result_type.simpleString()})"
        ].append(literal(name))
    if len(extracts_by_sql) < 2:
        return next(
            iter(extracts_by_sql), f"CAST(NULL AS {result_type.simpleString()})"
        )
    when_clauses = (
        f"WHEN extract_name IN ({', '.join(names)}) THEN {sql}"
        for sql, names in extracts_by_sql.items()
    )
    return f"CASE {' '.join(when_clauses)} END"

"""Strict JSON parsing with Spark's built-in functions.

A *record* is a string containing exactly one well-formed JSON object. ``from_json`` alone is too
permissive to detect corrupt records: it ignores content after the first value, unwraps top-level
arrays and coerces numbers and objects to strings. VARIANT preserves each value's JSON type, but is
slower. Every line is therefore parsed with ``from_json``, and only the few ambiguous ones are
reparsed as VARIANT. A field with a type mismatch becomes null without affecting other fields.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeprep.functions.schema import struct_of
from lakeprep.functions.sql import identifier, literal

# The input is parsed as the first element of an array that ends with this sentinel. The sentinel
# appears in the second element only if the input contained exactly one value.
_END_MARKER = "end_of_text_5f0c9a7e41d2"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Matches a newline-delimited array, object, boolean or number that from_json may have coerced to a string.
_COERCED_STRING_PATTERN = literal(
    r'\n(?:[\[{"]|(?:true|false|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\n)'
)


def with_record(texts: DataFrame) -> DataFrame:
    """Add ``is_record`` and ``record``, which is ``body`` parsed as a VARIANT if it is a valid record."""
    is_object = "try_variant_get(_parsed, '$[0]', 'struct<>') IS NOT NULL"
    parsed_df = _parse_variant(
        texts, "body", f"IF({is_object}, _parsed, NULL)", "_marked"
    )
    # Exploding passes the element through unchanged, whereas variant_get would re-encode it.
    elements_df = texts.sparkSession.tvf.variant_explode_outer(
        col("_marked").outer()
    ).toDF("_place", "_key", "record")
    return (
        parsed_df.lateralJoin(elements_df)
        .filter("coalesce(_place, 0) = 0")
        .selectExpr(
            "* EXCEPT (_marked, _place, _key)", "record IS NOT NULL AS is_record"
        )
    )


def with_field_map(texts: DataFrame) -> DataFrame:
    """Add ``fields``: a map from field name to VARIANT value, or null if ``body`` is not a valid record."""
    return _parse_variant(
        texts,
        "body",
        "try_variant_get(_parsed, '$[0]', 'map<string, variant>')",
        "fields",
    )


def with_json_fields(texts: DataFrame, schema: StructType | str) -> DataFrame:
    """Add ``is_record`` and one column for each field of ``schema``, parsed from ``body``.

    Field names must match exactly. Missing values, nulls and type mismatches yield null at any
    nesting depth. Fields declared as VARIANT are passed through unchanged.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    strings_sql = ", ".join(["''", *_iter_string_exprs("_plain", schema), "''"])
    needs_reparse = rf"_plain IS NULL OR concat_ws('\n', {strings_sql}) RLIKE {_COERCED_STRING_PATTERN}"
    extract_sql = (
        f"try_variant_get(_parsed, '$[0]', {literal(_extraction_type(schema))})"
    )
    field_types = {identifier(field.name): field.dataType for field in schema}
    column_exprs = [
        f"IF(_picked IS NULL, _plain.{name}, {_cast_to_declared_type(f'_picked.{name}', data_type)}) AS {name}"
        for name, data_type in field_types.items()
    ]
    return (
        _parse_variant(
            _parse_with_from_json(texts, schema),
            f"IF({needs_reparse}, body, NULL)",
            extract_sql,
            "_picked",
        )
        .selectExpr(
            "*", "_plain IS NOT NULL OR _picked IS NOT NULL AS is_record", *column_exprs
        )
        .drop("_plain", "_picked")
    )


def with_record_flag(texts: DataFrame) -> DataFrame:
    """Add only ``is_record``, for jobs that pass the raw text through unchanged."""
    return _parse_with_from_json(texts, StructType()).selectExpr(
        "* EXCEPT (_plain)", "_plain IS NOT NULL AS is_record"
    )


def parse_json_records(texts: DataFrame, schema: StructType | str) -> DataFrame:
    """Filter to valid records and replace ``body`` with the parsed fields of ``schema``."""
    return with_json_fields(texts, schema).filter("is_record").drop("is_record", "body")


def variant_string_sql(variant: str) -> str:
    """Return SQL that extracts a JSON string from a VARIANT, or yields null for other types."""
    return f"CAST(try_cast({variant} AS BINARY) AS STRING)"


def variant_number_sql(variant: str) -> str:
    """Return SQL that extracts a JSON number from a VARIANT, or yields null for other types."""
    # to_json quotes strings, which prevents "12" from being cast to a number.
    return f"try_cast(to_json({variant}) AS DOUBLE)"


def _parse_with_from_json(texts: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_plain``: ``body`` parsed by ``from_json``, or null for an invalid record or a schema mismatch."""
    wrapper_type = ArrayType(
        StructType([*schema, StructField(_END_MARKER, IntegerType())])
    )
    wrapped_json = expr(
        f"""concat('{{"{_END_MARKER}":[', body, ',{{"{_END_MARKER}":0}}]}}')"""
    )
    parsed_json = from_json(
        wrapped_json,
        struct_of({_END_MARKER: wrapper_type, "damage": StringType()}),
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        f"_parsed.damage IS NULL AND get(_parsed.{_END_MARKER}, 1).{_END_MARKER} = 0"
    )
    return _with_parse_result(
        texts.withColumn("_parsed", parsed_json),
        is_valid,
        f"get(_parsed.{_END_MARKER}, 0)",
        "_plain",
    )


def _iter_string_exprs(
    value_sql: str, data_type: DataType, in_list: bool = False
) -> Iterator[str]:
    """Yield a SQL expression for each string or string array nested in ``value_sql``.

    ``from_json`` keeps duplicate map keys, so such a map is reported as a coerced object to force a reparse.
    """
    match data_type:
        case StringType():
            yield value_sql
        case StructType():
            for field in data_type:
                yield from _iter_string_exprs(
                    f"{value_sql}.{identifier(field.name)}", field.dataType, in_list
                )
        case ArrayType(elementType=element_type):
            yield from _iter_string_exprs(
                f"flatten(array_compact({value_sql}))" if in_list else value_sql,
                element_type,
                in_list=True,
            )
        case MapType() if in_list:
            yield "'{}'"
        case MapType(valueType=value_type):
            yield f"IF(size(array_distinct(map_keys({value_sql}))) < size({value_sql}), '{{}}', NULL)"
            yield from _iter_string_exprs(
                f"map_values({value_sql})", value_type, in_list=True
            )


def _parse_variant(
    texts: DataFrame, json_sql: str, value_sql: str, output_column: str
) -> DataFrame:
    """Parse ``json_sql`` into the VARIANT array ``_parsed``, then add ``value_sql`` as ``output_column``."""
    parsed_df = texts.selectExpr(
        "*",
        f"""try_parse_json(concat('[', {json_sql}, ',"{_END_MARKER}"]')) AS _parsed""",
    )
    return _with_parse_result(
        parsed_df,
        f"try_variant_get(_parsed, '$[1]', 'string') = '{_END_MARKER}'",
        value_sql,
        output_column,
    )


def _with_parse_result(
    parsed_df: DataFrame, is_valid: str, value_sql: str, output_column: str
) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)",
        f"explode(array(IF({is_valid}, {value_sql}, NULL))) AS {output_column}",
    )


def _extraction_type(data_type: DataType) -> str:
    """Return the type to cast a VARIANT to in order to extract all fields in one pass without coercion.

    Only JSON strings can be cast to BINARY. Other leaf values stay VARIANT until their type is checked.
    """
    if isinstance(data_type, StructType):
        fields = (
            f"{identifier(field.name)}: {_extraction_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_extraction_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_extraction_type(data_type.valueType)}>"
    return "binary" if isinstance(data_type, StringType) else "variant"


def _cast_to_declared_type(value_sql: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL that casts a value from its :func:`_extraction_type` to the declared type."""
    lambda_var = f"item{depth}"
    match data_type:
        case StructType():
            fields = (
                f"{literal(field.name)}, "
                + _cast_to_declared_type(
                    f"{value_sql}.{identifier(field.name)}", field.dataType, depth
                )
                for field in data_type
            )
            return f"IF({value_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
        case ArrayType(elementType=StringType()) | StringType():
            return f"CAST({value_sql} AS {data_type.simpleString()})"
        case ArrayType(elementType=element_type):
            return f"transform({value_sql}, {lambda_var} -> {_cast_to_declared_type(lambda_var, element_type, depth + 1)})"
        case MapType(valueType=value_type):
            cast_sql = _cast_to_declared_type(lambda_var, value_type, depth + 1)
            return f"transform_values({value_sql}, (name{depth}, {lambda_var}) -> {cast_sql})"
        case DoubleType():
            return variant_number_sql(value_sql)
        case IntegerType() | LongType() | BooleanType():
            expected_type = (
                "BOOLEAN" if isinstance(data_type, BooleanType) else "BIGINT"
            )
            cast_sql = f"try_cast({value_sql} AS {data_type.simpleString()})"
            return f"IF(schema_of_variant({value_sql}) = '{expected_type}', {cast_sql}, NULL)"
        case VariantType():
            return value_sql
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")

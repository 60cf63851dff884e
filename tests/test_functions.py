"""Tests for strict JSON parsing, key patterns, dates and SQL quoting. Malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.types import ArrayType, AtomicType, MapType, StructType

from lakeprep.functions.dates import datenum_before, epoch_day, strict_date
from lakeprep.functions.keys import KeyPattern, explode_ancestor_folders
from lakeprep.functions.records import (
    parse_json_records,
    with_field_map,
    with_json_fields,
    with_record,
    with_record_flag,
)
from lakeprep.functions.schema import has_path
from lakeprep.functions.sql import literal
from lakeprep.sources.literals import create_local_df
from tests.support import assert_same_rows, make_lines_df, make_listing_df

VALID_RECORDS = [
    "{}",
    ' {"a": 1}\r',
    '{"a": 1, "a": 2}',
    '{"a": {"b": [null]}}',
    '{\n"é": "\\u00e9"\n}',
]
INVALID_RECORDS = [
    "",
    "  ",
    "null",
    "12",
    '"text"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": {"b": tru}, "c": 1}',
    '{"a": "\t"}',
    '{"a": "\\x"}',
    '{}], "b": [{}',
]


@pytest.mark.parametrize(
    ("parse", "found"),
    [
        (with_record_flag, "is_record"),
        (lambda df: with_json_fields(df, "a struct<b: boolean>, c int"), "is_record"),
        (with_record, "record IS NOT NULL"),
        (with_field_map, "fields IS NOT NULL"),
    ],
)
def test_valid_record_is_exactly_one_json_object(spark, parse, found):
    parsed_df = parse(make_lines_df(spark, {"f": VALID_RECORDS + INVALID_RECORDS}))
    assert_same_rows(parsed_df.filter(found).select("body"), zip(VALID_RECORDS))


def test_type_mismatch_yields_null_without_affecting_other_values(spark):
    schema = (
        "t string, n double, i int, l array<struct<x: double>>, m map<string, string>"
    )
    lines = [
        {"t": "a", "n": 1, "i": 2, "l": [{"x": 1e-7}, None], "m": {"k": "v"}},
        {"t": 5, "n": "1.5", "i": "2", "l": [{"x": "no"}, 3, {"x": 2}], "m": {"k": 1}},
        {"t": {}, "n": True, "i": 2**40, "l": {}, "m": []},
        '{"T": "other case", "n": 1, "n": 2.5, "i": 1.5}',
    ]
    assert parse_json_records(make_lines_df(spark, {"f": lines}), schema).drop(
        "object_key"
    ).collect() == [
        (1, "a", 1.0, 2, [(1e-7,), None], {"k": "v"}),
        (2, None, None, None, [(None,), None, (2.0,)], {"k": None}),
        (3, None, None, None, None, None),
        (4, None, 2.5, None, None, None),
    ]


def test_key_pattern_parses_and_rebuilds_keys(spark):
    pattern = KeyPattern("a.b/<one>/<rest...>")
    keys = ["a.b/x/", "a.b/x y/é/z\n", "a.b//z", "aXb/x/z", "a.b/x", "c/a.b/x/z"]
    assert_same_rows(
        pattern.select(make_listing_df(spark, keys)).select(
            "one", "rest", pattern.build()
        ),
        [("x", "", keys[0]), ("x y", "é/z\n", keys[1])],
    )


def test_ancestor_folders_preserve_empty_segments(spark):
    folders_df = explode_ancestor_folders(
        make_listing_df(spark, ["a//b", "top"])
    ).select("folder", "depth")
    assert_same_rows(folders_df, [("a/", 1), ("a//", 2)])


def test_date_functions_use_utc(spark):
    rows = [
        (datetime(2020, 3, 1), -1, "2020-02-29"),
        (datetime(2020, 1, 1, 23, 59, 59), 86_400_000, "2019-02-29"),
        (None, None, "2019-2-3"),
    ]
    df = create_local_df(spark, rows, "time timestamp_ntz, ms bigint, text string")
    assert_same_rows(
        df.select(datenum_before("time"), epoch_day("ms"), strict_date("text")),
        [
            ("20200229", -1, date(2020, 2, 29)),
            ("20191231", 1, None),
            (None, None, None),
        ],
    )


def test_has_path_traverses_arrays_and_is_case_insensitive(spark):
    schema = StructType.fromDDL("a struct<b: array<struct<Cee: int>>>, d string")
    assert has_path(schema, "A.b.cee")
    assert not has_path(schema, "a.x")
    assert not has_path(schema, "d.double")


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ ${env:HOME} \\' \n é"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_parsed_fields_match_python_reference_on_random_input(spark):
    schema = StructType.fromDDL(
        "a string, b double, c struct<a: string, b: bigint, c: array<struct<a: string, c: array<string>>>>, "
        "d map<string, struct<a: string, b: boolean>>"
    )
    rng = random.Random(5)
    scalars = {
        str: ["x", "", "12", "true", "NaN", "{", "é\n"],
        int: [0, -7],
        float: [2.5, -1e-9],
        bool: [True, False],
    }
    compatible_types = {
        "string": [str],
        "long": [int],
        "double": [int, float],
        "boolean": [bool],
    }

    def generate_value(data_type):
        if rng.random() < 0.08:
            return rng.choice(
                [
                    None,
                    {},
                    [],
                    [{"a": 1}],
                    *(value for values in scalars.values() for value in values),
                ]
            )
        if isinstance(data_type, StructType):
            return {
                field.name: generate_value(field.dataType)
                for field in data_type
                if rng.random() < 0.8
            }
        if isinstance(data_type, ArrayType):
            return [
                generate_value(data_type.elementType) for _ in range(rng.randrange(3))
            ]
        if isinstance(data_type, MapType):
            return {
                f"k{n}": generate_value(data_type.valueType)
                for n in range(rng.randrange(3))
            }
        return scalars[rng.choice(compatible_types[data_type.typeName()])][0]

    def apply_schema(value, data_type):
        if isinstance(data_type, ArrayType):
            return (
                [apply_schema(item, data_type.elementType) for item in value]
                if isinstance(value, list)
                else None
            )
        if isinstance(data_type, AtomicType):
            return (
                value if type(value) in compatible_types[data_type.typeName()] else None
            )
        if not isinstance(value, dict):
            return None
        if isinstance(data_type, MapType):
            return {
                key: apply_schema(item, data_type.valueType)
                for key, item in value.items()
            }
        return tuple(
            apply_schema(value.get(field.name), field.dataType) for field in data_type
        )

    values = [generate_value(schema) for _ in range(3000)]
    parsed_df = parse_json_records(
        make_lines_df(spark, {"f": map(json.dumps, values)}), schema
    ).select(*schema.names)
    assert parsed_df.collect() == [
        apply_schema(value, schema) for value in values if isinstance(value, dict)
    ]


def test_duplicate_map_key_keeps_last_value(spark):
    lines_df = make_lines_df(spark, {"f": ['{"m": {"k": "first", "k": "last"}}']})
    assert parse_json_records(lines_df, "m map<string, string>").selectExpr(
        "map_values(m)"
    ).first()[0] == ["last"]

"""Tests for nested schema inference, on a full snapshot against a Python reference and on synthetic records."""

import json
import re
from collections import defaultdict
from contextlib import suppress

from lakeprep.catalog import nested
from lakeprep.queries import QUERIES
from tests.support import assert_same_rows, make_delivery_key, create_duckdb_connection

PLAIN_TYPES = {
    ("int",): "bigint",
    ("float",): "double",
    ("float", "int"): "double",
    ("bool",): "boolean",
}


def group_by_field(objects, normalize_name=str.lower):
    values_by_field = defaultdict(list)
    for name, value in (entry for obj in objects for entry in obj.items()):
        values_by_field[normalize_name(name)].append(value)
    return sorted(values_by_field.items())


def build_expected_rows(path, values, is_map=False):
    """Return the (path, data type, non-null count) row for ``path``, followed by the rows for its nested paths."""
    values = [value for value in values if value is not None]
    type_names = tuple(sorted({type(value).__name__ for value in values}))
    data_type = PLAIN_TYPES.get(type_names, "string")
    nested_rows = []
    if type_names == ("list",):
        nested_rows = build_expected_rows(
            f"{path}[]", [item for value in values for item in value]
        )
        data_type = f"array<{nested_rows[0][1]}>"
    elif type_names == ("dict",) and any(values):
        fields = group_by_field(values, lambda name: "*" if is_map else name.lower())
        rows_by_field = {
            name: build_expected_rows(f"{path}.{name}", field_values)
            for name, field_values in fields
        }
        nested_rows = [row for rows in rows_by_field.values() for row in rows]
        fields_ddl = ",".join(
            f"{name}:{rows[0][1]}" for name, rows in rows_by_field.items()
        )
        data_type = (
            f"map<string,{nested_rows[0][1]}>" if is_map else f"struct<{fields_ddl}>"
        )
    return [(path, data_type, len(values)), *nested_rows]


def test_crawl_reports_merged_type_and_count_for_every_path(spark, data_dir):
    records_by_table = defaultdict(list)
    lines_sql = "SELECT object_key, body FROM lake_lines UNION ALL SELECT 'rni/', body FROM profile_lines"
    for key, body in create_duckdb_connection(data_dir).sql(lines_sql).fetchall():
        if folder_match := re.match(
            "(heap/lpw/[^/]+(?!.*/_MANIFEST$)|data-quality|enrollments|fees|rnl|rni)/",
            key,
        ):
            with suppress(ValueError):
                records_by_table[
                    re.sub(
                        "^heap/lpw/",
                        "heap_lpw_",
                        folder_match[1].replace("data-", "data_"),
                    )
                ].append(json.loads(body))
    expected = [
        (table, *row)
        for table, records in records_by_table.items()
        for name, values in group_by_field(
            record for record in records if isinstance(record, dict)
        )
        for row in build_expected_rows(
            name, values, is_map=(table, name) == ("rni", "accounts")
        )
    ]
    assert_same_rows(QUERIES["crawl_nested_types"](spark, data_dir), expected)


def test_crawl_infers_map_only_for_profile_accounts_and_skips_invalid_lines(
    catalog, store
):
    # Every line except the first is either deliberately malformed or not a JSON object.
    edge_case_lines = [
        {},
        "",
        "null",
        "[{}]",
        '{"cut": 1',
        '{"one": 1} x',
        '{"one": 1},{"two": 2}',
    ]
    duplicate_records = [
        {"Accounts": {"A1": 1, "A2": None}, "holdings": {"accounts": {"n": 10**30}}}
    ] * 2
    store("lake", {"fees/f": [{"accounts": {"a1": 1}}, *edge_case_lines]})
    deliveries = store(
        "deliveries",
        {
            make_delivery_key(): [
                *duplicate_records,
                *edge_case_lines,
                {"accounts": None},
                {"accounts": {"A3": 0.5}},
            ]
        },
    )
    assert_same_rows(
        nested.crawl_nested(catalog, deliveries, "lpw"),
        [
            ("fees", "accounts", "struct<a1:bigint>", 1),
            ("fees", "accounts.a1", "bigint", 1),
            ("rni", "accounts", "map<string,double>", 3),
            ("rni", "accounts.*", "double", 3),
            ("rni", "holdings", "struct<accounts:struct<n:bigint>>", 2),
            ("rni", "holdings.accounts", "struct<n:bigint>", 2),
            ("rni", "holdings.accounts.n", "bigint", 2),
        ],
    )

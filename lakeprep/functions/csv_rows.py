"""Strict parsing of single CSV rows. ``from_csv`` would pad short rows and accept malformed quoting."""

from __future__ import annotations

from lakeprep.functions.fields import TYPE_BITS
from lakeprep.functions.sql import literal

_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'
# Possessive quantifiers prevent backtracking, so a date fails to match at its first dash.
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def csv_fields(row: str) -> str:
    """Return SQL that splits a CSV row into unquoted fields, or yields null if the row is malformed."""
    row_pattern = literal(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_sql = (
        f"regexp_extract_all(concat({row}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    return f"""CASE
        WHEN NOT contains({row}, '"') THEN split({row}, ',')
        WHEN {row} RLIKE {row_pattern} THEN transform({fields_sql}, field -> {unquote_sql}) END"""


def field_type_bit(field: str) -> str:
    """Return SQL for the bit flag of a field's narrowest inferred type, or 0 if the field is empty."""
    numeric_cases = " ".join(
        f"WHEN {_matches_number_pattern(field, name)} THEN {TYPE_BITS[name]}"
        for name in _NUMBER_PATTERNS
    )
    # Numeric strings sort before ':', so alphabetic values can skip the regex checks.
    return f"""CASE
        WHEN {field} = '' THEN 0
        WHEN {field} >= ':' THEN IF({_matches_number_pattern(field, "boolean")}, {TYPE_BITS["boolean"]}, {TYPE_BITS["string"]})
        {numeric_cases}
        ELSE {TYPE_BITS["string"]} END"""


def cast_field(field: str, data_type: str, known_to_fit: bool = False) -> str:
    """Return SQL that casts a field to bigint, double, boolean or string. Empty or invalid values become null.

    Set ``known_to_fit`` to skip revalidation when the type was merged from the field's own :func:`field_type_bit`.
    """
    if data_type == "string":
        return f"nullif({field}, '')"
    is_castable = (
        f"{field} != ''" if known_to_fit else _matches_number_pattern(field, data_type)
    )
    return f"IF({is_castable}, try_cast({field} AS {data_type}), NULL)"


def _matches_number_pattern(field: str, data_type: str) -> str:
    if data_type == "boolean":
        return (
            f"octet_length({field}) IN (4, 5) AND lower({field}) IN ('true', 'false')"
        )
    return f"{field} RLIKE {literal(rf'\A{_NUMBER_PATTERNS[data_type]}\z')}"

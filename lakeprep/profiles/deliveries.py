"""Validate delivered profile lines and load them into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.records import (
    variant_number_sql,
    parse_json_records,
    with_json_fields,
)
from lakeprep.profiles.schema import (
    BARE_CONTRIBUTION,
    COMPANY_STOCK_PCT,
    HOLDINGS,
    USER_KEY,
    WRAPPED_CONTRIBUTION,
    is_empty_sql,
    parse_profiles,
    with_profile_fields,
)
from lakeprep.sinks.quarantine import write_with_quarantine
from lakeprep.sinks.tables import write_table
from lakeprep.sources.store import ObjectStore

FAULT_TYPES = ("blank", "malformed", "no_key", "ill_typed")
_VALIDATED_NUMERIC_FIELDS = ("age", "retirementAge", "salary", "initSalary", "savings")


def _is_present_sql(variant: str) -> str:
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"


_CONTRIBUTION_FORMAT = f"""CASE
    WHEN NOT {_is_present_sql("initContribPct")} THEN 'missing'
    WHEN {WRAPPED_CONTRIBUTION} IS NOT NULL THEN 'wrapped'
    WHEN {BARE_CONTRIBUTION} IS NOT NULL THEN 'bare'
    ELSE 'invalid' END"""


def read_deliveries(deliveries: ObjectStore) -> DataFrame:
    """Read all delivered lines with line numbers and ``keeper``, ``plan_owner`` and ``datenum`` from the path.

    The path values use separate column names because partition discovery would name them
    recordkeeperid and planownerid, silently shadowing the JSON fields with the same names.
    """
    lines = deliveries.read_lines([layout.DELIVERY_FOLDER], numbered=True)
    return layout.DELIVERED_FILE.select(lines).drop("file_name")


def load_deliveries(deliveries: ObjectStore, table_path: str) -> DataFrame:
    """Load all delivered JSON into a typed, nested table partitioned by keeper and date, and return it.

    Unparseable lines are quarantined. Reloading a delivery overwrites only its own partition.
    """
    parsed = with_profile_fields(read_deliveries(deliveries))
    return write_with_quarantine(parsed, table_path, ["keeper", "datenum"])


def find_misfiled_profiles(lines: DataFrame) -> DataFrame:
    """Return the profiles from :func:`read_deliveries` whose JSON IDs do not match their folder path."""
    return (
        parse_profiles(lines, "userId", "recordKeeperId", "planOwnerId")
        .filter("NOT (keeper <=> recordKeeperId AND plan_owner <=> planOwnerId)")
        .selectExpr(
            "object_key",
            "line_no",
            "datenum",
            "userId AS userid",
            "keeper AS folder_keeper",
            "recordKeeperId AS json_keeper",
            "plan_owner AS folder_owner",
            "planOwnerId AS json_owner",
            """CASE WHEN keeper <=> recordKeeperId THEN 'owner'
                    WHEN plan_owner <=> planOwnerId THEN 'keeper'
                    ELSE 'both' END AS mismatch""",
        )
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid profile lines unchanged, with the first failed check in ``fault``."""
    variant_fields = ", ".join(
        f"{name} variant" for name in (*_VALIDATED_NUMERIC_FIELDS, "initContribPct")
    )
    has_missing_key = " OR ".join(f"coalesce({name}, '') = ''" for name in USER_KEY)
    has_invalid_number = " OR ".join(
        f"({_is_present_sql(name)} AND {variant_number_sql(name)} IS NULL)"
        for name in _VALIDATED_NUMERIC_FIELDS
    )
    fault_sql = rf"""CASE
        WHEN NOT is_record THEN IF(body RLIKE r'\A[ \t\r]*\z', 'blank', 'malformed')
        WHEN {has_missing_key} THEN 'no_key'
        WHEN {has_invalid_number} OR {_CONTRIBUTION_FORMAT} = 'invalid' THEN 'ill_typed' END"""
    return (
        with_json_fields(
            lines,
            f"userId string, planOwnerId string, recordKeeperId string, {variant_fields}",
        )
        .selectExpr("object_key", "line_no", "body", f"{fault_sql} AS fault")
        .filter("fault IS NOT NULL")
    )


def validate_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid lines and return per-file line counts by fault type."""
    quarantined = write_table(find_invalid_lines(lines), quarantine_path).select(
        "object_key", "fault"
    )
    return (
        lines.selectExpr("object_key", "CAST(NULL AS STRING) AS fault")
        .union(quarantined)
        .groupBy("object_key")
        .agg(
            expr("count_if(fault IS NULL) AS line_count"),
            *(
                expr(f"count_if(fault = '{fault_type}') AS {fault_type}_count")
                for fault_type in FAULT_TYPES
            ),
            expr("count_if(fault IS NULL) - count(fault) AS valid_count"),
        )
    )


def normalize_optional_fields(lines: DataFrame) -> DataFrame:
    """Normalize fields that record keepers omit or send in varying formats to consistent types."""
    schema = """
        initContribPct variant,
        personalizationData array<variant>,
        stoplightData struct<
            outsideAccountHoldings: array<variant>,
            companyStockStoplightData: struct<unrestrictedCompanyStockPercent: double>>"""
    return parse_json_records(lines, schema).selectExpr(
        "object_key",
        "line_no",
        f"{_CONTRIBUTION_FORMAT} AS contrib_form",
        f"coalesce({WRAPPED_CONTRIBUTION}, {BARE_CONTRIBUTION}) AS init_contrib_pct",
        f"{COMPANY_STOCK_PCT} AS company_stock_pct",
        f"{is_empty_sql(HOLDINGS)} AS holdings_empty",
        f"{is_empty_sql('personalizationData')} AS personalization_empty",
    )

"""Profile schema and parsing of delivered JSON lines into typed profiles.

Field names are camel case in deliveries and lower case in the archive. Spark resolves names
case-insensitively, so the same expressions work for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    VariantType,
)

from lakeprep.functions.records import variant_number_sql, with_json_fields
from lakeprep.functions.schema import lowercase_field_names, struct_of

USER_KEY = ("userid", "planownerid", "recordkeeperid")
HAS_USER_KEY = " AND ".join(f"{name} IS NOT NULL" for name in USER_KEY)

# The service tier of managed accounts, and the investment objective of income accounts.
MANAGED_TIER = "ma"
INCOME_OBJECTIVE = "I"

_TEXT = StringType()
_NUMBER = DoubleType()
_INTEGER = IntegerType()

# Topics with a stoplight rating; each maps to a field named <topic>Stoplight.
_STOPLIGHT_TOPICS = (
    "investment",
    "savings",
    "retirementIncome",
    "companyStock",
    "risk",
    "diversification",
    "tdf",
    "initialInvestment",
    "initialSavings",
    "initialRetirementIncome",
    "initialCompanyStock",
    "registrationInvestment",
    "registrationSavings",
    "registrationRetirementIncome",
)

_STOPLIGHT_DATA = {
    **{f"{topic}Stoplight": _TEXT for topic in _STOPLIGHT_TOPICS},
    "lastUpdated": _TEXT,
    "stoplightLastUpdated": _TEXT,
    "outsideAccountHoldings": ArrayType(
        struct_of({"assetId": _TEXT, "marketValue": _NUMBER})
    ),
    "companyStockStoplightData": struct_of(
        {"unrestrictedCompanyStockPercent": _NUMBER}
    ),
}

_ENROLLMENT_EVENT = {
    "lastServiceTierChange": _TEXT,
    "serviceTier": _TEXT,
    "enrollmentChannel": _TEXT,
    "enrollmentReason": _TEXT,
}

PROFILE_FIELDS: dict[str, DataType] = {
    "userId": _TEXT,
    "recordKeeperId": _TEXT,
    "planOwnerId": _TEXT,
    "serviceTier": _TEXT,
    "userStatus": _TEXT,
    "programNumber": _TEXT,
    "lastRkClickThroughDate": _TEXT,
    "lastUpdated": _TEXT,
    "age": _INTEGER,
    "retirementAge": _INTEGER,
    "salary": _NUMBER,
    "initSalary": _NUMBER,
    "savings": _NUMBER,
    "increasedSavings": _NUMBER,
    "initContribPct": _NUMBER,
    "currentRiskValue": _NUMBER,
    "currentExpectedReturn": _NUMBER,
    "marketSigma": _NUMBER,
    "totalLcfAllocationPct": _NUMBER,
    "personalizationData": ArrayType(_TEXT),
    "stoplightData": struct_of(_STOPLIGHT_DATA),
    "enrollmentData": struct_of(
        {"enrollmentEvents": ArrayType(struct_of(_ENROLLMENT_EVENT))}
    ),
    # This object is keyed by account ID, so it is a map rather than a struct.
    "accounts": MapType(
        _TEXT, struct_of({"investmentObjective": _TEXT, "payoutAmount": _NUMBER})
    ),
}

ARCHIVE_SCHEMA = lowercase_field_names(struct_of({**PROFILE_FIELDS, "datenum": _TEXT}))

EVENTS = "enrollmentData.enrollmentEvents"
HOLDINGS = "stoplightData.outsideAccountHoldings"
COMPANY_STOCK_PCT = (
    "stoplightData.companyStockStoplightData.unrestrictedCompanyStockPercent"
)

# initContribPct is delivered as 0.05 or as {"double": 0.05}, even within one file.
BARE_CONTRIBUTION = variant_number_sql("initContribPct")
WRAPPED_CONTRIBUTION = variant_number_sql("try_variant_get(initContribPct, '$.double')")


def is_empty_sql(array_expr: str) -> str:
    """Return a SQL predicate that is true for a null or empty array. It never evaluates to null."""
    return f"coalesce(array_size({array_expr}), 0) = 0"


def with_profile_fields(lines_df: DataFrame, *field_names: str) -> DataFrame:
    """Parse ``body`` and add ``is_record`` and the given top-level profile fields (all by default)."""
    fields = {name: PROFILE_FIELDS[name] for name in field_names or PROFILE_FIELDS}
    if "initContribPct" not in fields:
        return with_json_fields(lines_df, struct_of(fields))
    parsed_df = with_json_fields(
        lines_df, struct_of({**fields, "initContribPct": VariantType()})
    )
    contribution_pct = expr(f"coalesce({WRAPPED_CONTRIBUTION}, {BARE_CONTRIBUTION})")
    return parsed_df.withColumn("initContribPct", contribution_pct)


def parse_profiles(lines_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the lines that parse as profiles, replacing ``body`` with the given fields."""
    return (
        with_profile_fields(lines_df, *field_names)
        .filter("is_record")
        .drop("is_record", "body")
    )

"""Streaming aggregations that maintain small current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.fields import field_names
from lakeprep.functions.keys import with_trailing_slash, explode_ancestor_folders
from lakeprep.operators.picks import max_by_key
from lakeprep.profiles.schema import HAS_USER_KEY, USER_KEY, parse_profiles
from lakeprep.streaming.job import StreamJob


def stream_latest_profiles(lines: DataFrame, job: StreamJob) -> DataFrame:
    """Upsert each user's latest profile. State is a running maximum, so older profiles never overwrite newer ones."""
    profiles = parse_profiles(
        lines,
        "userId",
        "planOwnerId",
        "recordKeeperId",
        "lastUpdated",
        "serviceTier",
        "salary",
        "savings",
    )
    latest_profiles = max_by_key(
        profiles.filter(HAS_USER_KEY),
        USER_KEY,
        ["lastupdated", "servicetier", "salary", "savings"],
        record_count="count(*)",
    )
    return job.keep_updated("profiles", latest_profiles, USER_KEY)


def detect_unknown_columns(
    lines: DataFrame, tables: DataFrame, job: StreamJob
) -> DataFrame:
    """Detect schema drift: fields of incoming lake records missing from the catalog ``tables`` for their folder."""
    known_columns_expr = (
        "coalesce(transform(table_columns.column_name, name -> lower(name)), array())"
    )
    table_locations = tables.filter("table_location IS NOT NULL").select(
        "database_name",
        "table_name",
        with_trailing_slash("table_location").alias("folder"),
        expr(f"{known_columns_expr} AS known"),
    )
    record_fields = field_names(lines.filter(layout.IS_NOT_RECEIPT))
    key_columns = ["database_name", "table_name", "column_name"]
    unknown_columns = (
        explode_ancestor_folders(record_fields)
        .join(table_locations, "folder")
        .selectExpr("*", "explode(array_except(names, known)) AS column_name")
        .groupBy(*key_columns)
        .agg(expr("count(*) AS record_count"), expr("min(object_key) AS example_key"))
    )
    return job.keep_updated("unknown_columns", unknown_columns, key_columns)

"""Reports on the events in vendor syncs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, expr

from lakeprep import layout
from lakeprep.functions.dates import epoch_day
from lakeprep.functions.records import parse_json_records
from lakeprep.operators.picks import min_by_key
from lakeprep.syncs.manifests import get_recognised_syncs


def aggregate_daily_traffic(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count page views, visitors and sessions per application and day, deduplicating resent events."""
    schema = "event_id bigint, time bigint, user_id bigint, session_id bigint"
    views = (
        parse_json_records(layout.filter_sync_table(lines, "pageviews"), schema)
        .filter("event_id IS NOT NULL AND time IS NOT NULL")
        .join(get_recognised_syncs(manifests), "sync_id")
    )
    dedup_order = ["time", "object_key", "line_no", "user_id", "session_id"]
    return (
        min_by_key(
            views, ["event_id", "application"], dedup_order, resent="count(*) - 1"
        )
        .groupBy(
            "application", date_from_unix_date(epoch_day("time")).alias("view_day")
        )
        .agg(
            expr("count(*) AS view_count"),
            expr("count(DISTINCT user_id) AS visitor_count"),
            expr("count(DISTINCT session_id) AS session_count"),
            expr("sum(resent) AS resent_count"),
        )
    )


def compute_partition_lag(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute each table's distribution of the lag in days from event date to sync partition date.

    ``cumulative_share`` shows how many partitions to scan to cover a given fraction of a day's events.
    """
    daily_counts = (
        parse_json_records(layout.SYNC_FILE.select(lines), "time bigint")
        .withColumn("event_day", epoch_day("time"))
        .filter("event_day IS NOT NULL")
        .groupBy("sync_id", "table_name", "event_day")
        .count()
    )
    partition_days = layout.MANIFEST.select(manifests).selectExpr(
        "sync_id", "unix_date(CAST(last_modified AS DATE)) - 1 AS partition_day"
    )
    running_total_expr = (
        "sum(record_count) OVER (PARTITION BY table_name ORDER BY lag_days)"
    )
    return (
        daily_counts.join(partition_days, "sync_id")
        .groupBy(
            "table_name", expr("try_subtract(partition_day, event_day) AS lag_days")
        )
        .agg(expr("sum(count) AS record_count"))
        .selectExpr(
            "*",
            f"{running_total_expr} / sum(record_count) OVER (PARTITION BY table_name) AS cumulative_share",
        )
    )


def estimate_frequent_pages(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which pages have at least ``min_share`` of all views, using a single-pass frequent-items sketch.

    Each task emits one sketch of bounded size, regardless of path cardinality. The error is below
    a quarter of ``min_share``, so a threshold of three quarters of ``min_share`` has no false negatives
    and excludes every page below half of it.
    """
    threshold = 0.75 * min_share
    sketch_expr = (
        f"approx_top_k(path, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    return (
        parse_json_records(layout.filter_sync_table(lines, "pageviews"), "path string")
        .filter("path IS NOT NULL")
        .selectExpr(f"{sketch_expr} AS pages", "count(*) AS total_views")
        .selectExpr("inline(pages) AS (page_path, approx_views)", "total_views")
        .filter(f"approx_views >= {threshold} * total_views")
    )

"""Monitors for the vendor's "object written" notices, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when, window

from lakeprep import layout
from lakeprep.streaming.job import StreamJob

_NOTICE_COLUMNS = ["notice_id", "object_key", "size_bytes", "event_time"]
_TOTALS_EXPRS = ("count(*) AS notice_count", "sum(size_bytes) AS total_bytes")


def _deduplicate_notices(notices: DataFrame) -> DataFrame:
    return notices.select(*_NOTICE_COLUMNS).dropDuplicates()


def aggregate_hourly_arrivals(notices: DataFrame, job: StreamJob) -> DataFrame:
    """Aggregate object counts and bytes by event-time hour and object kind."""
    is_data_file = layout.SYNC_FILE.matches() & expr(
        f"{layout.IS_OUTSIDE_MANIFESTS} AND {layout.IS_DATA_FILE}"
    )
    object_kind = (
        when(layout.MANIFEST.matches(), "manifest")
        .when(is_data_file, "data")
        .otherwise("other")
    )
    hourly_totals = (
        _deduplicate_notices(notices)
        .groupBy(window("event_time", "1 hour"), object_kind.alias("object_kind"))
        .agg(*map(expr, _TOTALS_EXPRS))
        .selectExpr(
            "window.start AS hour_start", "object_kind", "notice_count", "total_bytes"
        )
    )
    return job.keep_updated("hours", hourly_totals, ["hour_start", "object_kind"])


def sessionize_uploads(
    notices: DataFrame, job: StreamJob, gap_minutes: int = 30
) -> DataFrame:
    """Group each sync's writes into sessions (bursts) separated by more than ``gap_minutes`` of inactivity.

    The stream pre-aggregates notices into tumbling windows of that length, so no window holds two
    sessions. Adjacent windows are then merged into sessions. A late notice can therefore merge two
    sessions, and aggregation state grows only with the number of windows a sync spans.
    """
    window_totals = (
        layout.SYNC_OBJECT.select(
            _deduplicate_notices(notices.filter(layout.IS_OUTSIDE_MANIFESTS))
        )
        .groupBy("sync_id", window("event_time", f"{gap_minutes} minutes"))
        .agg(
            *map(
                expr,
                (
                    "min(event_time) AS first_time",
                    "max(event_time) AS last_time",
                    *_TOTALS_EXPRS,
                ),
            )
        )
    )
    over_clause = "OVER (PARTITION BY sync_id ORDER BY first_time)"
    is_new_session = (
        f"first_time > lag(last_time) {over_clause} + INTERVAL {gap_minutes} MINUTES"
    )
    return (
        job.keep_updated("slots", window_totals, ["sync_id", "window"])
        .selectExpr("*", f"{is_new_session} AS starts_burst")
        .selectExpr("*", f"count_if(starts_burst) {over_clause} AS burst")
        .groupBy("sync_id", "burst")
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(notice_count) AS notice_count"),
            expr("sum(total_bytes) AS total_bytes"),
        )
        .drop("burst")
    )


def find_files_after_manifest(
    notices: DataFrame, job: StreamJob, num_shards: int = 16
) -> DataFrame:
    """Find data files written up to 24 hours after their sync's manifest, regardless of notice arrival order.

    To avoid skew from large syncs, the join key is salted into ``num_shards`` shards and a sync's few
    manifests are replicated to each. A manifest is only joined to files from the same or the next day.
    """
    write_events = notices.select("object_key", "event_time")
    files = (
        layout.filter_sync_data_files(write_events)
        .dropDuplicates(write_events.columns)
        .selectExpr(
            "sync_id",
            "CAST(event_time AS DATE) AS day",
            f"pmod(hash(object_key), {num_shards}) AS shard",
            "object_key",
            "event_time AS file_time",
        )
    )
    manifests = (
        layout.MANIFEST.select(write_events)
        .selectExpr("sync_id", "event_time AS manifest_time")
        .dropDuplicates()
        .selectExpr(
            "*",
            "explode(array(CAST(manifest_time AS DATE), CAST(manifest_time AS DATE) + 1)) AS day",
        )
        .selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS shard")
    )
    alerts = (
        files.join(manifests, ["sync_id", "day", "shard"])
        .filter(
            "file_time > manifest_time AND file_time <= manifest_time + INTERVAL 24 HOURS"
        )
        .select("sync_id", "object_key", "file_time", "manifest_time")
    )
    return job.append_to("alerts", alerts)

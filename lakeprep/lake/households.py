"""Derive household job state from event bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeprep import layout
from lakeprep.functions.records import parse_json_records
from lakeprep.operators.picks import max_by_key


def get_latest_job_states(lines_df: DataFrame) -> DataFrame:
    """Return each job's latest status by event time, tolerating late-arriving and duplicate events."""
    events_df = parse_json_records(
        lines_df.filter(f"startswith(object_key, '{layout.HOUSEHOLD_JOB_FOLDER}')"),
        "job_id bigint, event_id bigint, time bigint, household_id bigint, status string",
    ).filter("job_id IS NOT NULL AND event_id IS NOT NULL AND time IS NOT NULL")
    return max_by_key(
        events_df,
        ["job_id"],
        ["time", "event_id", "object_key", "line_no", "household_id", "status"],
        first_time_ms="min(time)",
        event_count="count(DISTINCT event_id)",
        ever_failed="any(status <=> 'failed')",
    ).selectExpr(
        "job_id",
        "household_id",
        "status AS job_status",
        "first_time_ms",
        "time AS last_time_ms",
        "event_count",
        "ever_failed",
    )

"""Build a deduplicated table of all site events exported by the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date

from lakeprep import layout
from lakeprep.functions.dates import epoch_day
from lakeprep.functions.records import with_json_fields, with_record
from lakeprep.operators.joins import join_salted
from lakeprep.operators.picks import min_by_key
from lakeprep.sinks.tables import VersionedTable, save_table
from lakeprep.sources.store import ObjectStore
from lakeprep.syncs.manifests import classify_store
from lakeprep.syncs.visitors import get_current_segments, resolve_visitor_ids
from lakeprep.workspace import stage

_EVENT_KEY = ["application", "table_name", "event_id"]
_RESOLVED_VISITOR_KEY = ["application", "final_user_id"]
_EVENT_FIELDS_SCHEMA = (
    "event_id bigint, time bigint, user_id bigint, session_id bigint, path string"
)
_IS_EVENT = "event_id IS NOT NULL AND time IS NOT NULL"


def build_event_table(vendor: ObjectStore, table_path: str) -> DataFrame:
    """Write and return the deduplicated events of all syncs, partitioned by application and event day.

    The earliest occurrence of each event is kept. ``record`` holds all its fields, ``final_user_id`` is
    the visitor's id after resolving merges, and ``segment`` is that visitor's current segment. Each
    run writes a new version of ``events``; unrecognised syncs and invalid event lines are quarantined.
    """
    verdicts = classify_store(vendor, f"{table_path}/quarantine/syncs")
    syncs = verdicts.filter("verdict = 'ok'").select("sync_id", "application")
    files = layout.SYNC_FILE.select(vendor.live_listing(""))
    user_lines = vendor.lines_of(files.filter("table_name = 'users'"), numbered=True)
    migration_lines = vendor.lines_of(files.filter("table_name = 'user_migrations'"))
    event_files = files.filter(
        f"table_name NOT IN ('users', 'user_migrations') AND {layout.IS_DATA_FILE}"
    )

    lines = vendor.lines_of(
        event_files.join(syncs, "sync_id"),
        numbered=True,
        carried=["application", "table_name"],
    )
    parsed = stage(with_json_fields(lines, _EVENT_FIELDS_SCHEMA))
    rejected = parsed.filter(f"NOT ({_IS_EVENT})").select(
        "object_key", "line_no", "body"
    )
    save_table(rejected, f"{table_path}/quarantine/lines")
    dedup_order = [
        "time",
        "object_key",
        "line_no",
        "user_id",
        "session_id",
        "path",
        "body",
    ]
    events = stage(min_by_key(parsed.filter(_IS_EVENT), _EVENT_KEY, dedup_order))

    visitors = (
        events.select("application", "user_id")
        .distinct()
        .join(
            resolve_visitor_ids(migration_lines).withColumnRenamed(
                "from_user_id", "user_id"
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "application",
            "user_id",
            "coalesce(final_user_id, user_id) AS final_user_id",
        )
        .join(
            get_current_segments(user_lines, syncs).toDF(
                *_RESOLVED_VISITOR_KEY, "segment"
            ),
            _RESOLVED_VISITOR_KEY,
            "left",
        )
    )
    enriched = with_record(
        join_salted(events, visitors, ["application", "user_id"], _EVENT_KEY, "left")
    ).select(
        *_EVENT_KEY,
        col("time").alias("time_ms"),
        date_from_unix_date(epoch_day("time")).alias("event_day"),
        col("object_key").alias("source_key"),
        *("user_id", "session_id", "path", "final_user_id", "segment", "record"),
    )
    table = VersionedTable(vendor.spark, f"{table_path}/events", enriched.schema)
    table.replace(enriched, ["application", "event_day"])
    return table.read()

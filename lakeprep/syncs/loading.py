"""Load vendor sync records into columnar lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, struct

from lakeprep import layout
from lakeprep.functions.records import with_record
from lakeprep.sinks.tables import append_missing, save_table
from lakeprep.sources.store import ObjectStore
from lakeprep.syncs.ledger import mark_done, get_pending_syncs
from lakeprep.workspace import cached, stage

PARTITION = ("application", "table_name", "datenum")
RECORDS_FOLDER = "tables/sync_records/"
REJECTED_LINES_FOLDER = "quarantine/sync_lines/"
HELD_SYNCS_FOLDER = "quarantine/syncs/"
SYNCS_PER_LOAD = 20_000

_LOAD_ORDER = ("datenum", "sync_id")


def load_pending_syncs(
    vendor: ObjectStore, lake: ObjectStore, syncs_per_load: int = SYNCS_PER_LOAD
) -> DataFrame:
    """Load all pending syncs, partitioned by application, table and day, and return counts per partition.

    Unrecognised syncs are quarantined and stay pending. A large backlog is processed in batches
    of ``syncs_per_load``, which bounds the file listing and the work lost if a run is interrupted.
    Batches are ordered by day, so each writes few partitions and rereads only one day from earlier batches.
    """
    syncs = get_pending_syncs(vendor, lake)
    save_table(
        syncs.filter("verdict != 'ok'"), lake.files.folder_uri(HELD_SYNCS_FOLDER)
    )
    pending = syncs.filter("verdict = 'ok'").select("sync_id", "application", "datenum")
    all_counts = None
    while True:
        batch = pending.orderBy(*_LOAD_ORDER).take(syncs_per_load)
        is_in_batch = _is_at_or_before(batch[-1]) if batch else lit(False)
        counts = _load_and_mark_done(vendor, lake, pending.filter(is_in_batch), batch)
        all_counts = counts if all_counts is None else all_counts.union(counts)
        if len(batch) < syncs_per_load:
            break
        pending = pending.filter(~is_in_batch)
    return all_counts.groupBy(*PARTITION).agg(
        expr("count(*) AS sync_count"),
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("file_count", "record_count", "rejected_count")
        ),
    )


def _is_at_or_before(cutoff: Row) -> Column:
    return struct(*_LOAD_ORDER) <= struct(
        *(lit(cutoff[name]).cast("string").alias(name) for name in _LOAD_ORDER)
    )


def _load_and_mark_done(
    vendor: ObjectStore, lake: ObjectStore, syncs: DataFrame, batch: list[Row]
) -> DataFrame:
    """Append the syncs' lines, skipping any written by an interrupted load, then mark the syncs as done."""
    lines = vendor.read_lines([f"{sync.sync_id}/" for sync in batch], numbered=True)
    parsed = with_record(
        layout.filter_sync_data_files(lines).join(syncs, "sync_id")
    ).selectExpr(
        "sync_id",
        "object_key AS source_key",
        "line_no",
        "record",
        "IF(is_record, NULL, body) AS body",
        *PARTITION,
    )
    dedup_keys = ["source_key", "line_no"]
    date_filter = col("datenum").isin(sorted({sync.datenum for sync in batch}))
    with cached(parsed):
        records = parsed.filter("body IS NULL").drop("body")
        append_missing(
            records,
            lake.files.folder_uri(RECORDS_FOLDER),
            dedup_keys,
            date_filter,
            PARTITION,
        )
        rejected = parsed.filter("body IS NOT NULL").drop("record")
        append_missing(
            rejected,
            lake.files.folder_uri(REJECTED_LINES_FOLDER),
            dedup_keys,
            date_filter,
        )
        counts = stage(
            parsed.groupBy(*PARTITION, "sync_id").agg(
                expr("count_if(line_no = 1) AS file_count"),
                expr("count_if(body IS NULL) AS record_count"),
                expr("count(body) AS rejected_count"),
            )
        )
    mark_done(vendor, lake, syncs)
    return counts

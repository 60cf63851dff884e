"""Streaming ingestion of manifests, vendor records and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeprep import layout
from lakeprep.functions.records import with_record_flag
from lakeprep.landing.relayout import FOLDER, lines_of
from lakeprep.plans.landing import plan_by_file_date
from lakeprep.sources.store import ObjectStore
from lakeprep.streaming.job import StreamJob
from lakeprep.syncs.ledger import parse_done_markers, filter_pending_manifests
from lakeprep.syncs.loading import PARTITION
from lakeprep.syncs.manifests import classify_manifests
from lakeprep.workspace import cached, stage

_SYNC_SCHEMA = (
    "sync_id string, application string, datenum string, outcome string, "
    "file_count bigint, total_bytes bigint, verdict string"
)
_PARTITION_SCHEMA = "application string, table_name string, datenum string"
_RECORD_KEY = ["digest", *PARTITION]


def ingest_manifests(
    manifests: DataFrame, vendor: ObjectStore, lake_listing: DataFrame, job: StreamJob
) -> DataFrame:
    """Write each new pending sync to ``ledger``, or to ``quarantine`` if it matches no rule.

    An inventory is aggregated once up front; without one, only these syncs' folders are listed.
    Returns the union of both tables, distinguished by ``outcome``.
    """
    ledger = job.table("ledger", _SYNC_SCHEMA)
    quarantine = job.table("quarantine", _SYNC_SCHEMA)

    def aggregate_sync_sizes(listing: DataFrame) -> DataFrame:
        files_by_sync = layout.filter_sync_data_files(listing).groupBy("sync_id")
        return files_by_sync.agg(
            expr("count(*) AS file_count"), expr("sum(size_bytes) AS total_bytes")
        )

    inventory_sizes = (
        None
        if vendor.inventory is None
        else stage(aggregate_sync_sizes(vendor.inventory))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sizes = (
                aggregate_sync_sizes(vendor.listing_of(batch_df, "sync_id"))
                if inventory_sizes is None
                else inventory_sizes
            )
            with cached(batch_df.join(sizes, "sync_id", "left").fillna(0)) as syncs:
                ledger.write(syncs.filter("outcome = 'accepted'"), batch_id)
                quarantine.write(syncs.filter("outcome != 'accepted'"), batch_id)

    classified_syncs = classify_manifests(
        filter_pending_manifests(manifests, lake_listing)
    ).selectExpr(
        "sync_id",
        "application",
        "datenum",
        "verdict",
        "IF(verdict = 'ok', 'accepted', 'quarantined') AS outcome",
    )
    job.run(classified_syncs, write_batch)
    return ledger.read().union(quarantine.read())


class SyncRecords:
    """A streaming sink for vendor records, partitioned by application, table and day.

    Records are deduplicated within each partition, however often or late they are redelivered. This
    needs no streaming state: each batch is anti-joined against the SHA-256 digests stored in the
    partitions it touches. Malformed lines and lines from unknown syncs go to ``quarantine``.
    """

    def __init__(self, job: StreamJob) -> None:
        self.records = job.table(
            "records",
            f"source_key string, body string, digest binary, {_PARTITION_SCHEMA}",
        )
        self.quarantine = job.table(
            "quarantine", "source_key string, body string, fault string"
        )
        self._totals = job.table("totals", f"{_PARTITION_SCHEMA}, count bigint")

    def write(self, lines: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. ``lines`` must include the partition columns, which are null for unknown syncs."""
        flagged_lines = with_record_flag(lines).selectExpr(
            "object_key AS source_key",
            "body",
            "unhex(sha2(body, 256)) AS digest",
            "CASE WHEN application IS NULL THEN 'unknown_sync' WHEN NOT is_record THEN 'malformed' END AS fault",
            *PARTITION,
        )
        with cached(flagged_lines):
            self.quarantine.write(flagged_lines.filter("fault IS NOT NULL"), batch_id)
            with cached(
                self._not_stored(
                    flagged_lines.filter("fault IS NULL"), batch_id
                ).dropDuplicates(_RECORD_KEY)
            ) as new_records:
                self.records.write(new_records, batch_id, PARTITION)
                self._totals.write(new_records.groupBy(*PARTITION).count(), batch_id)

    def counts(self) -> DataFrame:
        """Return the number of records in each partition."""
        return (
            self._totals.read()
            .groupBy(*PARTITION)
            .agg(expr("sum(count) AS record_count"))
        )

    def _not_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        overlapping_partitions = self._totals.read_before(batch_id).join(
            df.select(*PARTITION).distinct(), list(PARTITION)
        )
        prior_batches = (
            overlapping_partitions.select("batch_id", "datenum").distinct().collect()
        )
        date_filter = col("datenum").isin(
            sorted({row.datenum for row in prior_batches})
        )
        existing_records = self.records.read(
            {row.batch_id for row in prior_batches}
        ).filter(date_filter)
        return df.join(existing_records, _RECORD_KEY, "left_anti")


def ingest_sync_records(
    lines: DataFrame, manifests: DataFrame, lake_listing: DataFrame, job: StreamJob
) -> DataFrame:
    """Write incoming lines to the job's :class:`SyncRecords`, skipping lines from completed syncs."""
    routes = classify_manifests(manifests).select("sync_id", "application", "datenum")
    syncs = stage(routes.join(parse_done_markers(lake_listing), "sync_id", "full"))
    sink = SyncRecords(job)
    job.run(
        layout.filter_sync_data_files(lines)
        .join(syncs, "sync_id", "left")
        .filter("done_time IS NULL"),
        sink.write,
    )
    return sink.counts()


def ingest_landed_files(files: DataFrame, job: StreamJob) -> DataFrame:
    """Append the records in landed ``files`` (a listing with ``body``) to ``records``, partitioned by day.

    Invalid lines go to ``quarantine``. Returns file and line counts per record keeper, plan owner and day.
    """
    routed_files = plan_by_file_date(files.filter(layout.IS_FILE)).select(
        "source_key", "body", *FOLDER
    )
    line_schema = lines_of(routed_files).schema
    records = job.table("records", line_schema)
    quarantine = job.table("quarantine", line_schema)
    totals = job.table(
        "totals",
        "keeper string, plan_owner string, datenum string, kind string, count bigint",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_record_flag(lines_of(batch_df))) as lines:
            records.write(lines.filter("is_record"), batch_id, ["datenum"])
            quarantine.write(lines.filter("NOT is_record"), batch_id)
            ingested_items = batch_df.selectExpr(*FOLDER, "'file' AS kind").union(
                lines.selectExpr(*FOLDER, "IF(is_record, 'record', 'rejected') AS kind")
            )
            totals.write(ingested_items.groupBy(*FOLDER, "kind").count(), batch_id)

    job.run(routed_files, write_batch)
    count_exprs = [
        expr(f"sum(IF(kind = '{kind}', count, 0)) AS {kind}_count")
        for kind in ("file", "record", "rejected")
    ]
    return totals.read().groupBy(*FOLDER).agg(*count_exprs)

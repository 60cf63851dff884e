"""Streaming jobs that poll live stores for new files.

Each poll lists the store, appends unseen files to the job's arrival log, and streams that log.
Spark's built-in file source would skip names that start with ``_`` or ``.``. Done markers,
manifests and catalog definitions are reloaded on every poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeprep import layout
from lakeprep.catalog.client import Catalog
from lakeprep.sources.store import ObjectStore
from lakeprep.streaming import current, ingest
from lakeprep.streaming.job import StreamJob
from lakeprep.syncs.ledger import list_done_markers, filter_pending_manifests
from lakeprep.workspace import stage


def watch_manifests(
    vendor: ObjectStore, lake: ObjectStore, job: StreamJob
) -> DataFrame:
    """Record each sync with a new manifest in the ledger, or quarantine it if it is unrecognized."""

    def poll(poll_job: StreamJob) -> DataFrame:
        manifests = vendor.with_bodies(
            poll_job.arrivals(vendor.file_listing(layout.MANIFEST.prefix))
        )
        return ingest.ingest_manifests(
            manifests, vendor, list_done_markers(lake), poll_job
        )

    return job.in_turns(poll)


def watch_sync_records(
    vendor: ObjectStore, lake: ObjectStore, job: StreamJob
) -> DataFrame:
    """Append records from new sync files to their partitions, deduplicating redelivered records.

    Files that arrive before their sync's manifest are deferred until it exists. Later files are ingested on arrival.
    """

    def poll(poll_job: StreamJob) -> DataFrame:
        done_markers = list_done_markers(lake)
        manifests = stage(
            vendor.with_bodies(
                filter_pending_manifests(
                    vendor.listing(layout.MANIFEST.prefix), done_markers
                )
            )
        )
        files = vendor.listing_of(layout.MANIFEST.select(manifests), "sync_id").filter(
            layout.IS_DATA_FILE
        )
        return ingest.ingest_sync_records(
            vendor.lines_of(poll_job.arrivals(files)), manifests, done_markers, poll_job
        )

    return job.in_turns(poll)


def watch_landing(landing: ObjectStore, job: StreamJob) -> DataFrame:
    """Append records from newly landed profile files to a table partitioned by day."""

    def poll(poll_job: StreamJob) -> DataFrame:
        files = poll_job.arrivals(landing.file_listing(layout.LANDING_FOLDER))
        return ingest.ingest_landed_files(landing.with_bodies(files), poll_job)

    return job.in_turns(poll)


def watch_profiles(deliveries: ObjectStore, job: StreamJob) -> DataFrame:
    """Upsert each user's latest profile as deliveries arrive."""

    def poll(poll_job: StreamJob) -> DataFrame:
        files = poll_job.arrivals(deliveries.file_listing(layout.DELIVERY_FOLDER))
        return current.stream_latest_profiles(deliveries.lines_of(files), poll_job)

    return job.in_turns(poll)


def watch_columns(
    catalog: Catalog, folder: str, job: StreamJob, database: str = layout.RAW_DATABASE
) -> DataFrame:
    """Detect fields in new files under a lake folder that are missing from their catalog tables."""

    def poll(poll_job: StreamJob) -> DataFrame:
        lines = catalog.lake.lines_of(
            poll_job.arrivals(catalog.lake.file_listing(folder))
        )
        return current.detect_unknown_columns(
            lines, catalog.tables_frame(catalog.definitions(database)), poll_job
        )

    return job.in_turns(poll)

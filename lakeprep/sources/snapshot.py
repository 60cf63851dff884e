"""Snapshots of the object stores and the catalog, saved as Parquet tables.

Reports query the snapshot tables directly. Jobs that read or copy files run against a restored
copy in scratch space, so they can be tested without touching the live stores.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakeprep.catalog.client import PARTITIONS_SCHEMA, TABLES_SCHEMA
from lakeprep.layout import SYNC_DONE_MARKER, IS_OUTSIDE_MANIFESTS
from lakeprep.profiles.schema import ARCHIVE_SCHEMA
from lakeprep.session import configure_session, get_io_parallelism
from lakeprep.sinks.tables import write_table
from lakeprep.sources.restoring import OnDemandStore
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import new_scratch_folder, new_scratch_tree

LISTING_SCHEMA = (
    "object_key string, last_modified timestamp_ntz, size_bytes bigint, etag string"
)
LINES_SCHEMA = "object_key string, line_no bigint, body string"

TABLE_SCHEMAS = {
    "profile_lines": LINES_SCHEMA,
    "profiles": ARCHIVE_SCHEMA,
    "landing_files": f"{LISTING_SCHEMA}, body string",
    "vendor_objects": LISTING_SCHEMA,
    "sync_manifests": "object_key string, last_modified timestamp_ntz, body string",
    "sync_lines": LINES_SCHEMA,
    "object_notices": (
        "notice_id bigint, object_key string, size_bytes bigint, event_time timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "lake_objects": LISTING_SCHEMA,
    "lake_lines": LINES_SCHEMA,
    "extract_lines": LINES_SCHEMA,
    "catalog_tables": TABLES_SCHEMA,
    "catalog_partitions": f"{PARTITIONS_SCHEMA}, create_time timestamp_ntz",
    "movies": "movie_title string, year string, rating double",
}


class Snapshot:
    """A set of tables stored as ``<name>.parquet`` under ``folder``.

    With ``on_demand``, each store is an :class:`OnDemandStore`, which suits jobs that access only some of its files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, on_demand: bool = False
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self.on_demand = on_demand

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(
        self, name: str, arrival_columns: Sequence[str], min_batches: int = 2
    ) -> DataFrame:
        """Replay a table as a file stream of at least ``min_batches`` micro-batches.

        Rows are range-partitioned into files by ``arrival_columns``. File order is not guaranteed.
        """
        source_path = new_scratch_folder(self.spark, name)
        num_files = max(get_io_parallelism(self.spark), min_batches)
        written = write_table(
            self.table(name).repartitionByRange(num_files, *arrival_columns),
            source_path,
        )
        files_per_batch = max(len(written.inputFiles()) // min_batches, 1)
        reader = self.spark.readStream.schema(written.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def store(
        self,
        label: str,
        inventory: DataFrame | None = None,
        objects: DataFrame | None = None,
        lines: DataFrame | None = None,
        documents: DataFrame | None = None,
    ) -> ObjectStore:
        """Create a store in scratch space containing the given files.

        A file's content comes from ``lines`` or from the ``body`` of its row in ``documents``. Files
        that appear only in ``objects`` are empty. Restoring cannot preserve modification times, so
        timestamps, sizes and ETags come from ``inventory``.
        """
        root = new_scratch_tree(self.spark, label)
        content_sources = [
            (objects, "0L", "''"),
            (lines, "line_no", r"concat(body, '\n')"),
            (documents, "1L", "body"),
        ]
        chunk_dfs = [
            df.selectExpr(
                "object_key", f"{position_expr} AS position", f"{text_expr} AS text"
            )
            for df, position_expr, text_expr in content_sources
            if df is not None
        ]
        if chunk_dfs and self.on_demand:
            return OnDemandStore(root, inventory, reduce(DataFrame.union, chunk_dfs))
        store = ObjectStore(self.spark, root, inventory, escaped=True)
        if chunk_dfs:
            store.write_files(reduce(DataFrame.union, chunk_dfs))
        return store

    def landing_store(self) -> ObjectStore:
        """Restore the landing store with all its files."""
        files = self.table("landing_files")
        return self.store("landing", files.drop("body"), documents=files)

    def vendor_store(self, listed: bool = True) -> ObjectStore:
        """Restore the vendor store. If ``listed`` is false, include only manifests and files with lines."""
        manifests = self.table("sync_manifests")
        lines = self.table("sync_lines")
        if listed:
            files = self.table("vendor_objects").filter(IS_OUTSIDE_MANIFESTS)
        else:
            files = lines.select("object_key").distinct()
        inventory = files.unionByName(manifests.drop("body"), allowMissingColumns=True)
        return self.store(
            "vendor", inventory, files if listed else None, lines, manifests
        )

    def lake_store(self, whole: bool = False) -> ObjectStore:
        """Restore the lake for a job that appends to it: only done markers, or all files if ``whole``."""
        listing = self.table("lake_objects")
        if whole:
            return self.store("lake", listing, listing, self.table("lake_lines"))
        return self.store("lake", listing, listing.filter(SYNC_DONE_MARKER.matches()))

    def lines_store(self, name: str) -> ObjectStore:
        """Restore a store from the file lines in the table ``name``."""
        return self.store(name, lines=self.table(name))

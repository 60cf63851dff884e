"""Lake job entry points. Each reads the snapshot in ``data_dir`` and writes any output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.lake import compaction, households, inventory, schemas
from lakeprep.sources.snapshot import Snapshot
from lakeprep.workspace import leaves_only_its_result, new_scratch_folder


def lake_folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's folder tree with counts and sizes at every level."""
    return inventory.build_folder_tree(Snapshot(spark, data_dir).table("lake_objects"))


def lake_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate the content of an earlier file in the same table."""
    return inventory.find_duplicate_files(
        Snapshot(spark, data_dir).table("lake_objects")
    )


def lake_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in lake tables that are missed when reading by date partition."""
    return inventory.find_misplaced_files(
        Snapshot(spark, data_dir).table("lake_objects")
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each date partition into Parquet and return its record and file counts."""
    return compaction.compact_partitions(
        Snapshot(spark, data_dir).table("lake_lines"),
        new_scratch_folder(spark, "compacted"),
    )


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table's columns were added, were dropped or changed type."""
    return schemas.build_drift_timeline(Snapshot(spark, data_dir).table("lake_lines"))


@leaves_only_its_result
def schema_compatible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw files that have similar field sets."""
    return schemas.cluster_files_by_schema(
        Snapshot(spark, data_dir).table("lake_lines")
    )


def household_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each household job."""
    return households.get_latest_job_states(
        Snapshot(spark, data_dir).table("lake_lines")
    )

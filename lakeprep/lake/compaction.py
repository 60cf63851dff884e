"""Compact the lake's small JSON files into fewer, larger Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, input_file_name

from lakeprep import layout
from lakeprep.functions.records import with_record
from lakeprep.sinks.quarantine import write_with_quarantine
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage


def compact_folder(lake: ObjectStore, folder: str, table_path: str) -> DataFrame:
    """Compact the JSON files in a lake folder's date partitions into Parquet."""
    return compact_partitions(lake.read_lines([folder], numbered=True), table_path)


def compact_partitions(
    lines_df: DataFrame, table_path: str, bytes_per_file: int = 512 << 20
) -> DataFrame:
    """Compact the date partitions in ``lines_df`` and return per-partition counts read back from the output.

    Each partition gets one file per ``bytes_per_file`` of JSON, capped at its source file count.
    Records are stored as VARIANT, which Parquet shreds into typed columns without a shared schema.
    Invalid lines are quarantined. Each partition is staged and then swapped in as a whole, so readers
    never see duplicate or partial data.
    """
    source_df = layout.filter_date_folders(
        lines_df.filter(layout.IS_NOT_RECEIPT)
    ).selectExpr(
        "concat(table_root, date_folder, '/') AS partition_folder",
        "object_key AS source_key",
        "line_no",
        "body",
    )
    sizes_df = stage(
        source_df.groupBy("partition_folder").agg(
            expr("count(DISTINCT source_key) AS source_files"),
            expr("count(*) AS line_count"),
            expr(
                f"ceil(sum(octet_length(body) + 1) / {bytes_per_file}) AS files_needed"
            ),
        )
    )
    file_bucket = expr(
        "pmod(xxhash64(source_key, line_no), least(source_files, files_needed))"
    )
    multi_file_df = sizes_df.filter("files_needed > 1")
    salted_df = source_df.join(multi_file_df, "partition_folder", "left").repartition(
        "partition_folder", file_bucket
    )
    parsed_df = with_record(salted_df.select(*source_df.columns))
    output_counts_df = (
        write_with_quarantine(
            parsed_df, table_path, ["partition_folder"], rebalance=False
        )
        .select("partition_folder", input_file_name().alias("file"))
        .groupBy("partition_folder")
        .agg(
            expr("count(*) AS record_count"),
            expr("count(DISTINCT file) AS written_files"),
        )
    )
    return (
        sizes_df.join(output_counts_df, "partition_folder", "left")
        .fillna(0)
        .withColumn("rejected_count", expr("line_count - record_count"))
        .select(
            "partition_folder",
            "source_files",
            "record_count",
            "rejected_count",
            "written_files",
        )
    )

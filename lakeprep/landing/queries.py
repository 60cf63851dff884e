"""Landing job entry points. Each reads the snapshot in ``data_dir`` and writes its output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.landing import relayout
from lakeprep.layout import EXTRACT_NAME
from lakeprep.sources.snapshot import Snapshot
from lakeprep.workspace import leaves_only_its_result, new_scratch_folder


@leaves_only_its_result
def landing_relayout(
    spark: SparkSession, data_dir: str, default_datenum: str = "20191209"
) -> DataFrame:
    """Copy landed objects into partitions for the landing folder marker's date and return their destinations."""
    snapshot = Snapshot(spark, data_dir)
    copy_results_df = relayout.relayout(
        snapshot.landing_store(), snapshot.store("lake"), default_datenum
    )
    return copy_results_df.drop("error")


def landing_relayout_by_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the lines of landed files by file date and return each file's destination."""
    files_df = Snapshot(spark, data_dir).table("landing_files")
    return relayout.load_by_file_date(
        files_df, new_scratch_folder(spark, "landed_lines")
    )


@leaves_only_its_result
def landing_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build extracts from the landed files and return control totals per record keeper and day."""
    snapshot = Snapshot(spark, data_dir)
    extract_result = relayout.relayout_and_extract(
        snapshot.landing_store(), snapshot.store("lake")
    )
    return extract_result.totals.filter("record_count > 0").select(
        "keeper",
        "datenum",
        EXTRACT_NAME.build().alias("extract_name"),
        "record_count",
        "user_count",
        "income_users",
        "payout_total",
    )

"""Movie jobs that read the snapshot in ``data_dir`` and write their outputs to scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeprep.functions.sql import literal
from lakeprep.movies import decades
from lakeprep.sources.paths import qualify_path
from lakeprep.sources.snapshot import TABLE_SCHEMAS, Snapshot
from lakeprep.workspace import (
    leaves_only_its_result,
    new_scratch_folder,
    register_scratch_cleanup,
)


@leaves_only_its_result
def movie_decade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV report of title counts and mean ratings per decade from a catalog table."""
    database = f"trial_{uuid.uuid4().hex[:12]}_movies"
    movies_path = qualify_path(spark, Snapshot(spark, data_dir).path("movies"))
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {literal(new_scratch_folder(spark, 'database'))}"
    )
    register_scratch_cleanup(lambda: spark.sql(f"DROP DATABASE {database} CASCADE"))
    # An explicit LOCATION makes the table external, so dropping it does not delete the data files.
    spark.sql(
        f"CREATE TABLE {database}.movies ({TABLE_SCHEMAS['movies']}) USING parquet LOCATION {literal(movies_path)}"
    )
    return decades.write_decade_report(
        spark, database, "movies", new_scratch_folder(spark, "report")
    )


def movie_top_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten decades with the most movies."""
    return decades.get_top_decades(Snapshot(spark, data_dir).table("movies"))


def movies_by_decade_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all movies as CSV partitioned by decade, and read them back."""
    return decades.write_by_decade(
        Snapshot(spark, data_dir).table("movies"), new_scratch_folder(spark, "decades")
    )

"""Lossless CSV I/O: UTF-8, a header row, doubled quotes, and nulls distinct from empty strings."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeprep.functions.sql import identifier, literal
from lakeprep.sinks.writers import (
    get_filesystem_options,
    preserve_write_parallelism,
    save_files,
)
from lakeprep.sources.files import Folder
from lakeprep.sources.paths import batched_listing, escape_glob

SUCCESS_MARKER = "_SUCCESS"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV files at ``path``, writing nulls as empty fields and empty strings as ``""``."""
    save_files(
        df,
        path,
        "csv",
        "overwrite",
        {**CSV_OPTIONS, "partitionOverwriteMode": "static"},
        partition_by,
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files written by this module, using an explicit schema."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    with batched_listing(spark):
        return reader.csv([escape_glob(path) for path in paths])


def write_named_csvs(
    df: DataFrame,
    key_column: str,
    output: Folder,
    keys: Sequence[str],
    single_file: bool = False,
) -> None:
    """Write each row to the subfolder of ``output`` named by its ``key_column``, in a single job.

    Only the folders in ``keys`` are overwritten. Each gets a ``_SUCCESS`` marker once complete, and a
    folder with no rows gets a header-only file. ``single_file`` writes one file per folder from a
    single task, so it is only suitable for small outputs.
    """
    if not keys:
        return
    columns = df.drop(key_column).columns
    repartitioned_df = (
        df.repartition(key_column) if single_file else df.hint("rebalance", key_column)
    )
    locations = {key: output.folder_uri(key) for key in keys}
    _overwrite_locations(
        repartitioned_df.select(*columns, key_column), locations, output.uri
    )
    header = (",".join(columns) + "\n").encode()
    for key in keys:
        if not any(info.is_file for _, info in output.entries(key)):
            output.write(f"{key}/part-00000.csv", [header])
        output.write(f"{key}/{SUCCESS_MARKER}", [])


def _overwrite_locations(
    df: DataFrame, locations: Mapping[str, str], root_uri: str
) -> None:
    """Partition ``df`` by its last column and overwrite the location mapped to each value.

    ``partitionBy`` only supports ``column=value`` folder names. Table partitions can have custom
    locations, so the rows are written through a temporary external table.
    """
    spark = df.sparkSession
    table = f"lakeprep_csv_{uuid.uuid4().hex}"
    partition_column = identifier(df.columns[-1])
    columns_sql = ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in df.dtypes
    )
    options = {
        **CSV_OPTIONS,
        **get_filesystem_options(root_uri),
        "partitionOverwriteMode": "static",
    }
    options_sql = ", ".join(
        f"{literal(name)} {literal(value)}" for name, value in options.items()
    )
    partitions_sql = " ".join(
        f"PARTITION ({partition_column} = {literal(value)}) LOCATION {literal(location)}"
        for value, location in locations.items()
    )
    staging = Folder(f"{root_uri}/_{table}")
    staging.make_folder("")
    spark.sql(
        f"CREATE TABLE {table} ({columns_sql}) USING csv OPTIONS ({options_sql}) "
        f"PARTITIONED BY ({partition_column}) LOCATION {literal(staging.uri)}"
    )
    try:
        spark.sql(f"ALTER TABLE {table} ADD {partitions_sql}")
        with preserve_write_parallelism(spark):
            df.write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE {table}")
        if staging.existing([""]):
            staging.filesystem.delete_dir(staging.base)

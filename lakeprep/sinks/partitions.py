"""Writer for Parquet tables whose partition count grows with the data.

Spark commits a dynamic partition overwrite by moving partitions sequentially in a single process.
Here each task overwrites the files of its own small partitions, so that work is distributed too.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif

from lakeprep.operators.joins import join_summary
from lakeprep.session import get_io_parallelism
from lakeprep.sinks.tables import save_table
from lakeprep.sources.files import Folder
from lakeprep.sources.paths import format_partition_path, qualify_path
from lakeprep.workspace import stage_with_count

SMALL_PARTITION_BYTES = 32 << 20

_SINGLE_FILE_NAME = "part-00000.parquet"


def save_many_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], row_bytes_sql: str
) -> None:
    """Overwrite the partitions present in ``df``.

    ``partition_by`` must name string columns. ``row_bytes_sql`` is a SQL expression for the row size.

    A small partition is a single file with a fixed name that is replaced atomically, so task retries
    and reruns are idempotent. Partitions that are large or already contain other files use Spark's writer.
    """
    spark = df.sparkSession
    columns = list(partition_by)
    table_root = Folder(qualify_path(spark, path))
    n_tasks = get_io_parallelism(spark)

    def needs_multiple_files(partition: dict) -> bool:
        folder = format_partition_path(columns, [partition[name] for name in columns])
        return partition["is_large"] or any(
            key != folder + _SINGLE_FILE_NAME for key, _ in table_root.entries(folder)
        )

    def filter_multi_file(batches):
        for batch in batches:
            yield batch.filter(
                pa.array(
                    table_root.overlapped(needs_multiple_files, batch.to_pylist()),
                    pa.bool_(),
                )
            )

    def write_partition(values, partition):
        buffer = pa.BufferOutputStream()
        pq.write_table(partition.drop_columns(columns), buffer, store_schema=False)
        table_root.write(
            format_partition_path(columns, [value.as_py() for value in values])
            + _SINGLE_FILE_NAME,
            [buffer.getvalue()],
        )
        return pa.table({"n_rows": [partition.num_rows]})

    # Empty strings and nulls map to the same partition folder.
    df = df.withColumns({name: nullif(name, lit("")) for name in columns})
    sizes_df = df.groupBy(*columns).agg(
        expr(f"sum({row_bytes_sql}) > {SMALL_PARTITION_BYTES} AS is_large")
    )
    multi_file_df, n_multi_file = stage_with_count(
        sizes_df.repartition(n_tasks).mapInArrow(filter_multi_file, sizes_df.schema)
    )
    table_root.make_folder("")
    if n_multi_file:
        save_table(
            join_summary(df, multi_file_df.drop("is_large"), columns, "left_semi"),
            path,
            columns,
        )
        df = join_summary(df, multi_file_df.drop("is_large"), columns, "left_anti")
    row_counts_df = (
        df.repartition(n_tasks, *columns)
        .groupBy(*columns)
        .applyInArrow(write_partition, "n_rows bigint")
    )
    row_counts_df.write.format("noop").mode("append").save()

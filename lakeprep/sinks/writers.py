"""Write helpers shared by all sinks: row distribution across tasks and common writer options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lakeprep.session import scoped_settings


def get_filesystem_options(path: str) -> dict[str, str]:
    """Return writer options for ``path``, disabling checksum sidecar files on the local file system."""
    if not path.startswith("file:"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def preserve_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prevent AQE from coalescing small shuffles into a single task.

    Writing many partitions has a per-file overhead regardless of data size.
    """
    return scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )


def save_files(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str,
    options: Mapping[str, str],
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write ``df``, producing one file per small partition and splitting large partitions across tasks.

    If ``rebalance`` is false, the existing row distribution is kept.
    """
    options = {**options, **get_filesystem_options(path)}
    if not partition_by:
        df.write.save(path, file_format, mode, **options)
        return
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    with preserve_write_parallelism(df.sparkSession):
        df.write.save(path, file_format, mode, list(partition_by), **options)

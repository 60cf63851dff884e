"""Path utilities that follow the conventions of Spark's readers and writers."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lakeprep.session import scoped_settings, get_io_parallelism

_PARTITION_ESCAPE_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would resolve it to."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, as resolved by Spark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    path = f"{parent}/run-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def format_partition_path(columns: Sequence[str], values: Sequence[str | None]) -> str:
    """Return the Hive-style path that Spark's writers use for a partition."""
    escaped_values = (
        _PARTITION_ESCAPE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value or "")
        for value in values
    )
    return "".join(
        f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}/"
        for column, escaped in zip(columns, escaped_values)
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery parallelism, so each task lists many folders instead of one."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return scoped_settings(spark, {config_key: str(get_io_parallelism(spark))})


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Parquet tables: full and partition overwrites, idempotent appends, versioning, merges and micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from lakeprep.functions.sql import identifier
from lakeprep.operators.picks import max_by_key
from lakeprep.sinks.writers import save_files
from lakeprep.sources.files import Folder
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.paths import (
    batched_listing,
    exists,
    format_partition_path,
    qualify_path,
    escape_glob,
)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist.

    The explicit schema keeps partition values such as ``007`` as strings.
    """
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    with batched_listing(spark):
        return (
            spark.read.schema(schema)
            .parquet(escape_glob(path))
            .select(*map(identifier, schema.names))
        )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite the partitions present in ``rows``, or the whole table if ``partition_by`` is empty."""
    save_files(
        rows,
        path,
        "parquet",
        "overwrite",
        {"partitionOverwriteMode": "dynamic"},
        partition_by,
        rebalance,
    )


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite an entire partitioned table, dropping partitions that are absent from ``rows``."""
    save_files(
        rows,
        path,
        "parquet",
        "overwrite",
        {"partitionOverwriteMode": "static"},
        partition_by,
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Save ``rows`` with :func:`save_table` and return the full table."""
    save_table(rows, path, partition_by, rebalance)
    return read_table(rows.sparkSession, path, rows.schema)


def truncate_partitions(
    template_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence],
) -> None:
    """Truncate the ``partitions`` (given by value) that exist, using the schema of ``template_df``.

    :func:`save_table` cannot do this because dynamic overwrite skips partitions that receive no rows.
    """
    spark = template_df.sparkSession
    table_root = Folder(qualify_path(spark, path))
    empty_df = template_df.drop(*partition_by).limit(0)
    for folder in table_root.existing(
        [format_partition_path(partition_by, values) for values in partitions]
    ):
        save_table(empty_df, table_root.folder_uri(folder))


def append_missing(
    rows: DataFrame,
    path: str,
    key_columns: Sequence[str],
    target_filter: Column,
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows that have no match in the table on ``key_columns``.

    Retrying after a partial write does not create duplicates. ``target_filter`` selects the existing
    rows that could overlap with ``rows``, which avoids a full table scan.
    """
    existing_keys_df = (
        read_table(rows.sparkSession, path, rows.schema)
        .filter(target_filter)
        .select(*key_columns)
    )
    missing_df = rows.join(existing_keys_df, list(key_columns), "left_anti").select(
        *rows.columns
    )
    save_files(missing_df, path, "parquet", "append", {}, partition_by)


class _NumberedFolderTable:
    """A table stored in ``<name>=<number>`` folders, each committed by its ``_SUCCESS`` marker."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, name: str
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = Folder(qualify_path(spark, path))
        self._name = name

    def _complete(self) -> list[int]:
        return sorted(
            int(folder.removeprefix(f"{self._name}=").removesuffix("/"))
            for folder in self._files.subfolders("")
            if folder.startswith(f"{self._name}=")
            and self._files.has_file(f"{folder}_SUCCESS")
        )

    def _path(self, commit_id: int) -> str:
        return self._files.folder_uri(f"{self._name}={commit_id}/")

    def _write(
        self, rows: DataFrame, commit_id: int, partition_by: Sequence[str]
    ) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "partitionOverwriteMode": "static",
        }
        save_files(
            rows.select(*self.schema.names),
            self._path(commit_id),
            "parquet",
            "overwrite",
            options,
            partition_by,
        )

    def _read(self, commit_ids: Sequence[int]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(self._name, LongType())])
        if not commit_ids:
            return create_local_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self._files.uri)
        with batched_listing(self.spark):
            stored_df = reader.parquet(
                *(escape_glob(self._path(commit_id)) for commit_id in commit_ids)
            )
        return stored_df.select(*read_schema.names)

    def _since_whole(self, commit_ids: Sequence[int], whole_every: int) -> DataFrame:
        snapshot_id = max(
            (commit_id for commit_id in commit_ids if commit_id % whole_every == 0),
            default=0,
        )
        return self._read(
            [commit_id for commit_id in commit_ids if commit_id >= snapshot_id]
        )


class VersionedTable(_NumberedFolderTable):
    """A table where each write creates a full new version alongside the previous one.

    Readers see the latest committed version, so an interrupted write leaves the table unchanged.
    Assumes a single writer. Old versions are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema, "version")

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        return self._read(self._complete()[-1:]).drop("version")

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``rows`` as the next version."""
        self._write(rows, max(self._complete(), default=0) + 1, partition_by)


class MergeOnReadTable(_NumberedFolderTable):
    """A table that applies ``combine`` to all merged rows. The result must not depend on how they were batched.

    Each merge writes a delta, and deltas are combined on read. Every ``whole_every``-th commit is
    compacted into a full snapshot, so older commits are never read and can be expired. An
    interrupted merge leaves the table unchanged. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        whole_every: int = 30,
    ) -> None:
        super().__init__(spark, path, schema, "merge_no")
        self._combine = combine
        self._whole_every = whole_every

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._combine(self._stored()).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by writing ``rows`` as a new full snapshot."""
        last_commit_id = max(self._complete(), default=-1)
        self._write(
            rows, (last_commit_id // self._whole_every + 1) * self._whole_every, ()
        )

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table."""
        commit_id = max(self._complete(), default=0) + 1
        rows = rows.select(*self.schema.names)
        self._write(
            self._combine(
                rows if commit_id % self._whole_every else rows.union(self._stored())
            ),
            commit_id,
            (),
        )

    def _stored(self) -> DataFrame:
        return self._since_whole(self._complete(), self._whole_every).drop("merge_no")


class MicroBatchTable(_NumberedFolderTable):
    """A streaming table that appends one folder per micro-batch.

    A batch replayed after a restart overwrites its own folder, so its rows are not duplicated.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema, "batch_id")

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one micro-batch."""
        self._write(rows, batch_id, partition_by)

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._read(
            self._complete() if batch_ids is None else sorted(batch_ids)
        ).drop("batch_id")

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the committed batches before the given one, including the ``batch_id`` column."""
        return self._read(
            [commit_id for commit_id in self._complete() if commit_id < batch_id]
        )


class UpsertTable(_NumberedFolderTable):
    """A streaming table that upserts rows by ``keys``.

    Each batch writes only its changed rows, and readers take the latest row per key. Every
    ``whole_every``-th batch writes a full snapshot, so older batches are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        whole_every: int = 50,
    ) -> None:
        super().__init__(spark, path, schema, "batch_id")
        self._keys = keys
        self._whole_every = whole_every

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of one batch. A replayed batch overwrites its previous output."""
        if batch_id and batch_id % self._whole_every == 0:
            previous_df = self._since_whole(
                [n for n in self._complete() if n < batch_id], self._whole_every
            )
            updates_df = self._latest(
                updates_df.withColumn("batch_id", lit(batch_id)).unionByName(
                    previous_df
                )
            )
        self._write(updates_df, batch_id, ())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._since_whole(self._complete(), self._whole_every))

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._keys]
        return max_by_key(rows, self._keys, ["batch_id", *value_columns]).select(
            *self.schema.names
        )

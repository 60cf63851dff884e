"""DataFrame access to an object store: listings, line reads and distributed copies."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StringType, StructField, StructType

from lakeprep.functions.sql import literal
from lakeprep.layout import IS_FILE
from lakeprep.operators.balancing import repartition_by_size
from lakeprep.session import get_io_parallelism
from lakeprep.sources.files import PADDED_NAME_PATTERN, PADDING, Folder
from lakeprep.sources.lines import read_headers, read_lines
from lakeprep.sources.listing import list_files
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.paths import qualify_path
from lakeprep.workspace import stage

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


class ObjectStore:
    """A bucket or folder whose files are addressed by keys relative to ``root``.

    ``inventory`` is a precomputed listing of the store (``object_key``, ``last_modified``,
    ``size_bytes``, ``etag``), such as a cloud inventory report. Without one, the store is listed
    by Spark tasks. See :class:`Folder` for ``escaped``.
    """

    on_demand = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inventory: DataFrame | None = None,
        escaped: bool = False,
    ) -> None:
        self.spark = spark
        self.files = Folder(qualify_path(spark, root), escaped)
        self.inventory = inventory

    def listing(self, folder: str = "") -> DataFrame:
        """List the objects under ``folder``, using the inventory if available."""
        if self.inventory is None:
            return self.live_listing(folder)
        return self.inventory.filter(f"startswith(object_key, {literal(folder)})")

    def file_listing(self, folder: str = "") -> DataFrame:
        """Like :meth:`listing`, but exclude folder markers."""
        return self.listing(folder).filter(IS_FILE)

    def listing_with_marker(self, folder: str) -> DataFrame:
        """Like :meth:`listing`, but include the folder's own marker if its modification time is available."""
        if self.inventory is not None or not (
            last_modified := self.files.folder_time(folder)
        ):
            return self.listing(folder)
        files = self.live_listing(folder)
        return files.union(
            create_local_df(
                self.spark,
                [(folder, last_modified.replace(tzinfo=None), 0)],
                files.schema,
            )
        )

    def listing_of(self, df: DataFrame, folder_column: str) -> DataFrame:
        """List the objects under the distinct top-level folders named in ``folder_column`` of ``df``."""
        folders = df.selectExpr(f"concat({folder_column}, '/') AS folder")
        if self.inventory is None:
            self._fetch_folders(folders)
            return list_files(self.files, folders)
        join_condition = expr("left(object_key, instr(object_key, '/')) = folder")
        return self.inventory.join(folders, join_condition, "left_semi")

    def live_listing(self, *folders: str) -> DataFrame:
        """List the files currently under ``folders``, without duplicates. Missing folders count as empty."""
        root_folders = _drop_nested_folders(folders)
        folders_df = create_local_df(self.spark, zip(root_folders), "folder string")
        self._fetch_folders(broadcast(folders_df))
        return list_files(self.files, folders_df, len(root_folders))

    def with_bodies(self, objects: DataFrame) -> DataFrame:
        """Add a ``body`` column with the full text of each ``object_key``. Intended for small documents."""
        self._fetch_files(objects, "object_key")
        files = self.files

        def read_body(key: str) -> str:
            return b"".join(files.read_text(key)).decode("utf-8-sig", errors="replace")

        return self._with_file_result(
            objects.repartition(get_io_parallelism(self.spark)),
            "body",
            read_body,
            "object_key",
        )

    def with_etags(self, df: DataFrame, output_column: str, key_expr: str) -> DataFrame:
        """Add the MD5 of the file at ``key_expr`` as ``output_column``, unless an inventory already provided it."""
        if output_column in df.columns:
            return df
        self._fetch_files(df, key_expr)
        files = self.files

        def compute_etag(object_key: str) -> str:
            digest = hashlib.md5(usedforsecurity=False)
            for chunk in files.read(object_key):
                digest.update(chunk)
            return digest.hexdigest()

        return self._with_file_result(
            df.repartition(get_io_parallelism(self.spark)),
            output_column,
            compute_etag,
            key_expr,
        )

    def copy_from(
        self,
        source: ObjectStore,
        plan: DataFrame,
        when: str = "TRUE",
        stop_on_error: bool = False,
    ) -> DataFrame:
        """Copy ``source_key`` to ``target_key`` in this store for rows matching the SQL predicate ``when``.

        Runs eagerly and returns the full plan with an ``error`` column, which is null unless a copy failed.
        Files are replaced atomically, so task retries and reruns are idempotent. Tasks are
        balanced by file count and, if the plan has ``size_bytes``, by size.
        """
        if source.on_demand or self.on_demand:
            plan = stage(plan)
        source._fetch_files(plan, "source_key")
        self._fetch_files(plan, "target_key")
        source_files = source.files
        target_files = self.files

        def copy_file(source_key: str, target_key: str) -> str | None:
            try:
                target_files.copy(source_files, source_key, target_key)
            except OSError as error:
                if stop_on_error:
                    raise
                return str(error)
            return None

        size_expr = "size_bytes" if "size_bytes" in plan.columns else "0"
        balanced_plan = repartition_by_size(
            plan,
            get_io_parallelism(self.spark),
            f"IF({when}, {size_expr}, NULL)",
            ["source_key", "target_key"],
        )
        return stage(
            self._with_file_result(
                balanced_plan,
                "error",
                copy_file,
                f"IF({when}, source_key, NULL)",
                "target_key",
            )
        )

    def write_files(self, chunks: DataFrame) -> None:
        """Write one file per ``object_key`` by concatenating its ``text`` chunks in ``position`` order.

        The store must not have any readers yet. Chunks are streamed from Spark's external sort,
        so no file has to fit in memory.
        """
        files = self.files

        def write_partition(batches):
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for key, group in groupby(rows, itemgetter(0)):
                files.fill(key, map(itemgetter(1), group))
            return iter(())

        (
            chunks.repartition(get_io_parallelism(self.spark), "object_key")
            .sortWithinPartitions("object_key", "position")
            .selectExpr("object_key", "CAST(text AS BINARY) AS content")
            .mapInArrow(write_partition, "object_key string")
            .write.format("noop")
            .mode("append")
            .save()
        )

    def read_lines(self, folders: Sequence[str], numbered: bool = False) -> DataFrame:
        """Read the lines of all files currently under ``folders``. See :meth:`lines_of`."""
        return self.lines_of(self.live_listing(*folders), numbered)

    def lines_of(
        self,
        listing: DataFrame,
        numbered: bool = False,
        csv: bool = False,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Read the files in a batch or streaming listing as one (``object_key``, ``body``) row per line.

        Large files are split across tasks. ``numbered`` adds ``line_no``, starting at 1 in each file.
        With ``csv``, each line is a complete CSV record. ``carried`` names the listing's string columns
        to pass through to each line.
        """
        self._fetch_files(listing, "object_key")
        return read_lines(self.files, listing, numbered, csv, carried)

    def with_headers(self, listing: DataFrame) -> DataFrame:
        """Add a ``header`` column with the first row of each CSV file in a listing. Empty files are dropped."""
        self._fetch_files(listing, "object_key")
        return read_headers(self.files, listing)

    def folder_key(self, uri: str) -> str:
        """Convert a URL-encoded folder ``uri`` to a key, or return the decoded URI if it is outside the store."""
        root, path = (
            re.sub(_SCHEME_AND_HOST, "", location)
            for location in (self.files.uri, unquote(uri))
        )
        if not path.startswith(f"{root}/"):
            return unquote(uri)
        return self.files.key_of(path.removeprefix(f"{root}/").rstrip("/")) + "/"

    def object_key(self) -> Column:
        """Return a column with the key of each row's source file, for a scan of this store's files."""
        root_length = len(re.sub(_SCHEME_AND_HOST, "", self.files.uri))
        encoded_path = f"regexp_replace(_metadata.file_path, '{_SCHEME_AND_HOST}', '')"
        key_expr = f"substr(url_decode(replace({encoded_path}, '+', '%2B')), {root_length + 2})"
        if self.files.escaped:
            return expr(
                f"url_decode(replace({key_expr}, '{PADDING}', '')) AS object_key"
            )
        return expr(
            f"regexp_replace({key_expr}, {literal(PADDED_NAME_PATTERN)}, '') AS object_key"
        )

    def _fetch_files(self, df: DataFrame, key_expr: str) -> None:
        """Hook called before the files at ``key_expr`` are read or overwritten. No-op by default."""

    def _fetch_folders(self, folders: DataFrame) -> None:
        """Like :meth:`_fetch_files`, but called before the ``folder`` keys are listed."""

    def _with_file_result(
        self,
        df: DataFrame,
        output_column: str,
        operation: Callable[..., str | None],
        *key_exprs: str,
    ) -> DataFrame:
        """Add ``output_column`` by applying ``operation`` to ``key_exprs``. Rows with a null key get null instead."""
        files = self.files

        def apply_if_not_null(arguments: list[str | None]) -> str | None:
            return None if None in arguments else operation(*arguments)

        def process_partition(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    batch_slice = batch.slice(start, 256)
                    results = pa.array(
                        files.overlapped(
                            apply_if_not_null, batch_slice["_keys"].to_pylist()
                        ),
                        pa.string(),
                    )
                    yield batch_slice.drop_columns("_keys").append_column(
                        output_column, results
                    )

        keyed_df = df.selectExpr("*", f"array({', '.join(key_exprs)}) AS _keys")
        return keyed_df.mapInArrow(
            process_partition,
            StructType([*df.schema, StructField(output_column, StringType())]),
        )


def _drop_nested_folders(folders: Sequence[str]) -> list[str]:
    """Drop folders nested inside another one, so that no file is read twice."""
    root_folders: list[str] = []
    for folder in sorted(folders):
        if not root_folders or not folder.startswith(root_folders[-1]):
            root_folders.append(folder)
    return root_folders

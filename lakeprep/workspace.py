"""Scratch space on shared storage, for intermediate results that must outlive an executor."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache, wraps
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from lakeprep.session import is_local, scoped_settings, get_io_parallelism
from lakeprep.sinks.tables import read_table, write_table
from lakeprep.sinks.writers import save_files
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.paths import passing_folder, qualify_path

# A task removes so many entries below each folder that it gets. The others are dealt out to all tasks.
REMOVALS_PER_FOLDER = 2000

_ENTRY_SCHEMA = "path string, is_folder boolean"
_BATCH_ROWS = 10_000
# What a Parquet writer buffers by default.
_ROW_GROUP_BYTES = 128 << 20


class _Block(NamedTuple):
    folder: str
    clean_up: ExitStack
    trees: list[str]


_current_scope: ContextVar[_Block | None] = ContextVar("scratch", default=None)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_get_scratch_parent(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_tree(spark: SparkSession, label: str) -> str:
    """A :func:`scratch_folder` for very many files, which tasks remove when the enclosing block ends."""
    folder = new_scratch_folder(spark, label)
    if block := _current_scope.get():
        block.trees.append(folder)
    return folder


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Give a block scratch space of its own, and remove that space when the block ends.

    Frames that were staged within the block cannot be read afterwards.
    """
    with passing_folder(
        spark, _get_scratch_parent(spark)
    ) as folder, ExitStack() as clean_up:
        block = _Block(folder, clean_up, [])
        clean_up.callback(_current_scope.reset, _current_scope.set(block))
        yield
        _remove_trees(spark, block)


def register_scratch_cleanup(callback: Callable[[], None]) -> None:
    """Have the enclosing :func:`own_scratch` block call ``callback`` when it ends."""
    _current_scope.get().clean_up.callback(callback)


def leaves_only_its_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a session in scratch space of its own, unless its caller has seen to that."""

    @wraps(query)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        if _current_scope.get():
            return query(spark, *arguments, **options)
        result_folder = new_scratch_folder(spark, query.__name__)
        with own_scratch(spark):
            return write_table(query(spark, *arguments, **options), result_folder)

    return run


def stage(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a scratch table and continue from that table.

    This cuts the lineage in a way that survives the loss of executors. Later steps read only
    the columns they need, and Spark knows the table's true size when it plans a join: it is
    broadcast below ``spark.sql.autoBroadcastJoinThreshold`` and shuffled above.
    """
    return write_table(frame, new_scratch_folder(frame.sparkSession, "stage"))


def stage_with_count(frame: DataFrame, where: str = "TRUE") -> tuple[DataFrame, int]:
    """Like :func:`stage`, with the number of rows ``where`` a condition holds, counted as they are written."""
    written = Observation()
    staged = stage(frame.observe(written, count_if(expr(where)).alias("rows")))
    return staged, written.get["rows"]


def stage_by(frame: DataFrame, *flags: str) -> DataFrame:
    """Like :func:`stage`, partitioned by boolean columns, so that a filter on them reads only the rows it keeps.

    A task writes all partitions side by side, which takes no shuffle and no sort. Its open files
    share the memory that a single one would get.
    """
    spark = frame.sparkSession
    n_partitions = 2 ** len(flags)
    folder = new_scratch_folder(spark, "stage")
    options = {"parquet.block.size": str(_ROW_GROUP_BYTES // n_partitions)}
    # Spark starts to sort as soon as this many files are open.
    with scoped_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1)}
    ):
        save_files(frame, folder, "parquet", "error", options, flags, rebalance=False)
    return read_table(spark, folder, frame.schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` while several outputs are written from it. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _remove_trees(spark: SparkSession, block: _Block) -> None:
    """Have tasks remove the block's trees from a mounted file system, which takes a call for every file.

    Other file systems remove a tree in bulk. That, and whatever the tasks leave, goes with the block's folder.
    """
    budget = REMOVALS_PER_FOLDER

    def left_of(
        path: str, is_folder: bool, removals: Iterator[int]
    ) -> Iterator[tuple[str, bool]]:
        if next(removals) >= budget:
            yield path, is_folder
            return
        with suppress(OSError):
            if is_folder:
                with os.scandir(path) as entries:
                    for entry in entries:
                        yield from left_of(
                            entry.path, entry.is_dir(follow_symlinks=False), removals
                        )
                os.rmdir(path)
            else:
                os.unlink(path)

    def remove(batches):
        for batch in batches:
            left = (
                row
                for entry in zip(*batch.to_pydict().values())
                for row in left_of(*entry, count())
            )
            for rows in batched(left, _BATCH_ROWS):
                yield pa.record_batch(list(map(list, zip(*rows))), batch.schema)

    mounted = [
        (tree.removeprefix("file:"), True)
        for tree in block.trees
        if tree.startswith("file:")
    ]
    if not mounted:
        return
    waiting = create_local_df(spark, mounted, _ENTRY_SCHEMA)
    n_waiting = len(mounted)
    while n_waiting:
        dealt = waiting.repartition(min(get_io_parallelism(spark), n_waiting))
        waiting, n_waiting = stage_with_count(dealt.mapInArrow(remove, _ENTRY_SCHEMA))


def _get_scratch_parent(spark: SparkSession) -> str:
    block = _current_scope.get()
    return block.folder if block else f"{_get_shared_root(spark)}/lakeprep"


def _get_shared_root(spark: SparkSession) -> str:
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return qualify_path(spark, configured)
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_temp_root()


@cache
def _get_temp_root() -> str:
    temporary = tempfile.mkdtemp(prefix="lakeprep-")
    atexit.register(shutil.rmtree, temporary, ignore_errors=True)
    return f"file:{temporary}"

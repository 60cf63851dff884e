"""Distributed recursive file listing for arbitrary folder trees."""

from __future__ import annotations

from collections import deque
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprep.session import get_io_parallelism
from lakeprep.sources.files import PARALLEL_REQUESTS, Folder
from lakeprep.workspace import stage_with_count

# Maximum number of discovered subfolders that a task lists. The rest are redistributed across tasks.
SUBFOLDERS_PER_TASK = 500
# A task stops early after this many entries, since a few folders may contain most of the files.
ENTRIES_PER_TASK = 10_000

_ENTRY_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint, unlisted boolean"
_BATCH_ROWS = 10_000


def list_files(
    root: Folder, folders_df: DataFrame, n_folders: int | None = None
) -> DataFrame:
    """List the key, modification time and size of every file under the ``folder`` keys.

    Empty and hidden files are included. Pending folders are redistributed each round regardless of
    depth, so no single task lists a large subtree. Pass ``n_folders``, if known, to avoid empty tasks.
    """
    max_subfolders = SUBFOLDERS_PER_TASK
    max_entries = ENTRIES_PER_TASK

    def walk_folders(keys):
        pending, remaining_listings, n_entries = (
            deque(keys),
            len(keys) + max_subfolders,
            0,
        )
        while (
            pending
            and remaining_listings
            and (remaining_listings > max_subfolders or n_entries < max_entries)
        ):
            folder_batch = [
                pending.popleft()
                for _ in range(min(len(pending), remaining_listings, PARALLEL_REQUESTS))
            ]
            remaining_listings -= len(folder_batch)
            for entries in root.overlapped(root.entries, folder_batch):
                n_entries += len(entries)
                for key, info in entries:
                    if info.is_file:
                        yield key, info.mtime_ns // 1000, info.size, False
                    else:
                        pending.append(key)
        yield from ((key, None, None, True) for key in pending)

    def expand_folders(batches):
        for batch in batches:
            is_unlisted = batch["unlisted"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_unlisted)
            for rows in batched(
                walk_folders(batch.filter(is_unlisted)["object_key"].to_pylist()),
                _BATCH_ROWS,
            ):
                yield pa.record_batch(list(map(list, zip(*rows))), batch.schema)

    entries_df = folders_df.selectExpr(
        "folder AS object_key",
        "CAST(NULL AS TIMESTAMP_NTZ) AS last_modified",
        "CAST(NULL AS BIGINT) AS size_bytes",
        "TRUE AS unlisted",
    )
    n_tasks = get_io_parallelism(folders_df.sparkSession)
    listing_dfs = []
    n_unlisted = n_tasks if n_folders is None else max(n_folders, 1)
    while n_unlisted:
        unlisted_df = entries_df.filter("unlisted").repartition(
            min(n_tasks, n_unlisted), "object_key"
        )
        entries_df, n_unlisted = stage_with_count(
            unlisted_df.mapInArrow(expand_folders, _ENTRY_SCHEMA), where="unlisted"
        )
        listing_dfs.append(entries_df.filter("NOT unlisted").drop("unlisted"))
    return reduce(DataFrame.union, listing_dfs)

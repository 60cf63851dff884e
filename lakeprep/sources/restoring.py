"""A snapshot-backed object store that restores files lazily on first access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.functions.keys import explode_ancestor_folders
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage_with_count


class OnDemandStore(ObjectStore):
    """A store at ``root`` that lazily restores files from ``chunks``, given in :meth:`write_files` format.

    Listings, reads and copies behave as if all files had been restored up front. Each file is
    restored once, before it is first listed, read or overwritten. Code that accesses ``files`` or a
    path directly must list that folder first.
    """

    on_demand = True

    def __init__(
        self, root: str, inventory: DataFrame | None, chunks: DataFrame
    ) -> None:
        super().__init__(chunks.sparkSession, root, inventory, escaped=True)
        self._pieces = chunks
        self._absent = chunks.select("object_key").distinct()

    def _fetch_files(self, df: DataFrame, key_expr: str) -> None:
        requested = df.selectExpr(
            f"{key_expr} AS object_key", "FALSE AS absent", "TRUE AS wanted"
        )
        self._restore(
            requested.union(self._absent.selectExpr("object_key", "TRUE", "FALSE"))
        )

    def _fetch_folders(self, folders: DataFrame) -> None:
        # The leading slash represents the root as "/", so it matches as an ancestor of every key.
        ancestors = explode_ancestor_folders(
            self._absent.selectExpr("*", "'/' || object_key AS path"), "path"
        )
        requested = folders.selectExpr("'/' || folder AS folder", "TRUE AS wanted")
        self._restore(
            ancestors.join(requested, "folder", "left").selectExpr(
                "object_key", "TRUE AS absent", "wanted"
            )
        )

    def _restore(self, keys: DataFrame) -> None:
        """Restore the ``keys`` flagged both ``absent`` and ``wanted``. The flags may be on separate rows."""
        flags = keys.groupBy("object_key").agg(
            expr("any(absent) AS absent"), expr("any(wanted) IS TRUE AS due")
        )
        missing, restore_count = stage_with_count(
            flags.filter("absent").drop("absent"), where="due"
        )
        if restore_count:
            self.write_files(
                self._pieces.join(missing.filter("due"), "object_key", "left_semi")
            )
        self._absent = missing.filter("NOT due").select("object_key")

"""Detect table boundaries in a data lake with no configured table roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.fields import field_names
from lakeprep.functions.keys import parent_folder, explode_ancestor_folders
from lakeprep.operators.picks import min_by_key
from lakeprep.workspace import stage

_FOLDER_KEYS = ["file_format", "folder"]

# The file format is the extension before any compression suffix. Files with no extension default to JSON.
_FILE_FORMAT_SQL = r"""coalesce(nullif(lower(regexp_extract(
    object_key, r'\.([A-Za-z]\w*?)(?:\.(?:gz|bz2|zst|snappy))?\z', 1)), ''), 'json')"""

_NAMING_STYLE_SQL = r"""CASE
    WHEN name RLIKE r'\A(?:[^=]+=)?(?:19|20)\d\d(?:-?\d\d){0,2}\z|\A(?:datenum|date|day|dt)=' THEN 'date'
    WHEN name RLIKE r'\A[^=]+=' THEN 'key'
    ELSE 'plain' END"""


def find_table_boundaries(
    listing: DataFrame,
    lines: DataFrame,
    match_threshold: float = 0.9,
    mismatch_threshold: float = 0.5,
) -> DataFrame:
    """Assign each non-empty folder a ``role``: ``table``, ``partition``, ``subfolder`` or ``container``.

    A table has a single file format, so each format is evaluated separately. ``schema_likeness``
    is the fraction of the parent's columns present in a folder, or null if ``lines`` has no
    records for that folder. Whether a folder is a partition of its parent depends on its name:

    * Date: always, regardless of its columns, because schemas drift over time.
    * ``key=value``: if ``schema_likeness`` is null or above ``mismatch_threshold``.
    * Anything else: only if it has siblings and ``schema_likeness`` is at least ``match_threshold``.

    A table root is the topmost folder whose subfolders are all partitions.
    """
    is_partition_sql = f"""CASE naming
        WHEN 'date' THEN TRUE
        WHEN 'key' THEN coalesce(schema_likeness > {mismatch_threshold}, TRUE)
        ELSE coalesce(schema_likeness >= {match_threshold}, FALSE) AND file_count < parent_files END"""
    folders = stage(
        _compute_folder_stats(listing, lines)
        .selectExpr("*", f"{_NAMING_STYLE_SQL} AS naming")
        .selectExpr("*", f"{is_partition_sql} AS is_partition")
    )
    child_stats = folders.groupBy("file_format", expr("parent AS folder")).agg(
        expr("every(is_partition) AS all_partitions"),
        expr("any(naming = 'plain') AS by_schema"),
    )
    candidates = (
        folders.join(child_stats, _FOLDER_KEYS, "left")
        .filter("coalesce(all_partitions, TRUE)")
        .selectExpr(
            *_FOLDER_KEYS,
            "IF(by_schema IS NULL, 'files_only', IF(by_schema, 'alike_schemas', 'folder_names')) AS reason",
        )
    )
    ancestors = explode_ancestor_folders(
        folders.selectExpr("file_format", "folder AS inner"), "inner"
    )
    roots = min_by_key(
        ancestors.join(candidates, _FOLDER_KEYS),
        ["inner", "file_format"],
        ["depth", "folder", "reason"],
    ).toDF("folder", "file_format", "root_depth", "table_root", "reason")

    role_sql = """CASE
        WHEN table_root IS NULL THEN 'container'
        WHEN table_root = folder THEN 'table'
        ELSE IF(is_partition, 'partition', 'subfolder') END"""
    key_sql = "IF(contains(name, '='), substring_index(name, '=', 1), concat('partition_', depth - root_depth - 1))"
    return (
        folders.join(roots, _FOLDER_KEYS, "left")
        .selectExpr("*", f"{role_sql} AS role")
        .selectExpr(
            "folder",
            "file_format",
            "role",
            "table_root",
            "IF(role = 'table', reason, NULL) AS decided_by",
            f"IF(role = 'partition', {key_sql}, NULL) AS partition_key",
            "IF(role = 'partition', substr(name, instr(name, '=') + 1), NULL) AS partition_value",
            "file_count",
            "total_bytes",
            "column_count",
            "schema_likeness",
        )
    )


def _compute_folder_stats(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each folder's recursive file, byte and distinct column counts, and schema similarity to its parent."""
    leaf_keys = [
        expr(f"{_FILE_FORMAT_SQL} AS file_format"),
        parent_folder().alias("leaf"),
    ]
    leaf_sizes = (
        listing.filter(layout.IS_DATA_FILE)
        .groupBy(*leaf_keys)
        .agg(expr("count(*) AS files"), expr("sum(size_bytes) AS bytes"))
    )
    folder_sizes = (
        explode_ancestor_folders(leaf_sizes, "leaf")
        .groupBy(*_FOLDER_KEYS, "depth")
        .agg(expr("sum(files) AS file_count"), expr("sum(bytes) AS total_bytes"))
    )
    record_fields = field_names(lines.filter(layout.IS_DATA_FILE)).select(
        *leaf_keys, "names"
    )
    leaf_columns = record_fields.selectExpr(
        "file_format", "leaf", "explode(names) AS column_name"
    ).distinct()
    column_counts = (
        explode_ancestor_folders(leaf_columns, "leaf")
        .groupBy(*_FOLDER_KEYS)
        .agg(expr("count(DISTINCT column_name) AS column_count"))
    )
    folders = stage(folder_sizes.join(column_counts, _FOLDER_KEYS, "left"))
    parents = folders.selectExpr(
        "file_format",
        "folder AS parent",
        "file_count AS parent_files",
        "column_count AS parent_columns",
    )
    return (
        folders.selectExpr("*", "split_part(folder, '/', -2) AS name")
        .selectExpr("*", "left(folder, length(folder) - length(name) - 1) AS parent")
        .join(parents, ["file_format", "parent"], "left")
        .selectExpr("*", "column_count / parent_columns AS schema_likeness")
    )

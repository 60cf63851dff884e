"""Maintain the current attributes of site visitors and resolve merged visitor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.records import parse_json_records, with_json_fields
from lakeprep.operators.chains import resolve_chain_ends
from lakeprep.operators.picks import max_by_key
from lakeprep.sinks.tables import MergeOnReadTable, VersionedTable
from lakeprep.workspace import cached

_VISITOR_KEY = ("application", "user_id")
_VERSION_ORDER = ("object_key", "line_no", "user_identity", "segment", "sync_id")


class SiteUsers:
    """The current attributes of each application's visitors, upserted from the syncs' ``users`` files.

    One row is stored per visitor version. This makes merges idempotent and order-independent:
    merging a sync twice or late changes neither the result nor the version count.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key_ddl = "application string, user_id bigint, last_modified_ms bigint"
        value_ddl = "user_identity string, segment string, sync_id string"
        source_ddl = "object_key string, line_no bigint"
        self.versions = MergeOnReadTable(
            spark,
            f"{folder}/versions",
            f"{key_ddl}, {source_ddl}, {value_ddl}",
            _deduplicate_versions,
        )
        self.current = VersionedTable(
            spark, f"{folder}/current", f"{key_ddl}, {value_ddl}, version_count bigint"
        )
        self.quarantine = MergeOnReadTable(
            spark,
            f"{folder}/quarantine",
            f"{source_ddl}, body string",
            _deduplicate_lines,
        )

    def merge(self, lines: DataFrame, syncs: DataFrame) -> None:
        """Upsert the ``users`` lines of ``syncs`` (``sync_id``, ``application``) into the versions table."""
        with cached(_parse_user_lines(lines, syncs)) as parsed:
            self.quarantine.merge(parsed.filter("user_id IS NULL"))
            self.versions.merge(parsed.filter("user_id IS NOT NULL"))

    def publish(self) -> DataFrame:
        """Write and return the table of each visitor's latest version, partitioned by application."""
        latest_versions = max_by_key(
            self.versions.read(),
            _VISITOR_KEY,
            ["last_modified_ms", *_VERSION_ORDER],
            version_count="count(last_modified_ms)",
        )
        self.current.replace(latest_versions, ["application"])
        return self.current.read()


def get_current_segments(lines: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return each visitor's ``segment`` as :class:`SiteUsers` would publish it after merging only these lines."""
    versions = _parse_user_lines(lines, syncs).filter("user_id IS NOT NULL")
    return max_by_key(
        versions, _VISITOR_KEY, ["last_modified_ms", *_VERSION_ORDER]
    ).select(*_VISITOR_KEY, "segment")


def _parse_user_lines(lines: DataFrame, syncs: DataFrame) -> DataFrame:
    schema = "user_id bigint, last_modified bigint, identity string, segment string"
    return (
        with_json_fields(
            layout.filter_sync_table(lines, "users").join(syncs, "sync_id"), schema
        )
        .withColumnsRenamed(
            {"last_modified": "last_modified_ms", "identity": "user_identity"}
        )
        .withColumn("body", expr("IF(user_id IS NULL, body, NULL)"))
    )


def _deduplicate_versions(rows: DataFrame) -> DataFrame:
    return max_by_key(rows, [*_VISITOR_KEY, "last_modified_ms"], _VERSION_ORDER)


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def resolve_visitor_ids(lines: DataFrame) -> DataFrame:
    """Return the final id and hop count for every visitor id that was merged into another.

    An id's successor is the target of its latest merge, with ties broken by the smallest target id.
    """
    merges = parse_json_records(
        layout.filter_sync_table(lines, "user_migrations"),
        "from_user_id bigint, to_user_id bigint, time bigint",
    )
    # Bitwise NOT reverses the sort order of ids without the overflow that negation could cause.
    edges = merges.filter("from_user_id != to_user_id").selectExpr(
        "from_user_id AS node", "time", "~to_user_id AS flipped"
    )
    successors = max_by_key(edges, ["node"], ["time", "flipped"]).selectExpr(
        "node", "~flipped AS successor"
    )
    return resolve_chain_ends(successors).selectExpr(
        "node AS from_user_id",
        "chain_end AS final_user_id",
        "CAST(hops AS INT) AS hops",
        "chain_end IS NULL AS is_cyclic",
    )

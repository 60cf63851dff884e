"""Build a skewed test snapshot in which individual hot keys account for a third of a table's rows."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    desc,
    explode,
    lit,
    mode,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    when,
    xxhash64,
)

from lakeprep.sources.snapshot import TABLE_SCHEMAS, Snapshot

_USER_KEY = ("userId", "planOwnerId", "recordKeeperId")

# Force large-table query plans on small data: disable auto-broadcast and coalescing, and lower the skew split thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def write_skewed_snapshot(
    spark: SparkSession, data_dir: str, output_dir: Path | str, n_files: int = 4
) -> None:
    """Copy a snapshot, injecting one hot key each for user, visitor, event, page, household, sync, folder and object."""
    snapshot = Snapshot(spark, data_dir)
    transforms = {
        "profiles": [_skew_archived_users],
        "profile_lines": [_skew_delivered_users],
        "landing_files": [_skew_plan_owners],
        "sync_lines": [_skew_records, _skew_syncs],
        "lake_lines": [_skew_records],
        "vendor_objects": [_skew_folders],
        "lake_objects": [_skew_folders],
        "object_notices": [_skew_object_keys],
    }
    for name in TABLE_SCHEMAS:
        df = reduce(DataFrame.transform, transforms.get(name, []), snapshot.table(name))
        df.repartition(n_files).write.parquet(f"{output_dir}/{name}.parquet")


def _hash_bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(3))


def _overwrite_one_third(
    df: DataFrame, hash_columns: list[str], **values: Column
) -> DataFrame:
    is_selected = _hash_bucket(*hash_columns) == 0
    return df.withColumns(
        {
            name: when(is_selected, value).otherwise(df[name])
            for name, value in values.items()
        }
    )


def _skew_archived_users(profiles: DataFrame) -> DataFrame:
    return _overwrite_one_third(
        profiles,
        ["userid", "datenum"],
        **{name.lower(): lit("hot") for name in _USER_KEY},
    )


def _skew_delivered_users(lines: DataFrame) -> DataFrame:
    hot_user_body = regexp_replace(
        "body", f'("(?:{"|".join(_USER_KEY)})": ?)"[^"]*"', '$1"hot"'
    )
    return _overwrite_one_third(lines, ["object_key", "line_no"], body=hot_user_body)


def _skew_plan_owners(files: DataFrame) -> DataFrame:
    hot_owner_key = regexp_replace(
        "object_key", "^rni/([^/]+)/([^/]+)/", "rni/RK01/hot/$1-$2-"
    )
    return _overwrite_one_third(files, ["object_key"], object_key=hot_owner_key)


def _skew_records(lines: DataFrame) -> DataFrame:
    """Assign a third of the records to one visitor or household, and another third to one event ID."""
    hot_ids_body = regexp_replace(
        "body", r'("(?:user|to_user|session|household|job)_id": ?)\d+', "$11"
    )
    hot_page_body = regexp_replace(hot_ids_body, r'("path": ?)"[^"\\]*"', '$1"/hot"')
    hot_event_body = regexp_replace("body", r'("event_id": ?)\d+', "$11")
    return lines.withColumn(
        "body",
        array(hot_page_body, hot_event_body, "body")[
            _hash_bucket("object_key", "line_no")
        ],
    )


def _skew_syncs(lines: DataFrame) -> DataFrame:
    """Reassign a third of all files to the largest sync."""
    (largest_sync,) = lines.select(
        mode(substring_index("object_key", "/", 1), deterministic=True)
    ).first()
    hot_sync_key = regexp_replace(
        "object_key", "^([^/]+)/([^/]+)/", f"{largest_sync}/$2/$1/"
    )
    return _overwrite_one_third(lines, ["object_key"], object_key=hot_sync_key)


def _skew_folders(listing: DataFrame) -> DataFrame:
    """Grow the listing by 50% with duplicates of the largest pageviews file, all in that file's folder."""
    largest_file = (
        listing.filter("object_key LIKE '%/pageviews/%'")
        .orderBy(desc("size_bytes"), "object_key")
        .limit(1)
    )
    copies = largest_file.withColumn(
        "copy_no", explode(sequence(lit(1), lit(listing.count() // 2)))
    )
    return listing.union(
        copies.withColumn("object_key", concat_ws("-", "object_key", "copy_no")).drop(
            "copy_no"
        )
    )


def _skew_object_keys(notices: DataFrame) -> DataFrame:
    (hot_key,) = (
        notices.filter("object_key LIKE '%/pageviews/%'")
        .select(F.max("object_key"))
        .first()
    )
    return _overwrite_one_third(notices, ["notice_id"], object_key=lit(hot_key))

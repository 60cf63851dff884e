"""Copy plans that partition landed profile files by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakeprep.functions.dates import datenum_before
from lakeprep.layout import DATED_FILE, LANDED_FILE, LANDING_FOLDER
from lakeprep.plans.collisions import with_collision_winner_flag
from lakeprep.reporting import log


def plan_by_marker_date(listing: DataFrame, default_datenum: str) -> DataFrame:
    """Map all objects to the day before the landing folder marker's timestamp, or to ``default_datenum``.

    Paths below the plan owner are truncated to their first segment, so sources can collide; see ``kept``.
    """
    marker_dates = listing.filter(f"object_key = '{LANDING_FOLDER}'").select(
        datenum_before("last_modified")
    )
    datenum = next((day for (day,) in marker_dates.collect()), None)
    if datenum is None:
        log.warning(
            "The store tells no time of the marker %s, so files go to %s",
            LANDING_FOLDER,
            default_datenum,
        )
    return with_collision_winner_flag(
        LANDED_FILE.select(listing)
        .withColumn("datenum", lit(datenum or default_datenum))
        .withColumn(
            "target_key", DATED_FILE.build(tail="substring_index(tail, '/', 1)")
        )
        .selectExpr("object_key AS source_key", "target_key", "datenum", "size_bytes")
    )


def plan_by_file_date(listing: DataFrame) -> DataFrame:
    """Map each object to the day before it was last modified. Full paths are kept, so targets never collide."""
    return (
        LANDED_FILE.select(listing)
        .filter("tail != ''")
        .withColumn("datenum", datenum_before("last_modified"))
        .withColumn("target_key", DATED_FILE.build())
        .withColumnRenamed("object_key", "source_key")
        .drop("tail")
    )

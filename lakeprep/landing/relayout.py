"""Partition landed profile files by record keeper, plan owner and date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lakeprep import layout
from lakeprep.functions.text import line_count, split_lines
from lakeprep.plans import landing as plans
from lakeprep.profiles.extract import RUN_KEY, ExtractResult, extract_lines
from lakeprep.reporting import log_findings
from lakeprep.sinks.partitions import save_many_partitions
from lakeprep.sources.store import ObjectStore

FOLDER = ("keeper", "plan_owner", "datenum")


def lines_of(routed_df: DataFrame) -> DataFrame:
    """Explode each routed file's ``body`` into one row per line, with its partition columns and source key."""
    explode_sql = f"posexplode({split_lines('body')}) AS (place, line)"
    return routed_df.selectExpr(*FOLDER, "source_key", explode_sql).selectExpr(
        "source_key", "place + 1L AS line_no", "line AS body", *FOLDER
    )


def relayout(
    landing: ObjectStore, lake: ObjectStore, default_datenum: str
) -> DataFrame:
    """Copy landed files unchanged into partitions for the landing folder marker's date.

    Returns the copy plan with ``kept`` and ``error`` columns. A failed copy does not stop the others.
    """
    plan_df = plans.plan_by_marker_date(
        landing.listing_with_marker(layout.LANDING_FOLDER), default_datenum
    )
    copy_results_df = lake.copy_from(landing, plan_df, when="kept")
    log_findings(
        copy_results_df.filter("NOT kept"), "Landed files overwritten by another"
    )
    log_findings(
        copy_results_df.filter("error IS NOT NULL"),
        "Landed files that could not be copied",
        logging.ERROR,
    )
    return copy_results_df


def load_by_file_date(files_df: DataFrame, table_path: str) -> DataFrame:
    """Write the lines in ``files_df`` (a listing with ``body``), partitioned by keeper, plan owner and file date.

    Only partitions that receive lines are overwritten. Returns the outcome for every landed file.
    """
    landed_df = files_df.filter(
        f"startswith(object_key, '{layout.LANDING_FOLDER}') AND {layout.IS_FILE}"
    )
    routed_df = plans.plan_by_file_date(landed_df)
    save_many_partitions(
        lines_of(routed_df),
        table_path,
        FOLDER,
        "octet_length(source_key) + octet_length(body)",
    )

    line_count_sql = f"CAST({line_count('body')} AS BIGINT) AS line_count"
    misplaced_df = landed_df.filter(~layout.LANDED_FILE.matches())
    log_findings(
        misplaced_df.select("object_key"), "Landed files outside a plan owner's folder"
    )
    return routed_df.selectExpr(
        "source_key", "'routed' AS outcome", *FOLDER, "target_key", line_count_sql
    ).unionByName(
        misplaced_df.selectExpr(
            "object_key AS source_key", "'bad_path' AS outcome", line_count_sql
        ),
        allowMissingColumns=True,
    )


def relayout_and_extract(landing: ObjectStore, lake: ObjectStore) -> ExtractResult:
    """Copy landed files into partitions by file date, then build the extracts for those dates.

    An extract covers all of a record keeper's files for the date, including those copied by earlier runs.
    A failed copy aborts the job, because the extract would otherwise silently omit that file's users.
    """
    plan_df = plans.plan_by_file_date(landing.listing(layout.LANDING_FOLDER))
    runs = (
        lake.copy_from(landing, plan_df, stop_on_error=True)
        .select("keeper", "datenum")
        .distinct()
        .collect()
    )
    keeper_folders = {f"{layout.DATED_FILE.prefix}{run.keeper}/" for run in runs}
    extract_keys = [layout.EXTRACT.format(**run.asDict()) for run in runs]
    files_df = layout.DATED_FILE.select(lake.live_listing(*keeper_folders)).filter(
        layout.EXTRACT.build().isin(extract_keys)
    )
    return extract_lines(lake.lines_of(files_df, carried=RUN_KEY), lake)

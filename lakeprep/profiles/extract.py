"""Build the user extract by flattening nested profile JSON into 41 CSV columns.

A *run* is one record keeper's delivery for one date and produces one extract. Any number of runs can
be processed as a batch: their JSON is parsed once, and one Spark job writes all their extracts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from lakeprep import layout
from lakeprep.profiles.accounts import (
    CROSSED_PAYOUT,
    INCOME_ACCOUNT_COUNT,
    PAIRED_PAYOUT,
)
from lakeprep.profiles.enrollment import (
    LATEST_MANAGED_EXPRS,
    ENROLLMENT_CANDIDATE,
    with_crossed_enrollment,
)
from lakeprep.profiles.schema import (
    COMPANY_STOCK_PCT,
    HAS_USER_KEY,
    HOLDINGS,
    USER_KEY,
    is_empty_sql,
    with_profile_fields,
)
from lakeprep.reporting import log
from lakeprep.sinks.csv import SUCCESS_MARKER, read_csv, write_csv, write_named_csvs
from lakeprep.sinks.tables import truncate_partitions, save_table, write_table
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage

RUN_KEY = ("keeper", "datenum")
QUARANTINE_FOLDER = "quarantine/rni_user/"
TOTALS_FOLDER = "control_totals/rni_user/"

# Extract columns in published order, mapped to their source expressions.
# None marks the four columns that are aggregated over all of a user's lines.
EXTRACT_COLUMNS: dict[str, str | None] = {
    "userId": "userId",
    "recordKeeperId": "recordKeeperId",
    "planOwnerId": "planOwnerId",
    "enrollmentReason": None,
    "enrollmentChannel": None,
    "personalizationlistempty": is_empty_sql("personalizationData"),
    "outsideaccountholdingslistempty": is_empty_sql(HOLDINGS),
    "age": "age",
    "salary": "salary",
    "userStatus": "userStatus",
    "lastRkClickThroughDate": "lastRkClickThroughDate",
    "retirementAge": "retirementAge",
    "investmentobjectiveiexists": None,
    "sumpayoutamount": None,
    "serviceTier": "serviceTier",
    "initContribPct": "initContribPct",
    "initSalary": "initSalary",
    "increasedSavings": "increasedSavings",
    "initialInvestmentStoplight": "stoplightData.initialInvestmentStoplight",
    "initialSavingsStoplight": "stoplightData.initialSavingsStoplight",
    "initialRetirementIncomeStoplight": "stoplightData.initialRetirementIncomeStoplight",
    "initialCompanyStockStoplight": "stoplightData.initialCompanyStockStoplight",
    "registrationInvestmentStoplight": "stoplightData.registrationInvestmentStoplight",
    "registrationSavingsStoplight": "stoplightData.registrationSavingsStoplight",
    "registrationRetirementIncomeStoplight": "stoplightData.registrationRetirementIncomeStoplight",
    "investmentStoplight": "stoplightData.investmentStoplight",
    "savingsStoplight": "stoplightData.savingsStoplight",
    "retirementIncomeStoplight": "stoplightData.retirementIncomeStoplight",
    "riskStoplight": "stoplightData.riskStoplight",
    "diversificationStoplight": "stoplightData.diversificationStoplight",
    "companyStockStoplight": "stoplightData.companyStockStoplight",
    "tdfStoplight": "stoplightData.tdfStoplight",
    "savings": "savings",
    "currentRiskValue": "currentRiskValue",
    "currentExpectedReturn": "currentExpectedReturn",
    "marketSigma": "marketSigma",
    "unrestrictedCompanyStockPercent": COMPANY_STOCK_PCT,
    "totalLcfAllocationPct": "totalLcfAllocationPct",
    "json_lastUpdated": "lastUpdated",
    "stoplightDatalastUpdated": "stoplightData.lastUpdated",
    "stoplightDatastoplightLastUpdated": "stoplightData.stoplightLastUpdated",
}
LINE_COLUMNS = {name: source for name, source in EXTRACT_COLUMNS.items() if source}

# Only these users have non-default values in the four aggregated columns.
_HAS_INCOME_OR_ENROLLMENT = (
    f"{HAS_USER_KEY} AND (income > 0 OR coalesce(reason, channel) IS NOT NULL)"
)


class MissingDeliveryError(ValueError):
    """Raised when an explicitly requested delivery does not exist."""


@dataclass(frozen=True)
class ExtractResult:
    """The extracts written by one job. ``totals`` has one row of control totals per run."""

    output: ObjectStore
    keys: list[str]
    schema: StructType
    totals: DataFrame

    def read(self) -> DataFrame:
        """Read the written extracts back, adding an ``extract_name`` column."""
        spark = self.output.spark
        if not self.keys:
            return create_local_df(spark, [], self.schema).selectExpr(
                "'' AS extract_name", "*"
            )
        extract_rows = read_csv(
            spark, [self.output.files.folder_uri(key) for key in self.keys], self.schema
        )
        return extract_rows.select(self.output.object_key(), "*").selectExpr(
            "split_part(object_key, '/', -2) AS extract_name", *self.schema.names
        )


def extract_all(
    deliveries: ObjectStore, output: ObjectStore, single_file: bool = False
) -> ExtractResult:
    """Write an extract for every record keeper and date in ``deliveries``."""
    lines = deliveries.read_lines([layout.DELIVERY_FOLDER])
    return extract_lines(layout.DELIVERED_FILE.select(lines), output, single_file)


def extract_delivery(
    deliveries: ObjectStore,
    output: ObjectStore,
    keeper: str,
    input_datenum: str,
    output_datenum: str,
    owner_prefix: str = "",
    single_file: bool = False,
) -> ExtractResult:
    """Write one keeper's delivery for ``input_datenum`` as the extract for ``output_datenum``.

    Only the folders of plan owners that start with ``owner_prefix`` are read. If they contain no
    files, :class:`MissingDeliveryError` is raised and nothing is written.
    """
    required_args = {
        "keeper": keeper,
        "input_datenum": input_datenum,
        "output_datenum": output_datenum,
    }
    for name, value in required_args.items():
        if not value or "/" in value:
            raise ValueError(f"{name} must be one non-empty folder name, not {value!r}")
    folder_prefix = layout.OWNER_FOLDER_PREFIX.format(keeper=keeper, start=owner_prefix)
    folders = [
        f"{owner_folder}datenum={input_datenum}/"
        for owner_folder in deliveries.files.subfolders(
            layout.KEEPER_FOLDER.format(keeper=keeper)
        )
        if owner_folder.startswith(folder_prefix)
    ]
    files = deliveries.live_listing(*folders).filter(layout.DELIVERED_FILE.matches())
    if files.isEmpty():
        raise MissingDeliveryError(
            f"No file was delivered under {folder_prefix}*/datenum={input_datenum}/"
        )
    lines = layout.DELIVERED_FILE.select(deliveries.lines_of(files))
    return extract_lines(
        lines.withColumn("datenum", lit(output_datenum)), output, single_file
    )


def extract_missing(deliveries: ObjectStore, output: ObjectStore) -> DataFrame:
    """Backfill missing or incomplete extracts without reading the input files of completed runs."""
    files = deliveries.listing(layout.DELIVERY_FOLDER).filter("size_bytes > 0")
    return resume_backfill(files, deliveries.lines_of, output)


def resume_backfill(
    files: DataFrame, read_lines: Callable[[DataFrame], DataFrame], output: ObjectStore
) -> DataFrame:
    """Write missing or incomplete extracts to ``output`` and return the action taken for each run.

    ``files`` lists the delivered files, and ``read_lines`` reads those of the pending runs. An
    extract is complete if it is a non-empty file or a folder with a success marker.
    """
    extract_sizes = output.listing(layout.EXTRACT.prefix).selectExpr(
        "object_key AS extract_key", "size_bytes"
    )
    runs = (
        layout.DELIVERED_FILE.select(files)
        .select(*RUN_KEY, layout.EXTRACT.build().alias("extract_key"))
        .distinct()
        .join(extract_sizes, "extract_key", "left")
    )
    actions = [
        (
            run.keeper,
            run.datenum,
            run.extract_key,
            _get_backfill_action(output, run.extract_key, run.size_bytes),
        )
        for run in runs.collect()
    ]
    pending_keys = [key for _, _, key, action in actions if action != "keep"]
    pending_files = layout.DELIVERED_FILE.select(files).filter(
        layout.EXTRACT.build().isin(pending_keys)
    )
    pending_lines = layout.DELIVERED_FILE.select(read_lines(pending_files))
    counts = extract_lines(pending_lines, output).totals.select(
        *RUN_KEY, "record_count", "user_count"
    )
    schema = "keeper string, datenum string, extract_key string, action string"
    return create_local_df(output.spark, actions, schema).join(
        counts, list(RUN_KEY), "left"
    )


def _get_backfill_action(output: ObjectStore, key: str, size_bytes: int | None) -> str:
    if (size_bytes or 0) > 0 or output.files.has_file(f"{key}/{SUCCESS_MARKER}"):
        return "keep"
    return (
        "rewrite" if size_bytes is not None or output.files.existing([key]) else "write"
    )


def extract_lines(
    lines: DataFrame, output: ObjectStore, single_file: bool = False
) -> ExtractResult:
    """Parse ``lines`` (``object_key``, ``body``) and write one extract per ``keeper`` and ``datenum``."""
    return write_extracts(with_profile_fields(lines), LINE_COLUMNS, output, single_file)


def write_extracts(
    profiles: DataFrame,
    line_columns: Mapping[str, str],
    output: ObjectStore,
    single_file: bool = False,
) -> ExtractResult:
    """Write the extracts, control totals and quarantined lines for parsed ``profiles``.

    ``line_columns`` maps each non-aggregated column to its SQL expression. Extracts from
    other runs are left unchanged.
    """
    flat_profiles = stage(
        profiles.selectExpr(
            *RUN_KEY,
            "is_record",
            "IF(is_record, NULL, struct(object_key, body)) AS rejected",
            *_build_alias_exprs(line_columns),
            ENROLLMENT_CANDIDATE,
            f"{INCOME_ACCOUNT_COUNT} AS income",
            f"{CROSSED_PAYOUT} AS payout",
        )
    )
    user_aggregates = stage(_aggregate_crossed_users(flat_profiles))
    totals = _compute_control_totals(user_aggregates)
    runs = totals.collect()
    totals = create_local_df(output.spark, runs, totals.schema)
    for run in runs:
        log.info("Control totals: %s", run.asDict())

    rejected = flat_profiles.filter("NOT is_record").select("rejected.*", *RUN_KEY)
    quarantine_path = output.files.folder_uri(QUARANTINE_FOLDER)
    truncate_partitions(
        rejected,
        quarantine_path,
        RUN_KEY,
        [(run.keeper, run.datenum) for run in runs if not run.rejected_count],
    )
    if any(run.rejected_count for run in runs):
        save_table(rejected, quarantine_path, RUN_KEY)
    save_table(totals, output.files.folder_uri(TOTALS_FOLDER), RUN_KEY)

    extract_rows = _build_extract_rows(
        flat_profiles.filter("is_record"), user_aggregates, RUN_KEY
    ).select(layout.EXTRACT.build().alias("extract_key"), *EXTRACT_COLUMNS)
    keys = [
        layout.EXTRACT.format(keeper=run.keeper, datenum=run.datenum) for run in runs
    ]
    write_named_csvs(extract_rows, "extract_key", output.files, keys, single_file)
    return ExtractResult(output, keys, extract_rows.drop("extract_key").schema, totals)


def write_paired_extract(profiles: DataFrame, path: str) -> DataFrame:
    """Write the archive as a date-partitioned extract table, using paired enrollments and payouts."""
    user_aggregates = (
        profiles.selectExpr(
            "datenum",
            *USER_KEY,
            *LATEST_MANAGED_EXPRS,
            f"{INCOME_ACCOUNT_COUNT} AS income",
            f"{PAIRED_PAYOUT} AS payout",
        )
        .groupBy(*USER_KEY, "datenum")
        .agg(
            expr("max(latest_reason).value AS reason"),
            expr("max(latest_channel).value AS channel"),
            expr("sum(income) AS income"),
            expr("sum(payout) AS payout"),
        )
    )
    flat_profiles = profiles.selectExpr("datenum", *_build_alias_exprs(LINE_COLUMNS))
    extract_rows = _build_extract_rows(
        flat_profiles,
        stage(user_aggregates.filter(_HAS_INCOME_OR_ENROLLMENT)),
        ("datenum",),
    )
    return write_table(extract_rows, path, ["datenum"])


def export_flat_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Export the main columns of every archive row as date-partitioned CSV, and read the result back."""
    flat_profiles = profiles.selectExpr(
        *USER_KEY,
        "datenum",
        "userstatus",
        "stoplightdata.investmentstoplight",
        "age",
        "salary",
        f"{is_empty_sql('personalizationdata')} AS personalizationlistempty",
    )
    write_csv(flat_profiles, path, ["datenum"])
    return read_csv(profiles.sparkSession, [path], flat_profiles.schema).select(
        *flat_profiles.columns
    )


def _build_alias_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{source} AS {name}" for name, source in columns.items()]


def _aggregate_crossed_users(flat_profiles: DataFrame) -> DataFrame:
    """Aggregate to one row per run and user key, with a separate row for each run's rejected lines."""
    return (
        with_crossed_enrollment(flat_profiles, RUN_KEY)
        .groupBy(*USER_KEY, *RUN_KEY, "is_record")
        .agg(
            expr("count(*) AS line_count"),
            expr("max(won_reason) AS reason"),
            expr("max(won_channel) AS channel"),
            expr("sum(income) AS income"),
            expr("sum(payout) AS payout"),
        )
    )


def _compute_control_totals(user_aggregates: DataFrame) -> DataFrame:
    return (
        user_aggregates.selectExpr("*", f"{HAS_USER_KEY} AS is_user")
        .groupBy(*RUN_KEY)
        .agg(
            expr("sum(IF(is_record, line_count, 0)) AS record_count"),
            expr("sum(IF(is_record, 0, line_count)) AS rejected_count"),
            expr(
                "sum(IF(is_record AND NOT is_user, line_count, 0)) AS null_key_records"
            ),
            expr("count_if(is_user) AS user_count"),
            expr("count_if(is_user AND line_count > 1) AS repeated_users"),
            expr("count_if(is_user AND income > 0) AS income_users"),
            expr("coalesce(sum(payout) FILTER (WHERE is_user), 0D) AS payout_total"),
        )
    )


def _build_extract_rows(
    flat_profiles: DataFrame, user_aggregates: DataFrame, run_keys: tuple[str, ...]
) -> DataFrame:
    """Add the four per-user columns from the staged ``user_aggregates`` to ``flat_profiles`` and deduplicate.

    The wide rows are shuffled once, because deduplication reuses the join's partitioning.
    They are shuffled again, on all columns, only if the join had to split a skewed user key.
    """
    return (
        flat_profiles.select(*run_keys, *LINE_COLUMNS)
        .join(
            user_aggregates.filter(_HAS_INCOME_OR_ENROLLMENT),
            [*USER_KEY, *run_keys],
            "left",
        )
        .selectExpr(
            "*",
            "reason AS enrollmentReason",
            "channel AS enrollmentChannel",
            "coalesce(income > 0, FALSE) AS investmentobjectiveiexists",
            "payout AS sumpayoutamount",
        )
        .select(*run_keys, *EXTRACT_COLUMNS)
        .distinct()
    )

"""Profile job entry points. Each reads the snapshot in ``data_dir`` and writes any output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.functions.sql import literal
from lakeprep.layout import EXTRACT
from lakeprep.profiles import (
    accounts,
    deliveries,
    enrollment,
    estimates,
    extract,
    history,
    inferred,
    readings,
    rebuild,
    repeats,
    reports,
)
from lakeprep.profiles.schema import EVENTS, HAS_USER_KEY, HOLDINGS, USER_KEY
from lakeprep.reporting import log
from lakeprep.sinks.tables import write_table
from lakeprep.sources.snapshot import Snapshot
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import leaves_only_its_result, new_scratch_folder


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("profiles")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("profile_lines")


def _get_delivery_store(snapshot: Snapshot) -> ObjectStore:
    return snapshot.lines_store("profile_lines")


@leaves_only_its_result
def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 41-column user extract for every record keeper and day to CSV and read it back."""
    snapshot = Snapshot(spark, data_dir)
    return extract.extract_all(
        _get_delivery_store(snapshot), snapshot.store("extracts")
    ).read()


@leaves_only_its_result
def profile_extract_owner_prefix(
    spark: SparkSession,
    data_dir: str,
    keeper: str = "RK01",
    input_datenum: str = "20191209",
    output_datenum: str = "20191210",
    owner_prefix: str = "al",
) -> DataFrame:
    """Extract one delivery's users, filtered by plan owner prefix. Return no rows if the delivery is missing."""
    snapshot = Snapshot(spark, data_dir)
    source = _get_delivery_store(snapshot)
    output = snapshot.store("extracts")
    try:
        extracts = extract.extract_delivery(
            source, output, keeper, input_datenum, output_datenum, owner_prefix
        )
    except extract.MissingDeliveryError as error:
        log.error("%s", error)
        extracts = extract.extract_all(snapshot.store("nothing"), output)
    return (
        extracts.read()
        .filter(HAS_USER_KEY)
        .selectExpr(
            f"{literal(EXTRACT.format(keeper=keeper, datenum=output_datenum))} AS extract_key",
            "userId",
            "recordKeeperId",
            "planOwnerId",
            "enrollmentReason",
            "enrollmentChannel",
            "investmentobjectiveiexists",
            "sumpayoutamount",
        )
        .distinct()
    )


@leaves_only_its_result
def profile_extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill and report which extracts were retained and what the new ones contain."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.store("lake", snapshot.table("lake_objects"))
    return extract.resume_backfill(
        snapshot.table("profile_lines"), lambda lines_df: lines_df, lake
    )


@leaves_only_its_result
def profile_extract_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each extract's columns, with branches and types resolved from its delivery's inferred schema."""
    snapshot = Snapshot(spark, data_dir)
    return inferred.extract_with_inferred_types(
        snapshot.table("profile_lines"), snapshot.store("extracts")
    )


def profile_flatten_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full archive into an extract with each user's own enrollment and income payouts."""
    return extract.write_paired_extract(
        _read_archive(spark, data_dir), new_scratch_folder(spark, "paired")
    )


@leaves_only_its_result
def extract_rebuild_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 41-column extracts for the full archive, including the join fan-out from duplicate keys."""
    snapshot = Snapshot(spark, data_dir)
    return rebuild.rebuild_extracts(
        snapshot.table("profiles"), snapshot.store("extracts")
    )


@leaves_only_its_result
def extract_reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published extracts with those rebuilt from the archive, per user and day."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lines_store("extract_lines")
    return rebuild.reconcile_published(
        snapshot.table("profiles"), lake, new_scratch_folder(spark, "reconciliation")
    )


def extract_reading_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published (crossed) enrollments and payouts with each user's own (paired), per delivery."""
    return readings.compare_crossed_and_paired(_read_archive(spark, data_dir))


def extract_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flat profile columns to CSV and read them back with a declared schema."""
    return extract.export_flat_profiles(
        _read_archive(spark, data_dir), new_scratch_folder(spark, "export")
    )


@leaves_only_its_result
def profile_json_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered profiles into a typed lake table and return key fields and collection sizes."""
    source = _get_delivery_store(Snapshot(spark, data_dir))
    return deliveries.load_deliveries(
        source, new_scratch_folder(spark, "profiles")
    ).selectExpr(
        "object_key",
        "line_no",
        "keeper",
        "datenum",
        *USER_KEY,
        "age",
        "salary",
        "initcontribpct",
        f"array_size({EVENTS}) AS event_count",
        f"array_size({HOLDINGS}) AS holding_count",
        "array_size(map_keys(accounts)) AS account_count",
    )


@leaves_only_its_result
def profile_path_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose record keeper or plan owner differs between the file path and the JSON."""
    source = _get_delivery_store(Snapshot(spark, data_dir))
    return deliveries.find_misfiled_profiles(deliveries.read_deliveries(source))


def profile_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by validation error type."""
    return deliveries.validate_lines(
        _lines(spark, data_dir), new_scratch_folder(spark, "quarantine")
    )


def profile_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each delivered profile field affected by schema drift to a single type."""
    return deliveries.normalize_optional_fields(_lines(spark, data_dir))


def profile_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode delivered profiles into one row per account."""
    return accounts.explode_accounts(_lines(spark, data_dir))


def income_payout_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payout sum as published extracts do, for all archived deliveries."""
    return accounts.compute_crossed_payouts(_read_archive(spark, data_dir))


def income_payout_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payouts of income accounts only, per user and delivery."""
    return accounts.compute_paired_payouts(_read_archive(spark, data_dir))


@leaves_only_its_result
def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared accounts into households."""
    return accounts.assign_households(_read_archive(spark, data_dir))


def enrollment_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated enrollment history from the event lists repeated in every delivery."""
    return enrollment.build_event_history(_read_archive(spark, data_dir))


def enrollment_latest_by_reason_channel(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the latest managed enrollments for each reason and channel."""
    return enrollment.get_latest_by_reason_and_channel(_read_archive(spark, data_dir))


def enrollment_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the enrollment reason and channel as published extracts do, for all archived deliveries."""
    return enrollment.compute_crossed_enrollments(_read_archive(spark, data_dir))


def enrollment_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's own latest managed enrollment, per delivery."""
    return enrollment.compute_paired_enrollments(_read_archive(spark, data_dir))


def managed_enrollment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first managed enrollments per month and channel, and how many of them ended."""
    return enrollment.compute_managed_cohorts(_read_archive(spark, data_dir))


def profile_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and count the occurrences of each row."""
    deduped_df = repeats.write_distinct_profiles(
        _read_archive(spark, data_dir), new_scratch_folder(spark, "distinct")
    )
    return deduped_df.select(*USER_KEY, "datenum", "lastupdated", "salary", "copies")


def profile_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate user keys per delivery."""
    return repeats.audit_user_keys(_read_archive(spark, data_dir))


def profile_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the join fan-out that duplicate keys caused in legacy extracts."""
    return repeats.build_legacy_join_rows(_read_archive(spark, data_dir))


@leaves_only_its_result
def profile_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile after upserting recent deliveries over the archived state."""
    current_profiles = history.CurrentProfiles(
        spark, new_scratch_folder(spark, "current")
    )
    current_profiles.start_from(_read_archive(spark, data_dir))
    current_profiles.merge_deliveries(_lines(spark, data_dir))
    return current_profiles.read()


def profile_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each user's tier and status."""
    periods_df = history.build_tier_periods(_read_archive(spark, data_dir))
    return write_table(periods_df, new_scratch_folder(spark, "tier_history"))


def profile_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who joined, left or changed between consecutive deliveries of their plan."""
    return history.detect_delivery_changes(_read_archive(spark, data_dir))


def profile_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans that are missing from a delivery or have less than half their median user count."""
    return history.find_delivery_gaps(_read_archive(spark, data_dir))


def plan_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users and savings per plan owner, with record keeper subtotals and a grand total."""
    return reports.rollup_by_plan_owner(_read_archive(spark, data_dir))


def stoplight_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from initial to current rating for managed and non-managed users."""
    return reports.count_rating_transitions(_read_archive(spark, data_dir))


def outside_holdings_top_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record keeper's top 20 assets held outside the plan, ranked by holder count."""
    return reports.get_top_outside_assets(_read_archive(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per record keeper and month from stored per-delivery sketches."""
    sketches_df = estimates.write_user_sketches(
        _read_archive(spark, data_dir), new_scratch_folder(spark, "sketches")
    )
    return estimates.estimate_distinct_users(sketches_df)


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary and savings quantiles for each delivery."""
    return estimates.estimate_financial_quantiles(_read_archive(spark, data_dir))

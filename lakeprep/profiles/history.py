"""Profile history across deliveries: current state, validity periods, change detection and gaps.

Each job first deduplicates to one row per user and delivery. Subsequent windows and collected sets
are bounded by the number of delivery days, regardless of the row count per user or plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lakeprep import layout
from lakeprep.operators.joins import join_summary
from lakeprep.operators.picks import max_by_key
from lakeprep.profiles.schema import HAS_USER_KEY, USER_KEY, parse_profiles
from lakeprep.sinks.tables import MergeOnReadTable
from lakeprep.workspace import stage

_PLAN_KEY = ("planownerid", "recordkeeperid")
_RECENCY_ORDER = (
    "lastupdated",
    "datenum",
    "servicetier",
    "userstatus",
    "salary",
    "savings",
)
_DELIVERED_FIELDS = (
    "userId",
    "planOwnerId",
    "recordKeeperId",
    "lastUpdated",
    "serviceTier",
    "userStatus",
    "salary",
    "savings",
)


class CurrentProfiles(MergeOnReadTable):
    """Merge-on-read table holding the latest profile for each user.

    Recency is based on the profile's own timestamp, so a stale profile in a later delivery does not
    overwrite a newer one. Merges are idempotent and order-independent. ``merge_action`` records
    whether a row was ``inserted``, ``updated`` or ``kept`` relative to the archive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """
            userid string, planownerid string, recordkeeperid string, lastupdated string,
            datenum string, servicetier string, userstatus string, salary double, savings double,
            merge_action string"""
        super().__init__(spark, path, schema, _get_latest_profiles)

    def start_from(self, archive_df: DataFrame) -> None:
        """Initialize the table with each user's latest archived profile."""
        latest_df = max_by_key(
            archive_df.filter(HAS_USER_KEY), USER_KEY, _RECENCY_ORDER
        )
        self.replace(latest_df.selectExpr("*", "'kept' AS merge_action"))

    def merge_deliveries(self, lines_df: DataFrame) -> None:
        """Parse and upsert delivered profiles, one delivery day at a time."""
        file_layout = layout.DELIVERED_FILE
        updates_df = stage(
            parse_profiles(lines_df, *_DELIVERED_FIELDS)
            .filter(HAS_USER_KEY)
            .withColumn(
                "datenum", when(file_layout.matches(), file_layout.part("datenum"))
            )
            .selectExpr(*USER_KEY, *_RECENCY_ORDER, "'inserted' AS merge_action")
        )
        days = [
            row.datenum for row in updates_df.select("datenum").distinct().collect()
        ]
        for day in sorted(days, key=lambda day: day or ""):
            self.merge(updates_df.filter(col("datenum").eqNullSafe(day)))


def _get_latest_profiles(rows: DataFrame) -> DataFrame:
    flagged_df = rows.selectExpr("*", "merge_action = 'kept' AS archived")
    was_known_sql = "any(merge_action != 'inserted')"
    return max_by_key(
        flagged_df, USER_KEY, [*_RECENCY_ORDER, "archived"], was_known=was_known_sql
    ).selectExpr(
        "*",
        "IF(archived, 'kept', IF(was_known, 'updated', 'inserted')) AS merge_action",
    )


def _get_state_per_delivery(profiles: DataFrame, *state_cols: str) -> DataFrame:
    latest_df = max_by_key(
        profiles.filter(HAS_USER_KEY),
        [*USER_KEY, "datenum"],
        ["lastupdated", *state_cols],
    )
    return latest_df.selectExpr(
        *USER_KEY, "datenum", f"struct({', '.join(state_cols)}) AS state"
    )


_PARTITION_BY_USER = f"PARTITION BY {', '.join(USER_KEY)}"
_USER_DAY_WINDOW = f"OVER ({_PARTITION_BY_USER} ORDER BY datenum)"


def build_tier_periods(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and period of unchanged tier and status."""
    return (
        _get_state_per_delivery(profiles, "servicetier", "userstatus")
        .selectExpr(
            "*",
            f"lag(state) {_USER_DAY_WINDOW} AS state_before",
            f"row_number() {_USER_DAY_WINDOW} AS delivery_no",
            f"count(*) OVER ({_PARTITION_BY_USER}) AS deliveries",
        )
        .filter("NOT state <=> state_before")
        .selectExpr(
            *USER_KEY,
            f"row_number() {_USER_DAY_WINDOW} AS version_no",
            "state.*",
            "datenum AS valid_from",
            f"lead(datenum) {_USER_DAY_WINDOW} AS valid_to",
            f"coalesce(lead(delivery_no) {_USER_DAY_WINDOW}, deliveries + 1) - delivery_no AS delivery_count",
        )
    )


def detect_delivery_changes(profiles: DataFrame) -> DataFrame:
    """Return the users who joined, left or changed since the previous delivery of their plan."""
    plan_day_window = f"OVER (PARTITION BY {', '.join(_PLAN_KEY)} ORDER BY datenum)"
    calendar_df = stage(
        profiles.filter(HAS_USER_KEY)
        .select(*_PLAN_KEY, "datenum")
        .distinct()
        .selectExpr(
            "*",
            f"lag(datenum) {plan_day_window} AS plan_before",
            f"lead(datenum) {plan_day_window} AS plan_after",
        )
    )
    states_df = _get_state_per_delivery(profiles, "servicetier", "salary").selectExpr(
        "*",
        f"lag(struct(datenum, state)) {_USER_DAY_WINDOW} AS user_before",
        f"lead(datenum) {_USER_DAY_WINDOW} AS user_after",
    )
    # Compare each state with the plan's previous delivery, and also with its next delivery
    # if the user is missing from that one.
    comparisons_sql = """stack(2,
        datenum, plan_before, IF(user_before.datenum = plan_before, user_before.state, NULL), state,
        nullif(plan_after, user_after), datenum, state, NULL) AS (later, earlier, old, new)"""
    return (
        states_df.join(calendar_df, [*_PLAN_KEY, "datenum"])
        .selectExpr(*USER_KEY, comparisons_sql)
        .filter("earlier IS NOT NULL AND later IS NOT NULL AND NOT old <=> new")
        .selectExpr(
            *USER_KEY,
            "later AS datenum",
            "earlier AS previous_datenum",
            "IF(old IS NULL, 'joined', IF(new IS NULL, 'left', 'changed')) AS change_kind",
            "old.servicetier AS old_servicetier",
            "new.servicetier AS new_servicetier",
            "old.salary AS old_salary",
            "new.salary AS new_salary",
        )
    )


def find_delivery_gaps(profiles: DataFrame) -> DataFrame:
    """Find delivery days on which a plan is missing or has less than half its median user count."""
    user_counts_df = (
        profiles.filter(HAS_USER_KEY)
        .groupBy(*_PLAN_KEY, "datenum")
        .agg(expr("count(DISTINCT userid) AS users"))
    )
    plan_stats_df = user_counts_df.groupBy(*_PLAN_KEY).agg(
        expr("map_from_entries(collect_list(struct(datenum, users))) AS users_by_day"),
        expr("min(datenum) AS first_day"),
        expr("median(users) AS usual_users"),
    )
    keeper_days_df = (
        profiles.filter(HAS_USER_KEY)
        .groupBy("recordkeeperid")
        .agg(expr("collect_set(datenum) AS days"))
    )
    return (
        join_summary(plan_stats_df, keeper_days_df, ["recordkeeperid"])
        .selectExpr("*", "explode(days) AS datenum")
        .selectExpr(
            "*", "coalesce(try_element_at(users_by_day, datenum), 0) AS user_count"
        )
        .filter("datenum >= first_day AND user_count < usual_users / 2")
        .selectExpr(
            "recordkeeperid",
            "planownerid",
            "datenum",
            "user_count",
            "usual_users",
            "IF(user_count = 0, 'missing', 'short') AS problem",
        )
    )

"""Build enrollment event history and derive the reason and channel reported in extracts.

There are two definitions of "latest managed enrollment". Published extracts use the *crossed* one,
which takes the Cartesian product of a profile's event fields and ranks the results across users.
The *paired* one keeps each event's fields together and evaluates each user independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.functions.dates import strict_date
from lakeprep.operators.joins import join_summary
from lakeprep.profiles.schema import EVENTS, HAS_USER_KEY, MANAGED_TIER, USER_KEY
from lakeprep.workspace import stage

_EVENT_COLUMNS = (
    "lastservicetierchange",
    "servicetier",
    "enrollmentchannel",
    "enrollmentreason",
)
_HAS_MANAGED_EVENT = f"array_contains({EVENTS}.serviceTier, '{MANAGED_TIER}')"

# For a profile with a managed event, its latest date applies to every combination of its reasons
# and channels. This struct avoids materializing all n^4 field combinations of its n events.
ENROLLMENT_CANDIDATE = f"""IF({_HAS_MANAGED_EVENT}, named_struct(
    'reasons', sort_array(array_distinct({EVENTS}.enrollmentReason)),
    'channels', sort_array(array_distinct({EVENTS}.enrollmentChannel)),
    'changed', array_max({EVENTS}.lastServiceTierChange)), NULL) AS offer"""


def _latest_managed_sql(field: str) -> str:
    managed_events = f"filter({EVENTS}, event -> event.serviceTier = '{MANAGED_TIER}')"
    sort_key = (
        f"named_struct('changed', event.lastServiceTierChange, 'value', event.{field})"
    )
    return f"array_max(transform({managed_events}, event -> {sort_key}))"


# Aggregating these with max() selects the latest managed event, breaking ties by the greatest value.
LATEST_MANAGED_EXPRS = (
    f"{_latest_managed_sql('enrollmentReason')} AS latest_reason",
    f"{_latest_managed_sql('enrollmentChannel')} AS latest_channel",
)


def select_latest_candidates(
    candidates: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Return, per run, each candidate (``offer``) with the latest date for some (reason, channel) pair.

    ``won_reason`` and ``won_channel`` are the maximums over the pairs where it ranks first. Profiles
    with the same reasons and channels are pre-aggregated to one row, so later steps scale with the
    cardinality of reasons and channels rather than the number of users.
    """
    window_spec = f"PARTITION BY {', '.join(run_keys)}, reason, channel ORDER BY changed DESC NULLS LAST"
    return stage(
        candidates.filter("offer IS NOT NULL")
        .groupBy(*run_keys, "offer.reasons", "offer.channels")
        .agg(expr("max(offer.changed) AS changed"))
        .selectExpr("*", "explode(reasons) AS reason")
        .selectExpr("*", "explode(channels) AS channel")
        .selectExpr("*", f"rank() OVER ({window_spec}) AS place")
        .filter("place = 1")
        .groupBy(*run_keys, expr("struct(reasons, channels, changed) AS offer"))
        .agg(expr("max(reason) AS won_reason"), expr("max(channel) AS won_channel"))
    )


def with_crossed_enrollment(
    candidates: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Add ``won_reason`` and ``won_channel``, which are null unless the row's candidate ranks first.

    Most rows in a run have a null ``offer``. They never match, so they are salted by user key to avoid skew.
    """
    salted = candidates.withColumn(
        "deal", expr(f"IF(offer IS NULL, xxhash64({', '.join(USER_KEY)}), 0)")
    )
    latest = select_latest_candidates(candidates, run_keys).withColumn(
        "deal", expr("IF(offer IS NULL, NULL, 0L)")
    )
    return salted.join(latest, [*run_keys, "offer", "deal"], "left").drop("deal")


def compute_crossed_enrollments(profiles: DataFrame) -> DataFrame:
    """Return reason and channel for users who rank first for any such pair in their keeper's delivery."""
    run_keys = ["recordkeeperid", "datenum"]
    candidates = profiles.filter(_HAS_MANAGED_EVENT).selectExpr(
        *USER_KEY, "datenum", ENROLLMENT_CANDIDATE
    )
    return (
        join_summary(
            candidates,
            select_latest_candidates(candidates, run_keys),
            [*run_keys, "offer"],
        )
        .groupBy(*USER_KEY, "datenum")
        .agg(
            expr("max(won_reason) AS enrollmentreason"),
            expr("max(won_channel) AS enrollmentchannel"),
        )
    )


def compute_paired_enrollments(profiles: DataFrame) -> DataFrame:
    """Return the date, reason and channel of the latest managed enrollment per user and delivery."""
    return (
        profiles.filter(f"{HAS_USER_KEY} AND {_HAS_MANAGED_EVENT}")
        .selectExpr(*USER_KEY, "datenum", *LATEST_MANAGED_EXPRS)
        .groupBy(*USER_KEY, "datenum")
        .agg(
            expr("max(latest_reason).changed AS lastservicetierchange"),
            expr("max(latest_reason).value AS enrollmentreason"),
            expr("max(latest_channel).value AS enrollmentchannel"),
        )
    )


def _explode_events(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter(HAS_USER_KEY)
        .selectExpr(*USER_KEY, "datenum", f"explode({EVENTS}) AS event")
        .filter("event IS NOT NULL")
        .select(*USER_KEY, "datenum", "event.*")
    )


def build_event_history(profiles: DataFrame) -> DataFrame:
    """Return each user's distinct events with their first-seen and last-seen delivery dates."""
    return (
        _explode_events(profiles)
        .groupBy(*USER_KEY, *_EVENT_COLUMNS)
        .agg(
            expr("min(datenum) AS first_datenum"),
            expr("max(datenum) AS last_datenum"),
            expr("count(*) AS times_seen"),
        )
    )


def get_latest_by_reason_and_channel(profiles: DataFrame) -> DataFrame:
    """Return the users with the latest managed enrollment per reason and channel, including ties.

    Events are skewed toward a few pairs, so the latest dates are aggregated and joined back; a
    window rank would send all of a pair's ties to a single task.
    """
    group_keys = ["enrollmentreason", "enrollmentchannel"]
    managed_events = _explode_events(profiles).filter(f"servicetier = '{MANAGED_TIER}'")
    latest_dates = stage(
        managed_events.groupBy(*group_keys).agg(
            expr("max(lastservicetierchange) AS lastservicetierchange")
        )
    )
    latest_events = (
        join_summary(
            managed_events,
            latest_dates,
            [*group_keys, "lastservicetierchange"],
            "left_semi",
        )
        .select(*group_keys, *USER_KEY, "lastservicetierchange")
        .distinct()
    )
    return join_summary(
        latest_events,
        latest_events.groupBy(*group_keys).agg(expr("count(*) AS tied_users")),
        group_keys,
    )


def compute_managed_cohorts(profiles: DataFrame) -> DataFrame:
    """Compute cohort size and churn by the month and channel of each user's first managed enrollment."""
    is_managed = f"servicetier = '{MANAGED_TIER}'"
    sort_key = "struct(day, enrollmentchannel IS NULL AS no_channel, enrollmentchannel)"
    return (
        _explode_events(profiles)
        .withColumn("day", strict_date("lastservicetierchange"))
        .filter("day IS NOT NULL AND servicetier IS NOT NULL")
        .groupBy(*USER_KEY)
        .agg(
            expr(f"min({sort_key}) FILTER (WHERE {is_managed}) AS enrolled"),
            # collect_set is bounded by the number of distinct dates, regardless of the user's row count.
            expr(f"collect_set(day) FILTER (WHERE NOT {is_managed}) AS other_days"),
        )
        .filter("enrolled IS NOT NULL")
        .selectExpr(
            "left(CAST(enrolled.day AS STRING), 7) AS cohort_month",
            "enrolled.enrollmentchannel",
            "datediff(array_min(filter(other_days, other -> other > enrolled.day)), enrolled.day)"
            " AS days_to_leave",
        )
        .groupBy("cohort_month", "enrollmentchannel")
        .agg(
            expr("count(*) AS user_count"),
            expr("count(days_to_leave) AS left_count"),
            expr("avg(days_to_leave) AS mean_days_to_leave"),
        )
    )

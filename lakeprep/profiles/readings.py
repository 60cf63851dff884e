"""Downstream impact of switching extracts from crossed to paired semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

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
from lakeprep.profiles.schema import HAS_USER_KEY, USER_KEY

_RUN_KEY = ["recordkeeperid", "datenum"]
_PAYOUT_TOLERANCE = 0.005


def compare_crossed_and_paired(profiles: DataFrame) -> DataFrame:
    """Count users whose published (crossed) and own (paired) values differ, per record keeper and delivery.

    ``blank_enrollments`` counts users who have a managed enrollment that the extract leaves
    empty. ``other_enrollments`` counts users for whom it shows a different reason or channel.
    """
    projected_df = profiles.selectExpr(
        *USER_KEY,
        "datenum",
        ENROLLMENT_CANDIDATE,
        *LATEST_MANAGED_EXPRS,
        f"{INCOME_ACCOUNT_COUNT} AS income",
        f"{CROSSED_PAYOUT} AS crossed",
        f"{PAIRED_PAYOUT} AS paired",
    )
    per_user_df = (
        with_crossed_enrollment(projected_df, _RUN_KEY)
        .filter(HAS_USER_KEY)
        .groupBy(*USER_KEY, "datenum")
        .agg(
            expr("array(max(won_reason), max(won_channel)) AS published"),
            expr("array(max(latest_reason).value, max(latest_channel).value) AS own"),
            expr("count(coalesce(won_reason, won_channel)) = 0 AS is_blank"),
            *(F.sum(name).alias(name) for name in ("income", "crossed", "paired")),
        )
    )
    return per_user_df.groupBy(*_RUN_KEY).agg(
        expr("count(*) AS user_count"),
        expr("count_if(published != own AND is_blank) AS blank_enrollments"),
        expr("count_if(published != own AND NOT is_blank) AS other_enrollments"),
        expr("count_if(income > 0) AS income_users"),
        expr(
            f"count_if(abs(coalesce(crossed, 0) - coalesce(paired, 0)) > {_PAYOUT_TOLERANCE}) AS other_payouts"
        ),
        expr("sum(crossed) AS crossed_payout"),
        expr("sum(paired) AS paired_payout"),
    )

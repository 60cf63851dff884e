"""Flatten accounts, aggregate income payouts and group users into households by shared accounts.

Published extracts contain the *crossed* payout, which has cross-join semantics: every income account
counts the payouts of all the profile's accounts. The *paired* payout counts only each income account's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.operators.components import connected_components, with_component
from lakeprep.operators.joins import join_summary
from lakeprep.profiles.schema import (
    HAS_USER_KEY,
    INCOME_OBJECTIVE,
    USER_KEY,
    parse_profiles,
)
from lakeprep.workspace import stage

_ACCOUNTS = "map_values(accounts)"
_OBJECTIVES = f"{_ACCOUNTS}.investmentObjective"
_HAS_INCOME = f"array_contains({_OBJECTIVES}, '{INCOME_OBJECTIVE}')"


def _total_payout_sql(accounts_sql: str) -> str:
    """Return SQL that sums the accounts' payouts, or yields null if no account has one."""
    null_safe_add = "(total, amount) -> coalesce(total + amount, total, amount)"
    return (
        f"aggregate({accounts_sql}.payoutAmount, CAST(NULL AS DOUBLE), {null_safe_add})"
    )


INCOME_ACCOUNT_COUNT = f"(array_size({_OBJECTIVES}) - array_size(array_remove({_OBJECTIVES}, '{INCOME_OBJECTIVE}')))"
CROSSED_PAYOUT = (
    f"IF({_HAS_INCOME}, {INCOME_ACCOUNT_COUNT} * {_total_payout_sql(_ACCOUNTS)}, NULL)"
)
PAIRED_PAYOUT = _total_payout_sql(
    f"filter({_ACCOUNTS}, account -> account.investmentObjective = '{INCOME_OBJECTIVE}')"
)


def _aggregate_payouts(profiles: DataFrame, payout_sql: str) -> DataFrame:
    return (
        profiles.filter(_HAS_INCOME)
        .selectExpr(
            *USER_KEY,
            "datenum",
            f"{INCOME_ACCOUNT_COUNT} AS income",
            f"{payout_sql} AS payout",
        )
        .groupBy(*USER_KEY, "datenum")
        .agg(
            expr("sum(income) AS income_accounts"),
            expr("sum(payout) AS sumpayoutamount"),
        )
    )


def compute_crossed_payouts(profiles: DataFrame) -> DataFrame:
    """Sum crossed payouts per delivery and user key with an income account, including null keys."""
    return _aggregate_payouts(profiles, CROSSED_PAYOUT)


def compute_paired_payouts(profiles: DataFrame) -> DataFrame:
    """Sum only income account payouts, per delivery and user with an income account."""
    return _aggregate_payouts(profiles.filter(HAS_USER_KEY), PAIRED_PAYOUT)


def explode_accounts(lines: DataFrame) -> DataFrame:
    """Return one row per account in each delivered profile, with its source file and line number."""
    return (
        parse_profiles(lines, "userId", "planOwnerId", "recordKeeperId", "accounts")
        .selectExpr("*", "explode(accounts) AS (account_id, account)")
        .selectExpr(
            "object_key",
            "line_no",
            "account_id",
            *USER_KEY,
            "account.investmentObjective AS investment_objective",
            "account.payoutAmount AS payout_amount",
        )
    )


def assign_households(profiles: DataFrame) -> DataFrame:
    """Assign each user to a household: a connected component of users linked by shared accounts.

    Each user is represented by their minimum account ID (``anchor``). Only accounts with multiple
    anchors produce edges, so the graph is far smaller than the archive.
    """
    user_accounts = (
        profiles.filter(HAS_USER_KEY)
        .selectExpr(*USER_KEY, "explode(map_keys(accounts)) AS account")
        .distinct()
    )
    user_anchors = user_accounts.groupBy(*USER_KEY).agg(expr("min(account) AS anchor"))
    accounts_with_anchor = stage(join_summary(user_accounts, user_anchors, USER_KEY))
    account_summary = accounts_with_anchor.groupBy("account").agg(
        expr("min(anchor) AS home"), expr("min(anchor) != max(anchor) AS links_anchors")
    )
    edges = join_summary(
        accounts_with_anchor, account_summary.filter("links_anchors"), ["account"]
    )
    components = connected_components(edges.selectExpr("anchor AS a", "home AS b"))

    users = accounts_with_anchor.filter("account = anchor").drop("account")
    counts_by_anchor = (
        users.selectExpr("anchor", "TRUE AS is_user")
        .union(account_summary.selectExpr("home", "FALSE AS is_user"))
        .groupBy("anchor")
        .agg(
            expr("count_if(is_user) AS users"),
            expr("count_if(NOT is_user) AS accounts"),
        )
    )
    household_sizes = (
        with_component(counts_by_anchor, "anchor", components, "group_account")
        .groupBy("group_account")
        .agg(expr("sum(users) AS group_users"), expr("sum(accounts) AS group_accounts"))
    )
    household_members = with_component(
        users, "anchor", components, "group_account"
    ).drop("anchor")
    return join_summary(household_members, household_sizes, ["group_account"])

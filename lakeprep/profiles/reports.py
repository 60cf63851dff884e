"""Business reports over the profile archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.operators.joins import join_summary
from lakeprep.operators.picks import max_by_key
from lakeprep.profiles.schema import HAS_USER_KEY, HOLDINGS, MANAGED_TIER, USER_KEY

TRACKED_TOPICS = ("investment", "savings", "retirementincome", "companystock")
RATINGS = ("green", "yellow", "red")


def rollup_by_plan_owner(profiles: DataFrame) -> DataFrame:
    """Roll up users, managed users, savings and salary by plan owner, by record keeper and overall."""
    recency_order = ["datenum", "lastupdated", "servicetier", "savings", "salary"]
    agg_exprs = {
        "user_count": "count(userid)",
        "managed_users": f"count_if(servicetier = '{MANAGED_TIER}')",
        "total_savings": "sum(savings)",
        "mean_salary": "avg(salary)",
    }
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'owner' WHEN 1 THEN 'keeper' ELSE 'all' END"
    )
    # A rollup of empty input has no grand total, so add an all-null row that the aggregates ignore.
    placeholder_df = profiles.sparkSession.range(1).drop("id")
    return (
        max_by_key(profiles.filter(HAS_USER_KEY), USER_KEY, recency_order)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("recordkeeperid", "planownerid")
        .agg(
            expr(f"{level_sql} AS row_level"),
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()),
        )
        .filter("recordkeeperid IS NOT NULL OR row_level = 'all'")
        .select("row_level", "recordkeeperid", "planownerid", *agg_exprs)
    )


def count_rating_transitions(profiles: DataFrame) -> DataFrame:
    """Count users for each transition from initial to current rating, per delivery and topic.

    Each topic's transition matrix has 32 cells: 2 (managed or not) x 4 initial x 4 current ratings.
    A user's cells are encoded as a bitmask, so counting distinct users shuffles one narrow row
    per user and delivery instead of four.
    """

    def encode_rating(field: str) -> str:
        return f"find_in_set(lower(trim(coalesce(stoplightdata.{field}, ''))), '{','.join(RATINGS)}')"

    def decode_rating(index_sql: str) -> str:
        return f"elt({index_sql} + 1, 'unknown', {', '.join(map(repr, RATINGS))})"

    def build_bitmask_sql(topic: str) -> str:
        managed_offset = f"IF(servicetier = '{MANAGED_TIER}', 16, 0)"
        bit_index = f"{managed_offset} + 4 * {encode_rating(f'initial{topic}stoplight')} + {encode_rating(f'{topic}stoplight')}"
        return f"bit_or(shiftleft(1L, {bit_index})) AS {topic}"

    initial_rating_window = "PARTITION BY datenum, topic, cell DIV 4"
    return (
        profiles.filter(HAS_USER_KEY)
        .groupBy(*USER_KEY, "datenum")
        .agg(*(expr(build_bitmask_sql(topic)) for topic in TRACKED_TOPICS))
        .unpivot("datenum", list(TRACKED_TOPICS), "topic", "cells")
        .groupBy("datenum", "topic", "cells")
        .count()
        .selectExpr("*", "explode(sequence(0, 31)) AS cell")
        .filter("bit_get(cells, cell) = 1")
        .groupBy("datenum", "topic", "cell")
        .agg(expr("sum(count) AS user_count"))
        .selectExpr(
            "datenum",
            "topic",
            "cell >= 16 AS is_managed",
            f"{decode_rating('CAST(cell DIV 4 AS INT) % 4')} AS initial_rating",
            f"{decode_rating('cell % 4')} AS current_rating",
            "user_count",
            f"user_count / sum(user_count) OVER ({initial_rating_window}) AS user_share",
        )
    )


def get_top_outside_assets(profiles: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each record keeper's ``top_n`` out-of-plan assets by holder count, using each user's latest delivery."""
    users_df = profiles.filter(HAS_USER_KEY)
    latest_days_df = users_df.groupBy(*USER_KEY).agg(expr("max(datenum) AS datenum"))
    holdings_df = users_df.selectExpr(
        *USER_KEY, "datenum", f"inline({HOLDINGS})"
    ).filter("assetid IS NOT NULL")
    latest_holdings_df = max_by_key(
        holdings_df, [*USER_KEY, "assetid"], ["datenum", "marketvalue"]
    )
    rank_window = "PARTITION BY recordkeeperid ORDER BY holder_count DESC, assetid"
    return (
        join_summary(latest_holdings_df, latest_days_df, [*USER_KEY, "datenum"])
        .groupBy("recordkeeperid", "assetid")
        .agg(expr("count(*) AS holder_count"), expr("sum(marketvalue) AS total_value"))
        .selectExpr(
            "recordkeeperid",
            f"row_number() OVER ({rank_window}) AS place",
            "assetid",
            "holder_count",
            "total_value",
        )
        .filter(f"place <= {top_n}")
    )

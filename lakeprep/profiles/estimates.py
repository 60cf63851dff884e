"""Bounded-size sketches for monitoring the profile feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.functions.numbers import distinct_sketch, is_finite
from lakeprep.profiles.schema import HAS_USER_KEY
from lakeprep.sinks.tables import write_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_user_sketches(profiles: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of users per keeper and delivery, and return all stored sketches.

    Only the date partitions in ``profiles`` are overwritten, so each delivery only needs to be read once.
    """
    sketches = (
        profiles.filter(HAS_USER_KEY)
        .groupBy("recordkeeperid", "datenum")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{distinct_sketch('userid', 'planownerid')} AS users"),
        )
    )
    return write_table(sketches, path, ["datenum"])


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per keeper, by month and across ``all`` months."""
    return (
        sketches.selectExpr(
            "*", "explode(array(left(datenum, 6), 'all')) AS report_period"
        )
        .groupBy("recordkeeperid", "report_period")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
        )
    )


def estimate_financial_quantiles(
    profiles: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate salary and savings quantiles per keeper and delivery, with relative rank error 1/``accuracy``."""
    probabilities_sql = f"array({', '.join(map(str, QUANTILES.values()))})"
    return (
        profiles.unpivot(
            ["recordkeeperid", "datenum"], ["salary", "savings"], "measure", "amount"
        )
        .filter(is_finite("amount"))
        .groupBy("recordkeeperid", "datenum", "measure")
        .agg(
            expr("count(*) AS value_count"),
            expr(
                f"approx_percentile(amount, {probabilities_sql}, {accuracy}) AS quantiles"
            ),
        )
        .selectExpr(
            "*",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
        .drop("quantiles")
    )

"""Resolve collisions where a copy plan maps multiple sources to the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.operators.joins import join_summary


def with_collision_winner_flag(plan: DataFrame) -> DataFrame:
    """Add ``kept``, which is true for the maximum ``source_key`` of each ``target_key``.

    This matches last-write-wins for a copy in listing order. Resolving collisions up front makes
    the result independent of task execution order.
    """
    collisions = (
        plan.groupBy("target_key")
        .agg(expr("max(source_key) AS winner"), expr("count(*) AS sources"))
        .filter("sources > 1")
    )
    return join_summary(plan, collisions, ["target_key"], "left").selectExpr(
        *plan.columns, "coalesce(winner = source_key, TRUE) AS kept"
    )

"""Duplicate rows and user keys in the archive, and the join fan-out they cause in extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep.operators.joins import join_summary, prefilter_by_keys
from lakeprep.profiles.schema import (
    COMPANY_STOCK_PCT,
    HAS_USER_KEY,
    HOLDINGS,
    USER_KEY,
    is_empty_sql,
)
from lakeprep.session import get_io_parallelism
from lakeprep.sinks.tables import write_table
from lakeprep.workspace import stage, stage_by

_ROWS_PER_SHARD = 16


def write_distinct_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write deduplicated rows with their occurrence count in ``copies`` and return the table.

    Rows are compared on all columns, not by hash. Spark ignores entry order when grouping by maps.
    """
    deduped_df = profiles.groupBy(*profiles.columns).agg(expr("count(*) AS copies"))
    return write_table(deduped_df, path)


def audit_user_keys(profiles: DataFrame) -> DataFrame:
    """Count null-key rows and users with duplicate or conflicting rows, per record keeper and delivery."""
    state_sql = "struct(servicetier, salary, initcontribpct)"
    return (
        profiles.groupBy(*USER_KEY, "datenum")
        .agg(
            expr("count(*) AS user_rows"),
            expr(f"min({state_sql}) != max({state_sql}) AS conflicts"),
        )
        .selectExpr("*", f"{HAS_USER_KEY} AS is_user")
        .groupBy("recordkeeperid", "datenum")
        .agg(
            expr("sum(user_rows) AS row_count"),
            expr("sum(IF(is_user, 0, user_rows)) AS null_key_rows"),
            expr("count_if(is_user) AS user_count"),
            expr("count_if(is_user AND user_rows > 1) AS repeated_users"),
            expr("count_if(is_user AND conflicts) AS conflicting_users"),
            expr("max(IF(is_user, user_rows, 0)) AS max_rows_per_user"),
        )
    )


def build_legacy_join_rows(profiles: DataFrame) -> DataFrame:
    """Apply :func:`join_column_groups` to the fields that legacy extracts computed separately."""
    joined_exprs = {
        "initcontribpct": "initcontribpct",
        "company_stock_pct": COMPANY_STOCK_PCT,
        "holdings_empty": is_empty_sql(HOLDINGS),
    }
    return join_column_groups(
        profiles, {"servicetier": "servicetier", "salary": "salary"}, joined_exprs
    )


def join_column_groups(
    profiles: DataFrame, base_exprs: Mapping[str, str], joined_exprs: Mapping[str, str]
) -> DataFrame:
    """Join the ``base_exprs`` columns to each ``joined_exprs`` column on the user key and delivery day.

    This reproduces legacy extracts: a user with conflicting rows fans out to every combination of
    the column groups, and rows with a null ID get nulls in the joined columns. Nearly all users have
    a single version, which one aggregation resolves. For the rest, only distinct values are joined,
    so the joins produce no rows beyond those in the result.
    """
    join_keys = [*USER_KEY, "datenum"]
    projected_df = profiles.selectExpr(
        *join_keys,
        *(f"{sql} AS {name}" for name, sql in base_exprs.items()),
        *(
            f"IF({HAS_USER_KEY}, {sql}, NULL) AS {name}"
            for name, sql in joined_exprs.items()
        ),
    )
    values_sql = f"struct({', '.join([*base_exprs, *joined_exprs])})"
    grouped_df = stage_by(
        projected_df.groupBy(*join_keys).agg(
            expr(f"min({values_sql}) AS only"),
            expr(f"min({values_sql}) != max({values_sql}) AS differs"),
            expr("count(*) AS row_count"),
        ),
        "differs",
    )
    conflict_keys_df = grouped_df.filter("differs").select(*join_keys, "row_count")
    conflicts_df = stage(
        join_summary(
            prefilter_by_keys(projected_df, conflict_keys_df, join_keys),
            conflict_keys_df,
            join_keys,
        )
    )
    combinations_df = _cross_join_per_key(
        conflicts_df, join_keys, list(base_exprs), list(joined_exprs)
    )
    return (
        grouped_df.filter("NOT differs")
        .select(*join_keys, "only.*")
        .unionByName(combinations_df)
    )


def _cross_join_per_key(
    df: DataFrame, keys: list[str], base_cols: list[str], joined_cols: list[str]
) -> DataFrame:
    """Within each key, cross join the distinct ``base_cols`` tuples with each joined column's distinct values.

    Keys with a large ``row_count`` are salted to spread the work across tasks: base tuples are
    hashed into shards, and the other columns' values are replicated to every shard.
    """
    parallelism = get_io_parallelism(df.sparkSession)
    num_shards_sql = f"least(ceil(row_count / {_ROWS_PER_SHARD}), {parallelism})"

    def dedupe_and_shard(cols: list[str], shard_sql: str) -> DataFrame:
        return (
            df.select(*keys, *cols, "row_count")
            .distinct()
            .selectExpr(*keys, *cols, f"{shard_sql} AS shard")
        )

    joined_df = dedupe_and_shard(
        base_cols, f"pmod(hash({', '.join(base_cols)}), {num_shards_sql})"
    ).repartition(parallelism, *keys, "shard")
    for name in joined_cols:
        joined_df = joined_df.join(
            dedupe_and_shard([name], f"explode(sequence(0, {num_shards_sql} - 1))"),
            [*keys, "shard"],
            "left",
        )
    return joined_df.drop("shard")

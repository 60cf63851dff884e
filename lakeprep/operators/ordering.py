"""Order-dependent operators that keep window partitions small for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, spark_partition_id

from lakeprep.operators.joins import join_summary
from lakeprep.workspace import stage


def _partition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``df`` into range partitions of similar size, numbered in order by ``slice_no``.

    Range boundaries are sampled, so the result is staged to keep them identical in downstream plans.
    """
    return stage(
        df.repartitionByRange(*columns).withColumn("slice_no", spark_partition_id())
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``order_cols`` and ``value_cols`` from the key's preceding row.

    A window over a whole key would run in a single task. Instead, ``lag`` runs within each range
    partition, and a key's first row there uses its last row from the previous partition.
    ``order_cols`` must have no ties within a key.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_cols)
    struct_sql = f"struct({', '.join([*order_cols, *value_cols])})"
    partitioned = _partition_by_range(df, [*keys, *order_cols])
    boundary_rows = (
        partitioned.groupBy(*keys, "slice_no")
        .agg(expr(f"max({struct_sql}) AS last_row"))
        .selectExpr(
            *keys,
            "slice_no",
            f"lag(last_row) OVER (PARTITION BY {keys_sql} ORDER BY slice_no) AS before_slice",
        )
    )
    lag_sql = f"lag({struct_sql}) OVER (PARTITION BY {keys_sql}, slice_no ORDER BY {order_sql})"
    return (
        join_summary(partitioned, boundary_rows, [*keys, "slice_no"])
        .selectExpr("*", f"coalesce({lag_sql}, before_slice) AS previous")
        .drop("slice_no", "before_slice")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key as ``output_col``, ignoring nulls.

    Spark's ``median`` buffers all of a key's values in one task's memory. Instead, this counts the
    values in each range partition and searches only the partitions that contain a median position.
    """
    keys_sql = ", ".join(keys)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(expr("count(*) AS n"))
    )
    partitioned = _partition_by_range(value_counts, [*keys, value_col])
    median_partitions = (
        partitioned.groupBy(*keys, "slice_no")
        .agg(expr("sum(n) AS in_slice"))
        .selectExpr(
            "*",
            f"sum(in_slice) OVER (PARTITION BY {keys_sql} ORDER BY slice_no) - in_slice AS earlier",
            f"sum(in_slice) OVER (PARTITION BY {keys_sql}) AS total",
        )
        .filter("2 * earlier <= total AND total <= 2 * (earlier + in_slice)")
    )
    running_count_sql = (
        f"sum(n) OVER (PARTITION BY {keys_sql}, slice_no ORDER BY {value_col})"
    )
    return (
        join_summary(partitioned, median_partitions, [*keys, "slice_no"])
        .selectExpr("*", f"earlier + {running_count_sql} AS reached")
        .filter("2 * (reached - n) <= total AND total <= 2 * reached")
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )

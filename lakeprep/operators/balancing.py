"""Load balancing for rows with widely varying processing costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)


def repartition_by_size(
    df: DataFrame, n_partitions: int, size_sql: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` into ``n_partitions`` with nearly equal row counts and ``size_sql`` totals.

    Each input partition distributes its rows round-robin, largest first, so its contributions to
    any two output partitions differ by at most its largest row. Null sizes sort last.
    ``tiebreak_cols`` keep the assignment deterministic across task retries.
    """
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    return (
        df.sortWithinPartitions(expr(size_sql).desc(), *tiebreak_cols)
        .withColumn("_task", pmod(round_robin_index, lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "_task")
        .drop("_task")
    )

"""Per-key row selection without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def max_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the ``order_cols`` of each key's maximum row by those columns. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task reduces its rows before the shuffle.
    ``aggregates`` are additional SQL aggregates computed over all rows of the key.
    """
    return _pick(df, "max", keys, order_cols, aggregates)


def min_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like :func:`max_by_key`, but select the minimum row."""
    return _pick(df, "min", keys, order_cols, aggregates)


def _pick(
    df: DataFrame,
    agg_func: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    row_agg = expr(f"{agg_func}(struct({', '.join(order_cols)})) AS picked")
    extra_aggs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(row_agg, *extra_aggs)
        .selectExpr(*keys, "picked.*", *aggregates)
    )

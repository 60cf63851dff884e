"""Joins that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from lakeprep.workspace import stage

HASH_SLOTS = 1 << 22


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a ``summary`` aggregated by ``keys``, using null-safe equality.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution
    from splitting hot keys. The null-safe condition forces a separate shuffle on each side, so
    Spark can split hot keys, or broadcast the summary if runtime statistics show that it is small.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may be in ``lookup``, without shuffling it. Matching is null-safe.

    Use this to prune wide rows before an exact join. Only key hashes are broadcast, at most
    ``HASH_SLOTS`` of them, so false positives are possible.
    """
    bucket = pmod(xxhash64(*keys), lit(HASH_SLOTS))
    lookup_buckets = broadcast(lookup.select(bucket.alias("_slot")).distinct())
    return df.join(lookup_buckets, bucket == col("_slot"), "left_semi")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a ``lookup`` of one row per key, salting keys to spread them across partitions.

    The salt is a hash of ``salt_cols``, so it is deterministic across task retries. Each lookup
    row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(*salt_cols), lit(n_salts)))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Compute and stage the row ``count`` for each value of ``key``."""
    return stage(df.groupBy(key).count())


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    hot_key_fraction: float = 1e-5,
) -> DataFrame:
    """Inner join ``df`` with a ``lookup`` of one narrow row per key, for keys with Zipf-like skew.

    ``key_counts`` is the result of :func:`count_by_key` on ``df``. A key is hot if it has at least
    ``hot_key_fraction`` of the rows, so there are at most ``1 / hot_key_fraction`` hot keys. These
    use a broadcast join to avoid a shuffle, and the rest use a sort-merge join. ``df`` is read twice.
    """
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = broadcast(
        key_counts.filter(col("count") >= hot_key_fraction * n_rows).select(key)
    )
    hot_joined = df.join(broadcast(lookup.join(hot_keys, key, "left_semi")), key)
    return hot_joined.union(
        df.join(hot_keys, key, "left_anti").join(lookup.hint("merge"), key)
    )

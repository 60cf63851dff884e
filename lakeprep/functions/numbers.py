"""SQL expressions for numeric validation and approximate distinct counts."""

from __future__ import annotations


def is_finite(number: str) -> str:
    """Return a SQL predicate that checks a number is neither infinite nor NaN. Null input yields null."""
    return f"abs(CAST({number} AS DOUBLE)) < CAST('Infinity' AS DOUBLE)"


def distinct_sketch(*columns: str) -> str:
    """Return SQL for a HyperLogLog sketch of at most 16 kB, with a standard error of 0.8 percent."""
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), 14)"

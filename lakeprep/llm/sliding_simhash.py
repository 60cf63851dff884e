"""Sliding-window SimHash over word sequences, in pure Spark SQL.

Spark interprets lambdas, which is too slow for per-word, per-bit work. Bit counts therefore use plain
integer arithmetic, which supports codegen. Counters are packed into a few integers (SWAR), so one
addition updates every counter in an integer, and longer windows reuse the counts of shorter ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    shiftright,
)

from lakeprep.session import scoped_settings

N_BLOCKS = 4
BLOCK_BITS = 16

# These bounds keep the generated code within the JVM's method size limit for compilation.
MAX_WINDOW_WORDS = 60
MAX_WINDOW_SIZES = 7

# Masks for the least significant bit of each packed counter: sixteen 4-bit or eight 8-bit counters.
_NIBBLE_LSB_MASK = 0x1111111111111111
_BYTE_LSB_MASK = 0x0101010101010101
_MAX_NIBBLE_COUNT = 15
_SIGN_BIT = -(1 << 63)


def explode_window_blocks(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``df`` to one row per fingerprint block of each window over its hashed ``words``.

    ``sizes`` must be ascending. Each window has a ``start``, a ``size`` and a ``fingerprint`` (the
    bits set in more than half of its word hashes). The caller must drop windows that extend past the
    last word. Two ``block`` values are equal if windows of the same size match in the same quarter
    of their fingerprints.
    """
    spans = [
        range(span_start, min(span_start + _MAX_NIBBLE_COUNT, size))
        for prev_size, size in pairwise([0, *sizes])
        for span_start in range(prev_size, size, _MAX_NIBBLE_COUNT)
    ]
    counts = {
        f"counts_{span.start}_{bit}": expr(_byte_counters_sql(span, bit))
        for span in spans
        for bit in range(8)
    }
    fingerprints = [
        expr(_majority_bits_sql([span for span in spans if span.stop <= size], size))
        for size in sizes
    ]
    blocks = [
        shiftright(fingerprint, block_idx * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        + (tag << BLOCK_BITS)
        for tag, (fingerprint, block_idx) in enumerate(
            product(fingerprints, range(N_BLOCKS))
        )
    ]
    size_idx = expr(f"int(block div {N_BLOCKS << BLOCK_BITS})")
    # Keep this non-nullable, or a downstream join would evaluate it for every block just for a null check.
    window_fingerprint = coalesce(col("fingerprints")[size_idx], lit(0))
    # The sums cannot overflow, and ANSI mode's overflow checks would dominate the runtime.
    with scoped_settings(df.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return (
            df.withColumn(
                "start",
                expr(f"explode(sequence(0, greatest(size(words) - {sizes[0]}, 0)))"),
            )
            .withColumns(counts)
            .withColumns(
                {"fingerprints": array(*fingerprints), "blocks": array(*blocks)}
            )
            .withColumn("block", explode_outer("blocks"))
            .withColumns(
                {"size": lit(list(sizes))[size_idx], "fingerprint": window_fingerprint}
            )
            .drop(*counts, "fingerprints", "blocks")
        )


def _byte_counters_sql(span: range, bit: int) -> str:
    """Build SQL for packed counters: each byte counts the words in ``span`` with ``bit`` set in that byte.

    The sign bit is flipped during the sum so that the highest counter cannot cause an overflow.
    """
    first, *rest = (
        f"(shiftright(coalesce(get(words, start + {offset}), 0), {bit % 4}) & {_NIBBLE_LSB_MASK})"
        for offset in span
    )
    nibble_sum = " + ".join([f"({first} ^ {_SIGN_BIT})", *rest])
    return f"shiftright(({nibble_sum}) ^ {_SIGN_BIT}, {bit // 4 * 4}) & {_MAX_NIBBLE_COUNT * _BYTE_LSB_MASK}"


def _majority_bits_sql(spans: Sequence[range], size: int) -> str:
    """Build SQL for the bits whose count exceeds ``size / 2``. A bias makes exactly those counters reach 64."""
    bias = (63 - size // 2) * _BYTE_LSB_MASK
    totals = (
        " + ".join(f"counts_{span.start}_{bit}" for span in spans) for bit in range(8)
    )
    return " | ".join(
        f"((({total} + {bias}) >> 6 & {_BYTE_LSB_MASK}) << {bit})"
        for bit, total in enumerate(totals)
    )

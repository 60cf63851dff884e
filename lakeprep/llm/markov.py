"""Two byte-level variable-order Markov models in pure Spark SQL, stored in one table of exact counts.

Each order is smoothed toward the next lower order using ``smoothing`` as the pseudocount
(MacKay and Peto, "A hierarchical Dirichlet language model", 1995). The effective order therefore
varies by position and is set by the longest context with enough observations.

N-grams are neither hashed nor pruned, so the table grows with the corpus. Scoring joins against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    rint,
    sequence,
    substring,
    when,
)

from lakeprep.operators.joins import join_skewed, count_by_key
from lakeprep.workspace import stage

# Sentinel bytes that never occur in UTF-8: start padding, end of text, and a next-symbol wildcard.
_PADDING, _END, _ANY = b"\xfd", b"\xfe", b"\xff"
# 256 byte values plus the end-of-text marker.
_N_SYMBOLS = 257
_CLASSES = ("rejected", "accepted")
# Fixed-point unit for log ratios, so that their sum does not depend on row order.
_RATIO_UNIT = 2.0**-30


@dataclass(frozen=True)
class MarkovModels:
    """Models of accepted and rejected text. ``counts`` holds per-class counts by ``gram`` (context plus next symbol)."""

    counts: DataFrame
    max_order: int
    smoothing: float

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Return each distinct ``text`` with ``log_ratio``, its mean per-symbol accepted/rejected log-likelihood ratio.

        The value is 0 for null texts, and for all texts if the models had no training data.
        """
        indexed = stage(
            texts.select("text")
            .distinct()
            .withColumn("text_no", monotonically_increasing_id())
        )
        windows = _explode_windows(indexed, self.max_order).select("text_no", "window")
        window_counts = count_by_key(windows, "window")
        means = (
            join_skewed(
                windows,
                stage(self._window_ratios(window_counts)),
                "window",
                window_counts,
            )
            .groupBy("text_no")
            .agg((F.sum("units") / count("*") * _RATIO_UNIT).alias("mean"))
        )
        scored = indexed.join(means.hint("merge"), "text_no", "left")
        return scored.select("text", coalesce("mean", lit(0.0)).alias("log_ratio"))

    def _window_ratios(self, windows: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of each distinct window's last symbol in fixed-point ``units``."""
        ngrams = windows.select(
            "window", posexplode(_build_ngrams(self.max_order)).alias("slot", "gram")
        )
        joined = join_skewed(ngrams, self.counts, "gram", count_by_key(ngrams, "gram"))

        def get_count(label: str, slot: int) -> Column:
            return F.sum(when(col("slot") == slot, col(label)).otherwise(0))

        def estimate_likelihood(label: str) -> Column:
            estimate = lit(1 / _N_SYMBOLS)
            for order in range(self.max_order + 1):
                ngram_count = get_count(label, 2 * order)
                context_count = get_count(label, 2 * order + 1)
                estimate = (ngram_count + self.smoothing * estimate) / (
                    context_count + self.smoothing
                )
            return estimate

        log_ratio = log(
            estimate_likelihood("accepted") / estimate_likelihood("rejected")
        )
        return joined.groupBy("window").agg(
            rint(log_ratio / _RATIO_UNIT).cast("bigint").alias("units")
        )


def fit_markov_models(
    examples: DataFrame, max_order: int, smoothing: float
) -> MarkovModels:
    """Count all n-grams in ``text`` by the boolean ``accepted`` label, ignoring rows where either column is null."""
    if max_order < 0 or smoothing <= 0:
        raise ValueError(
            "max_order must not be negative, and smoothing must be positive"
        )
    counts = (
        _explode_windows(examples, max_order)
        .groupBy("window")
        .agg(
            count_if(~col("accepted")).alias("rejected"),
            count_if("accepted").alias("accepted"),
        )
        .select(explode(_build_ngrams(max_order)).alias("gram"), *_CLASSES)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    return MarkovModels(stage(counts), max_order, smoothing)


def _explode_windows(texts: DataFrame, max_order: int) -> DataFrame:
    """Explode ``texts`` to one row per symbol, with a ``window`` of that symbol and the preceding ``max_order`` symbols."""
    padded = concat(
        lit(_PADDING * max_order), make_valid_utf8("text").cast("binary"), lit(_END)
    )
    return (
        texts.withColumn("padded", padded)
        .withColumn("start", explode(sequence(lit(1), length("padded") - max_order)))
        .withColumn("window", substring("padded", col("start"), max_order + 1))
    )


def _build_ngrams(max_order: int) -> Column:
    """Build two keys for each order starting at 0: the ``window`` suffix, and its context followed by the wildcard."""
    ngrams = []
    for order in range(max_order + 1):
        start = max_order - order + 1
        ngrams += [
            substring("window", start, order + 1),
            concat(substring("window", start, order), lit(_ANY)),
        ]
    return array(*ngrams)

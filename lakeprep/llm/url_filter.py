"""Rule-based URL filtering, with character-level language models as a fallback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from lakeprep.llm.columns import with_struct_fields, join_document_results, make_struct
from lakeprep.llm.markov import MarkovModels, fit_markov_models
from lakeprep.workspace import stage

ALLOW, BLOCK = "allow", "block"

_CALIBRATION_FOLDS = 5


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule also matches all subdomains of its host. Block rules win ties on length. If no rule
    matches, ``rule`` and ``verdict`` are null. The host is parsed after the first ``://`` and
    ASCII-lowercased. A null URL or one without ``://`` has an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )

    def build_match_expr(rule: str) -> Column:
        domain, slash, prefix = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{domain}") & col(
            "path"
        ).startswith(slash + prefix)
        return when(is_match, make_struct(rule=lit(rule), verdict=lit(rules[rule])))

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        parsed, coalesce(*map(build_match_expr, rules_by_priority), no_match)
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel | None = None
) -> DataFrame:
    """Apply :func:`match_rules`, add ``log_ratio`` and ``allow_probability``, and fill in null verdicts.

    A URL that matches no rule is allowed if its probability is at least 0.5. By default,
    ``model`` is trained on all URLs that match a rule. Null URLs are scored as empty strings,
    and duplicate rows get the same result.
    """
    rule_results = match_rules(pages.select("url"), rules)
    model = model or fit_url_model(
        rule_results.select("url", (col("verdict") == ALLOW).alias("accepted"))
    )
    model_verdict = when(col("allow_probability") >= 0.5, ALLOW).otherwise(BLOCK)
    return match_rules(score_urls(pages, model), rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


@dataclass(frozen=True)
class UrlModel:
    """Markov models of rejected and accepted URLs, with Platt scaling for their log-likelihood ratio."""

    markov: MarkovModels
    slope: float
    intercept: float


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the per-symbol ``log_ratio`` and the calibrated ``allow_probability`` of each ``url``.

    Each distinct URL is scored once. Null URLs are scored as empty strings.
    """

    def calibrate(result: Column) -> Column:
        logit = model.slope * result["log_ratio"] + model.intercept
        return make_struct(
            log_ratio=result["log_ratio"], allow_probability=1 / (1 + exp(-logit))
        )

    normalized_url = _normalize_url(col("url"))
    log_ratios = stage(
        model.markov.log_ratios(pages.select(normalized_url.alias("text")))
    )
    return join_document_results(
        pages,
        log_ratios.withColumnRenamed("text", "document"),
        calibrate,
        key=normalized_url,
    )


def fit_url_model(
    labelled: DataFrame, max_order: int = 6, smoothing: float = 8.0
) -> UrlModel:
    """Fit a model on every ``url`` with a non-null ``accepted`` label.

    URLs are split by hash: 80% train the Markov models and 20% are held out for calibration.
    With no training data, every URL gets a probability of 0.5.
    """
    examples = stage(
        labelled.filter("accepted IS NOT NULL").select(
            _normalize_url(col("url")).alias("text"), "accepted"
        )
    )
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    markov = fit_markov_models(examples.filter(~is_held_out), max_order, smoothing)
    held_out = examples.filter(is_held_out)
    # Smoothing bounds the ratios, so rounding them limits the size of the collected histogram.
    histogram = (
        held_out.groupBy("text", "accepted")
        .count()
        .join(markov.log_ratios(held_out), "text")
        .groupBy(F.round("log_ratio", 3), "accepted")
        .sum("count")
        .collect()
    )
    return UrlModel(
        markov, *fit_platt_scaling(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    )


def fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression with Newton's method and return its slope and intercept.

    A small L2 penalty keeps both finite when the classes are perfectly separable.
    """
    features = np.column_stack([ratios, np.ones_like(ratios)])
    l2_penalty, params = 0.01, np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * candidate @ candidate / 2
        )

    for _ in range(50):
        predicted = (1 + np.tanh(features @ params / 2)) / 2
        gradient = features.T @ (weights * (predicted - labels)) + l2_penalty * params
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - step / 4**n_backtracks for n_backtracks in range(6)), key=loss
        )
    return float(params[0]), float(params[1])


def _normalize_url(url: Column) -> Column:
    """Lowercase a URL and strip its scheme and fragment, which say nothing about the page."""
    return lower(regexp_replace(coalesce(url, lit("")), r"(?s)^[^/]*://|#.*", ""))

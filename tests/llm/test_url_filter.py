"""Test URL rules on examples and the n-gram models against a count-based reference. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from lakeprep.llm.queries import URL_RULES
from lakeprep.llm.url_filter import (
    fit_url_model,
    classify_urls,
    match_rules,
    fit_platt_scaling,
    score_urls,
)
from tests.llm.corpus import make_corpus, collect_sorted
from tests.llm.test_simhash import to_signed_int64

PAGES_SCHEMA = "doc_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "https://É.com/fr/a://b.org/\n",
            "É.com",
            "/fr/a://b.org/\n",
            "com/fr/",
            "allow",
        ),
        ("https://example.org?q=/es/", "example.org", "", None, None),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
        *[
            (url, "", "", None, None)
            for url in ("example.org/es/", "", None, None, "a" * 300_000)
        ],
    ]
    pages = make_corpus(spark, enumerate(case[0] for case in cases), PAGES_SCHEMA)
    actual = collect_sorted(match_rules(pages, URL_RULES))
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ] == cases
    for row, case in zip(
        collect_sorted(classify_urls(pages, URL_RULES)), cases, strict=True
    ):
        assert row.verdict == (
            case[-1] or ("allow" if row.allow_probability >= 0.5 else "block")
        )


def test_block_wins_ties_and_empty_rules_default_to_allow(spark):
    pages = make_corpus(spark, [(0, "http://a.net/ab")], PAGES_SCHEMA)
    assert (
        match_rules(pages, {"a.net/": "allow", "net/ab": "block"}).first().verdict
        == "block"
    )
    assert classify_urls(pages, {}).select("verdict", "allow_probability").first() == (
        "allow",
        0.5,
    )


def test_models_generalize_to_hosts_without_rules(spark):
    rng = random.Random(1)
    words = {
        "allow": "science history library article".split(),
        "block": "casino bonus pills winner".split(),
    }
    cases = [
        (verdict, tld)
        for verdict, rule_tld in (("allow", "edu"), ("block", "biz"))
        for tld in (rule_tld, "io")
    ] * 150
    urls = [
        "https://{0}{1}.{4}/{2}-{3}".format(*rng.choices(words[verdict], k=4), tld)
        for verdict, tld in cases
    ]
    classified = collect_sorted(
        classify_urls(
            make_corpus(spark, enumerate(urls), PAGES_SCHEMA),
            {"edu/": "allow", "biz/": "block"},
        )
    )
    assert [row.verdict for row in classified] == [verdict for verdict, _ in cases]


# The second case has so many distinct n-grams that most are too rare to be broadcast.
@pytest.mark.parametrize(
    ("max_order", "n_urls", "lengths"), [(2, 90, 9), (9, 2500, 79)]
)
def test_log_ratio_matches_smoothed_ngram_reference(spark, max_order, n_urls, lengths):
    rng = random.Random(2)
    rows = [
        ("".join(rng.choices("ab/é" if n % 2 else "abc.", k=n % lengths)), n % 2 == 1)
        for n in range(n_urls)
    ]

    def extract_ngrams(url):
        symbols = (*[None] * max_order, *url.encode(), "end")
        positions = range(max_order, len(symbols))
        orders = range(max_order + 1)
        return [
            [(symbols[pos - order : pos], symbols[pos]) for order in orders]
            for pos in positions
        ]

    train_rows = [
        row
        for row in rows
        if to_signed_int64(xxhash.xxh64_intdigest(row[0].encode(), seed=42)) % 5
    ]
    ngram_counts = Counter(
        (label, *ngram)
        for url, label in train_rows
        for ngrams in extract_ngrams(url)
        for ngram in ngrams
    )
    context_counts = Counter(key[:2] for key in ngram_counts.elements())

    def log_likelihood(ngrams, label):
        likelihood = 1 / 257
        for context, symbol in ngrams:
            likelihood = (ngram_counts[label, context, symbol] + 2 * likelihood) / (
                context_counts[label, context] + 2
            )
        return math.log(likelihood)

    labelled_df = make_corpus(spark, rows, "url string, accepted boolean")
    scored = (
        score_urls(labelled_df, fit_url_model(labelled_df, max_order, smoothing=2))
        .select("url", "log_ratio")
        .collect()
    )
    assert len(scored) == n_urls
    for url, log_ratio in scored:
        symbol_log_ratios = [
            log_likelihood(ngrams, True) - log_likelihood(ngrams, False)
            for ngrams in extract_ngrams(url)
        ]
        assert log_ratio == pytest.approx(np.mean(symbol_log_ratios))


def test_platt_scaling_recovers_sigmoid_parameters():
    log_ratios = np.linspace(-2, 2, 41)
    probs = 1 / (1 + np.exp(-(3 * log_ratios - 1)))
    params = fit_platt_scaling(
        np.tile(log_ratios, 2),
        np.repeat([1.0, 0.0], 41),
        1000 * np.concatenate([probs, 1 - probs]),
    )
    assert params == pytest.approx((3, -1), abs=0.01)

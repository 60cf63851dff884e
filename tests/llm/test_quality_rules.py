"""Test line rules on synthetic examples, and quality metrics against a pure Python reference."""

import random
import re
from collections import Counter

from lakeprep.llm.columns import WORD_PATTERN
from lakeprep.llm.quality_rules import LINE_REJECT_REASONS, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "a\n", "<é>\t", "\n", "A\r\n"], k=rng.randrange(120))
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 40_000)} {generate_text(1, 500)}",
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = [
        tuple(row[name] for name in metric_columns)
        for row in collect_sorted(
            apply_quality_rules(make_numbered_corpus(spark, texts))
        )
    ]
    assert actual == [compute_expected_counts(text or "") for text in texts]


def test_line_is_counted_under_first_matching_reject_reason(spark):
    reason_by_line = {
        "Home | About us | Privacy policy": "navigation",
        " Read more… ": "navigation",
        "© 2019 Nobody. All Rights Reserved.": "boilerplate",
        "no end to this line": "punctuation",
        "BUY!! NOW!! $$$ CHEAP!!": "punctuation",
        'She said: "Go home!"\r': None,
        f"{generate_text(1, 9)} | {generate_text(2, 9)} | {generate_text(3, 9)}.": None,
        f"The engine is powered by steam, {generate_text(4, 40)}.": None,
        " \t": None,
    }
    for row in collect_sorted(
        apply_quality_rules(make_numbered_corpus(spark, reason_by_line))
    ):
        reason = reason_by_line[row.text]
        assert [row[f"n_{name}_lines"] for name in LINE_REJECT_REASONS] == [
            name == reason for name in LINE_REJECT_REASONS
        ]
        assert row.clean_text == ("" if reason else row.text)


def test_rejects_document_when_over_half_of_its_text_is_removed(spark):
    valid_line = f"{generate_text(1, 30)}."
    at_limit, over_limit = (
        f"{valid_line}\n\n{'x' * length}"
        for length in (len(valid_line), len(valid_line) + 1)
    )
    actual = collect_sorted(
        apply_quality_rules(
            make_corpus(
                spark,
                [
                    (1, at_limit),
                    (1, at_limit),
                    (2, over_limit),
                    (3, "Short."),
                    (None, None),
                ],
            )
        )
    )
    expected = [
        (True, f"{valid_line}\n"),
        (True, f"{valid_line}\n"),
        (False, f"{valid_line}\n"),
        (False, "Short."),
        (False, None),
    ]
    assert [(row.kept, row.clean_text) for row in actual] == expected


def test_filter_plan_splits_text_once_without_shuffle_or_python_udf(spark, capsys):
    apply_quality_rules(spark.range(1).selectExpr("string(id) AS text")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count(WORD_PATTERN) == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )

"""Test Bloom filter language identification against exact n-gram sets."""

import re

import numpy as np
import pyarrow as pa
import pytest

from lakeprep.llm import language
from lakeprep.llm.language import (
    fit_language_model,
    identify_languages,
    iter_ngram_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"


def ngrams(text):
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        normalized[start : start + length]
        for length in (2, 3, 4)
        for start in range(len(normalized) - length + 1)
    ]


def generate_language_text(shift, seed, n_words):
    """Generate text in a synthetic language, where ``shift`` selects the alphabet rotation."""
    return generate_text(seed, n_words).translate(
        {code: 97 + (code + shift) % 26 for code in range(97, 123)}
    )


def test_ngram_hashes_are_independent_of_chunking_and_batching(monkeypatch):
    def hash_ngrams(texts):
        batches = iter_ngram_hashes(pa.array(texts, pa.string()))
        return sorted(
            (int(text_idx), int(ngram))
            for batch in batches
            for ngram, text_idx in zip(*batch)
        )

    texts = [*EDGE_CASE_TEXTS, None, "Two, 2 WORDS"]
    unbatched_hashes = [
        (n, ngram) for n, text in enumerate(texts) for _, ngram in hash_ngrams([text])
    ]
    monkeypatch.setattr(language, "_CHUNK_CHARS", 5)
    assert hash_ngrams(texts) == unbatched_hashes
    assert hash_ngrams(texts[-1:]) == hash_ngrams(["two words"]) and len(
        hash_ngrams(texts[-1:])
    ) == len(ngrams(texts[-1]))


def test_corrected_coverage_matches_exact_sets_at_high_false_positive_rates(spark):
    training_texts = {
        f"l{shift}": generate_language_text(shift, "learn", 3000) for shift in range(11)
    }
    labelled_df = make_corpus(
        spark, [(text, lang) for lang, text in training_texts.items()], LABELLED_SCHEMA
    )
    model = fit_language_model(labelled_df, bits_per_ngram=0.02)
    assert model.false_positive_rates.min() > 0.2

    texts = [generate_language_text(shift, "held out", 400) for shift in range(11)]
    ngram_sets = [set(ngrams(training_texts[lang])) for lang in model.languages]
    exact_coverage = np.array(
        [
            [
                np.mean([ngram in ngram_set for ngram in ngrams(text)])
                for ngram_set in ngram_sets
            ]
            for text in texts
        ]
    )
    assert abs((model.coverage(pa.array(texts)) - exact_coverage).mean()) < 0.03
    assert [
        row.lang_pred
        for row in collect_sorted(
            identify_languages(make_numbered_corpus(spark, texts), model)
        )
    ] == list(training_texts)


def test_handles_ties_edge_case_rows_and_texts_without_letters(spark):
    labelled_rows = [
        ("shared small", "aa"),
        ("shared large large", "zz"),
        ("漢字", "zh"),
        (None, "no"),
        ("unknown", None),
    ]
    model = fit_language_model(make_corpus(spark, labelled_rows, LABELLED_SCHEMA))
    expected = [
        (1, "SMALL!", "aa", 1.0),
        (1, "SMALL!", "aa", 1.0),
        (2, "shared", "zz", 1.0),
        (3, "漢字", "zh", 1.0),
        (4, "large " * 200_000, "zz", 1.0),
        (5, "12 ? \U0001f600 ́", "und", 0.0),
        (6, "", "und", 0.0),
        (None, None, "und", 0.0),
    ]
    actual = collect_sorted(
        identify_languages(make_corpus(spark, [row[:2] for row in expected]), model)
    )
    assert [
        (row.doc_id, row.text, row.lang_pred, row.score) for row in actual
    ] == expected


def test_empty_model_predicts_undetermined_and_too_many_languages_raises(spark):
    model = fit_language_model(make_corpus(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_numbered_corpus(spark, ["words"]), model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_corpus(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA),
            max_languages=1,
        )

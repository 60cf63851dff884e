"""Test the k-NN quality classifier against brute-force search and on held-out texts. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from lakeprep.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    compute_knn_scores,
)
from lakeprep.llm.terms import count_terms, normalize_rows
from lakeprep.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_knn_scores_match_brute_force_weighted_vote():
    rng = np.random.default_rng(1)
    vectors, examples = (
        normalize_rows(rng.standard_normal((n_rows, 8))) for n_rows in (50, 300)
    )
    labels = rng.integers(0, 2, 300)
    for vector, score in zip(
        vectors, compute_knn_scores(vectors, examples, labels, 5), strict=True
    ):
        similarities, nearest_labels = zip(*sorted(zip(examples @ vector, labels))[-5:])
        assert score == pytest.approx(np.average(nearest_labels, weights=similarities))


def test_knn_includes_ties_and_ignores_negative_similarities():
    scores = compute_knn_scores(
        np.array([[1.0], [-1.0]]), np.ones((4, 1)), np.array([1, 0, 0, 0]), 1
    )
    assert scores.tolist() == [0.25, 0.5]


def test_term_counts_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, None, "a b c d a b c d", "a b c d", "a b", "c d"]
    unbatched_counts = np.vstack(
        [count_terms(pa.array([text], pa.string())) for text in texts]
    )
    assert (count_terms(pa.array(texts)) == unbatched_counts).all()
    assert unbatched_counts.sum(axis=1).tolist() == [
        2 * len((text or "").encode().split()) for text in texts
    ]


def test_model_trained_on_capped_sample_classifies_held_out_texts(spark):
    def make_text(n):
        clean_text = generate_text(n, 30 + n % 50)
        return [
            clean_text,
            clean_text,
            clean_text.replace(" ", " | "),
            clean_text.upper().replace(" ", "!! "),
            f"{generate_text(n, 3)} " * 20,
        ][n % 5]

    edge_case_rows = [
        (400, None),
        (401, " \n"),
        (402, generate_text("long", 50_000)),
        (403, make_text(0)),
        (403, make_text(0)),
        (None, make_text(2)),
    ]
    documents_df = make_corpus(
        spark, [*((n, make_text(n)) for n in range(400)), *edge_case_rows]
    )
    labels = [
        *((n, int(n % 5 < 2)) for n in range(200)),
        (0, 1),
        (201, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents_df, create_local_df(spark, labels, LABELS_SCHEMA), max_examples=120
    )
    assert len(model.arrays.value[-1]) == 120
    actual = collect_sorted(classify_quality(documents_df, model))
    assert [row.predicted for row in actual] == [
        *(int(n % 5 < 2) for n in range(400)),
        0,
        0,
        1,
        1,
        1,
        0,
    ]
    assert all(0 <= row.score <= 1 for row in actual)


def test_model_without_labels_accepts_nonblank_texts(spark):
    documents_df = make_numbered_corpus(spark, ["some words", ""])
    model = fit_quality_model(documents_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert [
        (row.score, row.predicted)
        for row in collect_sorted(classify_quality(documents_df, model))
    ] == [(0.5, 1), (0, 0)]

"""k-nearest-neighbour (k-NN) document quality classifier using latent semantic analysis (LSA).

Documents are projected onto the top singular vectors of the labelled documents' TF-IDF matrix
(Deerwester et al., "Indexing by latent semantic analysis", 1990).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from lakeprep.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    make_text_udf,
    chunk_text_batches,
    sanitize_utf8,
)
from lakeprep.llm.terms import N_TERMS, count_terms, normalize_rows, compute_tfidf

# Number of documents held as dense term vectors and compared with all examples at a time.
_BLOCK_ROWS = 256
# Cosine similarities within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Fitted k-NN model. ``arrays`` holds the IDF weights, SVD basis, example unit vectors and labels."""

    arrays: Broadcast[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    neighbours: int

    def score(self, text: Column) -> Column:
        """Return the similarity-weighted fraction of neighbours labelled high quality, from 0 to 1."""
        return make_text_udf(lambda: self._scores, "double", _BLOCK_ROWS)(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        idf, basis, examples, labels = self.arrays.value
        counts = count_terms(texts)
        scores = compute_knn_scores(
            normalize_rows(compute_tfidf(counts, idf) @ basis),
            examples,
            labels,
            self.neighbours,
        )
        return pa.array(np.where(counts.any(axis=1), scores, 0.0))


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` and a ``predicted`` label (1 if the score is at least 0.5, else 0).

    The score is computed from the full text only. Null texts and texts without words score 0. A text
    with no similar example (for instance, if the model is empty) scores 0.5, so it is not rejected.
    """
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    dimensions: int = 32,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Document frequencies are computed over all documents. The training sample is the ``max_examples``
    labelled documents with the lowest hashes, which bounds the data collected and broadcast. Null
    labels and null ids are ignored, and multiple labels for the same id are averaged.
    """
    idf = _compute_idf(documents)
    examples = _sample_examples(documents, labels, max_examples)
    basis = _compute_svd_basis(examples, idf, dimensions)
    vectors = np.vstack(
        [
            basis[:0],
            *(
                normalize_rows(block @ basis)
                for block in _iter_tfidf_blocks(examples, idf)
            ),
        ]
    )
    arrays = (idf, basis, vectors, examples["label"].to_numpy())
    return QualityModel(
        documents.sparkSession.sparkContext.broadcast(arrays), neighbours
    )


def compute_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each unit vector's nearest examples, weighted by cosine similarity.

    The search is brute force. All examples tied with the k-th neighbour are included, and examples
    without a positive similarity are excluded.
    """
    default_scores = np.full(len(vectors), 0.5)
    if not len(examples):
        return default_scores
    similarities = vectors @ examples.T
    kth_idx = max(len(examples) - neighbours, 0)
    cutoff = np.maximum(
        np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    row, neighbour = np.divmod(np.flatnonzero(similarities >= cutoff), len(examples))
    weights = similarities[row, neighbour].astype(np.float64)
    weighted_sum, total_weight = (
        np.bincount(row, w, len(vectors))
        for w in (weights * labels[neighbour], weights)
    )
    return np.divide(
        weighted_sum, total_weight, out=default_scores, where=total_weight > 0
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        frequencies = np.zeros(N_TERMS + 1, np.int64)
        for chunk in chunk_text_batches(batches, _BLOCK_ROWS):
            frequencies += np.append(
                np.count_nonzero(count_terms(chunk["text"]), axis=0), len(chunk)
            )
        yield pa.record_batch([np.arange(N_TERMS + 1), frequencies], ["term", "n"])

    partition_counts = documents.select(sanitize_utf8()).mapInArrow(
        count_doc_frequencies, "term bigint, n bigint"
    )
    total_counts = dict(partition_counts.groupBy("term").sum("n").collect())
    frequencies = np.array([total_counts.get(term, 0) for term in range(N_TERMS + 1)])
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Collect the ``label`` and sparse term counts of each sampled document. Text stays on the executors."""

    def to_sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, _BLOCK_ROWS):
            counts = count_terms(chunk["text"])
            row, term = np.nonzero(counts)
            offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
            lists = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (term.astype(np.int16), counts[row, term])
            )
            yield pa.record_batch(
                [chunk["draw"], chunk["label"], *lists],
                ["draw", "label", "terms", "counts"],
            )

    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "label", sanitize_utf8())
        .mapInArrow(
            to_sparse_counts,
            "draw bigint, label double, terms array<smallint>, counts array<float>",
        )
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )


def _iter_tfidf_blocks(examples: pa.Table, idf: np.ndarray) -> Iterator[np.ndarray]:
    for block in examples.to_batches(_BLOCK_ROWS):
        counts = np.zeros((len(block), N_TERMS), np.float32)
        row = segment_ids(lengths_to_offsets(block["terms"].value_lengths().to_numpy()))
        counts[row, block["terms"].flatten().to_numpy()] = (
            block["counts"].flatten().to_numpy()
        )
        yield compute_tfidf(counts, idf)


def _compute_svd_basis(
    examples: pa.Table, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (N_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(3):
        sketch = sum(
            (block.T @ (block @ basis) for block in _iter_tfidf_blocks(examples, idf)),
            np.zeros_like(basis),
        )
        basis = np.linalg.svd(sketch, full_matrices=False).U
    return np.ascontiguousarray(basis[:, :dimensions])

"""Language identification based on per-language character n-gram sets.

Each language's n-grams are stored in a Bloom filter. The filters use the same size and hash
functions and are bit-sliced: each row holds one bit per language, so a single n-gram lookup tests
membership in all languages at once (Goodwin et al., "BitFunnel", 2017).
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from lakeprep.llm.batches import (
    count_set_bits,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    make_text_udf,
    chunk_text_batches,
    sanitize_utf8,
)
from lakeprep.llm.columns import with_struct_fields
from lakeprep.sources.literals import create_local_df
from lakeprep.workspace import stage

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_PROBE_FACTORS = splitmix64(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
_CHUNK_CHARS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters and their false-positive rates, one per language.

    ``languages`` is sorted by descending training size. Bit ``i`` of each row in ``slices`` maps to language ``i``.
    """

    languages: tuple[str, ...]
    false_positive_rates: np.ndarray
    slices: Broadcast[np.ndarray]

    def predict(self, text: Column) -> Column:
        """Predict the language of ``text`` as a struct of ``lang_pred`` and ``score``."""
        return make_text_udf(
            lambda: self._predictions, "lang_pred string, score double"
        )(text)

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams found in each language.

        A filter rejects only ``1 - rate`` of absent n-grams, so misses are scaled up to correct for false positives.
        """
        slices = self.slices.value
        hits = np.zeros((len(texts), 8 * slices.shape[1]))
        n_ngrams = np.zeros((len(texts), 1))
        for ngrams, text_ids in iter_ngram_hashes(texts):
            masks = reduce(
                np.bitwise_and,
                (
                    slices.take(rows, axis=0)
                    for rows in _iter_bloom_indexes(ngrams, len(slices))
                ),
            )
            hits += count_set_bits(masks, text_ids, len(texts))
            n_ngrams[:, 0] += np.diff(
                np.searchsorted(text_ids, np.arange(len(texts) + 1))
            )
        miss_rates = 1 - hits[:, : len(self.languages)] / np.maximum(n_ngrams, 1)
        return 1 - miss_rates / (1 - self.false_positive_rates)

    def _predictions(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            coverage = self.coverage(texts)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                coverage.argmax(axis=1)
            ]
            scores[has_letters] = coverage.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram coverage of the full text, and that coverage as ``score``.

    Predictions depend only on the text. Ties go to the language with more training text.
    Null texts and texts without letters are labeled ``und`` with a score of 0, as are all texts
    if the model has no languages.
    """
    return with_struct_fields(documents, model.predict(col("text")))


def fit_language_model(
    documents: DataFrame,
    min_frequency: float = 1e-5,
    bits_per_ngram: float = 8,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every document with a non-null ``lang``.

    Each language keeps the n-grams with a relative frequency of at least ``min_frequency``. This filters
    out quoted foreign text and caps each filter at ``1 / min_frequency`` entries regardless of corpus size.
    Raises ``ValueError`` for more than ``max_languages`` languages, as the model would be too large to broadcast.
    """
    n_rows = 1 << math.ceil(math.log2(bits_per_ngram / min_frequency))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            for language in chunk["lang"].unique():
                for ngrams, _ in iter_ngram_hashes(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                ):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "ngram": distinct,
                            "n": counts,
                        }
                    )

    def build_bloom_filter(frequent_ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_rows, bool)
        for rows in _iter_bloom_indexes(
            frequent_ngrams["ngram"].to_numpy().view(np.uint64), n_rows
        ):
            bits[rows] = True
        return pa.table(
            {"lang": frequent_ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    spark = documents.sparkSession
    counts = stage(
        documents.filter(col("lang").isNotNull())
        .select("lang", sanitize_utf8())
        .mapInArrow(count_ngrams, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals_df = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    totals = totals_df.limit(max_languages + 1).collect()
    if len(totals) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    filters = dict(
        counts.join(broadcast(create_local_df(spark, totals, totals_df.schema)), "lang")
        .filter(col("n") >= min_frequency * col("total"))
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
        .collect()
    )
    languages = tuple(language for language, _ in totals if language in filters)
    slices = np.zeros((n_rows, math.ceil(len(languages) / 8)), np.uint8)
    fp_rates = np.zeros(len(languages))
    for index, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[language], np.uint8), count=n_rows)
        slices[:, index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** len(_PROBE_FACTORS)
    return LanguageModel(languages, fp_rates, spark.sparkContext.broadcast(slices))


def iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of character 2- to 4-gram hashes and their text indexes, ascending within each batch."""
    code_points, offsets = _normalize_code_points(texts)
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = code_points[start : start + _CHUNK_CHARS + _LONGEST_NGRAM - 1].astype(
            np.uint64
        )
        text_ids = segment_ids((offsets - start).clip(0, len(chunk)))
        hashes = chunk
        for length in range(2, _LONGEST_NGRAM + 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + chunk[length - 1 :]
            n_starts = min(len(hashes), _CHUNK_CHARS)
            in_same_text = text_ids[:n_starts] == text_ids[length - 1 :][:n_starts]
            yield hashes[:n_starts][in_same_text], text_ids[:n_starts][in_same_text]


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with a single space around each run of letters, and per-text offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    code_points = np.frombuffer(
        str(flatten_to_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(alphabet.max(initial=0) + 1, np.uint32)
    char_map[alphabet] = [
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
        for c in map(chr, alphabet)
    ]
    code_points = char_map[code_points]
    is_extra_space = (code_points == ord(" ")) & (np.roll(code_points, 1) == ord(" "))
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _iter_bloom_indexes(ngrams: np.ndarray, n_rows: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' row indexes for each Bloom filter hash function. ``n_rows`` must be a power of two."""
    return (
        (ngrams * factor >> np.uint64(65 - n_rows.bit_length())).view(np.int64)
        for factor in _PROBE_FACTORS
    )

"""Hashed term-frequency vectors for text.

Each word produces two terms: the word itself and its word shape. The shape encodes the word's
character classes and whether it ends an n-gram seen earlier in the text. Shapes distinguish prose
from navigation menus, all-caps text and spam, regardless of language or topic.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeprep.llm.batches import (
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

N_TERMS = 4096
_N_WORD_SHAPES = 256
_PHRASE_WORDS = 4

# A word shape has one bit per character class. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:'\"()-",
    "!?",
    "|/\\<>",
    "#$%&*+=@[]^_`{}~",
)
_CHAR_CLASS_BITS = np.array(
    [
        next(
            (1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_ALPHANUMERIC_MASK = 0b111
_REPEATED_BIT = 1 << len(_CHAR_CLASSES)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a row of ``N_TERMS`` term counts for each text. Null texts get all zeros."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_ids = segment_ids(lengths_to_offsets(tokens.value_lengths().to_numpy()))[
        is_word
    ]
    words = tokens.flatten().filter(is_word).dictionary_encode()
    hashes, shapes = (
        feature[words.indices.to_numpy()] for feature in _describe(words.dictionary)
    )
    shapes[_find_repeated_phrases(hashes, text_ids)] |= _REPEATED_BIT
    buckets = _N_WORD_SHAPES + (hashes % (N_TERMS - _N_WORD_SHAPES)).astype(np.int64)
    flat_indices = np.concatenate(
        [text_ids * N_TERMS + shapes, text_ids * N_TERMS + buckets]
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * N_TERMS)
        .astype(np.float32)
        .reshape(-1, N_TERMS)
    )


def compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root TF, normalising shapes and words separately for equal weight."""
    weighted = np.sqrt(counts) * idf
    return np.hstack(
        [
            normalize_rows(weighted[:, :_N_WORD_SHAPES]),
            normalize_rows(weighted[:, _N_WORD_SHAPES:]),
        ]
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)


def _describe(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word's ASCII-lowercased alphanumerics, and its character class bitmask."""
    data, offsets = flatten_to_bytes(words)
    class_bits = _CHAR_CLASS_BITS[data]
    lowered = flatten_to_bytes(pc.ascii_lower(words))[0]
    byte_hashes = splitmix64(
        (segment_positions(offsets) * 256 + lowered).astype(np.uint64)
    ) * (class_bits & _ALPHANUMERIC_MASK > 0)
    return np.add.reduceat(byte_hashes, offsets[:-1]), np.bitwise_or.reduceat(
        class_bits, offsets[:-1]
    )


def _find_repeated_phrases(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the indices of words that end an n-gram seen earlier in the same text.

    The index is packed into the low bits of the n-gram hash, so a single sort groups duplicates.
    """
    ends = np.arange(_PHRASE_WORDS - 1, len(hashes))
    ends = ends[text_ids[ends] == text_ids[ends - (_PHRASE_WORDS - 1)]]
    ngram_hashes = text_ids[ends].astype(np.uint64)
    for lag in range(_PHRASE_WORDS):
        ngram_hashes = ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + hashes[ends - lag]
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        ngram_hashes >> index_bits << index_bits | ends.astype(np.uint64)
    )
    duplicates = sorted_keys[1:][
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    ]
    return (duplicates & ((1 << index_bits) - 1)).astype(np.int64)

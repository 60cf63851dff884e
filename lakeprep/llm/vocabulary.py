"""Shared tokenizer utilities: vocabulary loading and cached per-word encoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from lakeprep.llm.batches import to_binary_array, flatten_to_bytes, lengths_to_offsets

SPACE = ord(" ")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible final bytes of a UTF-8 whitespace character. The highest such code point is U+3000.
_MAY_END_WHITESPACE = np.isin(
    np.arange(256), [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
)
# BPE merging takes quadratic time, so longer runs without a space are encoded in chunks of this length.
_MAX_WORD_LENGTH = 16_384


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` under ``$TOKENIZER_DIR``.

    Only the driver needs the file; its contents are shipped to the tasks.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class WordEncoder:
    """Encodes texts word by word, caching the token ids of about ``capacity`` words.

    ``find_word_starts`` returns a byte mask of word boundaries, which no token may cross.
    ``encode_words`` receives the uncached words, deduplicated and sorted, and returns each one's ids.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 500_000,
    ) -> None:
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._capacity = capacity
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten_to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        encoded = list(
            self._encode_words(
                words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, to_binary_array(ids, offsets)])


def end_of_text_id(rank_file: bytes) -> int:
    """Return the end-of-text token id: the highest rank in a byte-level BPE rank file plus one."""
    return max(map(int, rank_file.split()[1::2])) + 1


def load_bpe_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Load an encoding, without special tokens, from a file with one base64 token and its rank per line."""
    fields = rank_file.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_bpe_encoder(rank_file: bytes) -> WordEncoder:
    """Build a caching encoder that produces the token ids of :func:`load_bpe_encoding`."""
    encode = load_bpe_encoding(rank_file).encode_ordinary

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        return (data == SPACE) & ~_MAY_END_WHITESPACE[np.roll(data, 1)]

    def encode_in_chunks(word: str) -> list[int]:
        return [
            token
            for start in range(0, len(word), _MAX_WORD_LENGTH)
            for token in encode(word[start : start + _MAX_WORD_LENGTH])
        ]

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encode(word) if len(word) <= _MAX_WORD_LENGTH else encode_in_chunks(word)
            for word in words
        ]

    return WordEncoder(find_word_starts, encode_words)

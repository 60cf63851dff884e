"""Encode text and decode token ids with a SentencePiece model.

Each task splits its texts into words, keeping their space markers, and segments the distinct
uncached words in sorted order using :mod:`lakeprep.llm.viterbi`. No shuffle is required. The
``sentencepiece`` package is only used to load the model file and normalize text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from lakeprep.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    parts,
    make_text_udf,
)
from lakeprep.llm.columns import with_struct_fields
from lakeprep.llm.viterbi import LazyCache, PrefixViterbi, byte_pair_viterbi
from lakeprep.llm.vocabulary import SPACE, WordEncoder, read_vocabulary

_SPACE_MARKER = "▁"


def encode_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Uses the BPE or unigram model at ``model_path`` and does not add BOS or EOS tokens.
    Empty texts produce no ids, and null texts produce null in all three columns. A text does not
    round-trip if normalization changes it or if it contains the marker U+2581, which is treated as
    a space. Ties between equally scored segmentations go to the one with the longer last piece.
    """
    broadcast_model = _broadcast_model(documents, model_path)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        model = SentencePieceModel(broadcast_model.value)

        def encode(texts: pa.Array) -> pa.Array:
            ids = model.encode(texts)
            round_trips = pc.equal(model.decode(ids), texts.cast(pa.binary()))
            return pc.make_struct(
                ids, ids.value_lengths(), round_trips, field_names=list(fields)
            )

        return encode

    fields = {"token_ids": "array<int>", "n_tokens": "int", "round_trips": "boolean"}
    return with_struct_fields(
        documents,
        make_text_udf(make_encoder, ", ".join(map(" ".join, fields.items())))(
            col("text")
        ),
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Null arrays decode to null.

    Control tokens decode to an empty string, null and unknown ids to the model's unknown-token
    text, and byte pieces that form invalid UTF-8 to U+FFFD.
    """
    broadcast_model = _broadcast_model(df, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceModel(broadcast_model.value)
        for id_lists in batches:
            for chunk in parts(id_lists.value_lengths()):
                yield model.decode(id_lists[chunk])

    decoded = arrow_udf(decode, "binary")(col("token_ids").cast("array<int>"))
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


class SentencePieceModel:
    """Tokenizer built from a serialized SentencePiece model. The space marker is stored internally as a plain space."""

    def __init__(self, model_bytes: bytes) -> None:
        self._file = model = SentencePieceProcessor(model_proto=model_bytes)
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._ids = LazyCache(self._fallback_ids)
        piece_bytes = []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.encode())
                self._scores[piece], self._ids[piece] = model.get_score(piece_id), (
                    piece_id,
                )
        self._surfaces = pa.array(piece_bytes, pa.binary())
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [
            self._file.normalize(text or "").replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._encoder.encode(pa.array(normalized, pa.string()))
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unk_id = self._file.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_to_bytes(
            self._surfaces.take(
                np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def check(self) -> None:
        """Raise ``ValueError`` if pieces span words or user-defined symbols (score 0) would be encoded incorrectly."""
        samples = [f"a{piece}a" for piece, score in self._scores.items() if score == 0]
        spans_words = any(" " in piece.lstrip(" ") for piece in self._scores)
        if spans_words or self.encode(
            pa.array(samples, pa.string())
        ).to_pylist() != self._file.encode(samples):
            raise ValueError(
                "models with user-defined symbols or with pieces that span words are not supported"
            )

    @cached_property
    def _encoder(self) -> WordEncoder:
        # BPE models score pieces by rank, while unigram models use log-probabilities.
        is_bpe = all(score.is_integer() for score in self._scores.values())
        segmenter = (byte_pair_viterbi if is_bpe else PrefixViterbi)(self._scores)
        get_ids = self._ids.__getitem__
        unk_id = self._file.unk_id()

        def encode_words(words: list[str]) -> Iterator[list[int]]:
            encoded = (
                list(chain.from_iterable(map(get_ids, pieces)))
                for pieces in segmenter.segment(words)
            )
            if self._byte_ids:
                return encoded
            return (
                [
                    curr
                    for prev, curr in pairwise([None, *ids])
                    if not prev == curr == unk_id
                ]
                for ids in encoded
            )

        return WordEncoder(
            lambda data: (data == SPACE) & (np.roll(data, 1) != SPACE), encode_words
        )

    def _fallback_ids(self, character: str) -> tuple[int, ...]:
        return (
            tuple(self._byte_ids[byte] for byte in character.encode())
            if self._byte_ids
            else (self._file.unk_id(),)
        )


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast[bytes]:
    model_bytes = read_vocabulary(model_path, "piece_bpe_32k.model")
    SentencePieceModel(model_bytes).check()
    return df.sparkSession.sparkContext.broadcast(model_bytes)

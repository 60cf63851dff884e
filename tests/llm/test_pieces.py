"""Test shared-prefix Viterbi against exhaustive segmentation and the SentencePiece library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lakeprep.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from lakeprep.llm.viterbi import PrefixViterbi, byte_pair_viterbi
from lakeprep.llm.vocabulary import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, collect_sorted, generate_text

WORDS = sorted(
    "".join(letters) for length in range(8) for letters in product("ab", repeat=length)
)


@pytest.fixture(scope="module")
def models():
    model_proto = read_vocabulary(None, "piece_bpe_32k.model")
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in ["a", "b", *rng.sample([w for w in WORDS if 1 < len(w) < 6], 20)]
    }

    def compute_best_score(word):
        prefixes = [
            word[:length]
            for length in range(1, len(word) + 1)
            if word[:length] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for word, pieces in zip(WORDS, PrefixViterbi(scores).segment(WORDS), strict=True):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(compute_best_score(word))


def test_viterbi_breaks_ties_by_longest_last_piece_and_isolates_unknown_characters():
    assert list(PrefixViterbi({"a": -1.0, "aa": -2.0}).segment(["aaa", "aaxa"])) == [
        ["a", "aa"],
        ["aa", "x", "a"],
    ]


@pytest.mark.parametrize("seed", range(40))
def test_byte_pair_viterbi_matches_bpe_merges_for_any_priorities(seed):
    rng = random.Random(seed)
    pieces = ["a", "b", *rng.sample([word for word in WORDS if 1 < len(word) < 5], 18)]
    priorities = {piece: -rng.randrange(6) for piece in pieces}

    def apply_merges(word):
        symbols = list(word)
        while merge_positions := [
            i
            for i in range(len(symbols) - 1)
            if symbols[i] + symbols[i + 1] in priorities
        ]:
            i = max(
                merge_positions, key=lambda i: priorities[symbols[i] + symbols[i + 1]]
            )
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    assert list(byte_pair_viterbi(priorities).segment(WORDS)) == list(
        map(apply_merges, WORDS)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("   \n\r▁thein=.-é漢\U0001f9ea", max_size=60) | st.text(), max_size=4
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(models, texts):
    model, reference = models
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def build_unigram_model(scores):
    """Serialize a synthetic unigram model to protobuf, field by field, from the given piece scores."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    pieces = (
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    )
    return b"".join(
        encode_field(1, piece) for piece in (unknown_piece, *pieces)
    ) + encode_field(3, encode_field(1, b"identity"))


def test_unigram_model_without_byte_fallback_matches_sentencepiece():
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "▁ab", "▁bb", "aab", "bab", "abba"]
    model_proto = build_unigram_model(
        {piece: -rng.randrange(64, 640) / 64 for piece in pieces}
    )
    texts = ["".join(rng.choices("aaabbb  xé", k=length % 30)) for length in range(300)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        SentencePieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        SentencePieceModel(
            build_unigram_model({"a": -1.5, "▁": -1.5, "a▁a": -2.5})
        ).check()


def test_edge_case_and_long_texts_round_trip(spark, models):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 30_000), "ab" * 20_000, " " * 1000]
    rows = [*enumerate(texts), (20, "twice"), (20, "twice"), (21, "a▁b"), (None, None)]
    encoded_df = encode_pieces(make_corpus(spark, rows))
    *actual, space_marker_row, null_row = collect_sorted(
        decode_pieces(encoded_df.drop("text"))
    )
    for row, (_, text) in zip(actual, rows):
        ids = models[1].encode(text)
        assert (row.text, row.token_ids, row.n_tokens, row.round_trips) == (
            text,
            ids,
            len(ids),
            True,
        )
    assert (space_marker_row.text, space_marker_row.round_trips) == ("a b", False)
    assert (
        null_row.text,
        null_row.token_ids,
        null_row.n_tokens,
        null_row.round_trips,
    ) == (None, None, None, None)


def test_decodes_control_tokens_unknown_ids_and_invalid_utf8_bytes(spark, models):
    token_ids = models[1].encode("word")
    rows = enumerate(
        [
            [1, *token_ids, 2],
            [*token_ids, None, 99_999],
            [*token_ids, models[1].piece_to_id("<0xFF>")],
        ]
    )
    decoded = collect_sorted(
        decode_pieces(
            make_corpus(spark, rows, "doc_id bigint, token_ids array<bigint>")
        )
    )
    assert [row.text for row in decoded] == ["word", "word ⁇  ⁇ ", "word�"]

"""Test sequence packing against reference token IDs and a naive best-fit search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm.packing import (
    pack_best_fit,
    export_matrices,
    pack_documents,
    write_packed,
)
from lakeprep.llm.vocabulary import (
    WordEncoder,
    build_bpe_encoder,
    load_bpe_encoding,
    read_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_numbered_corpus,
    generate_text,
)
from tests.support import assert_same_rows

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def tokenizers():
    rank_file = read_vocabulary(None, "byte_bpe_50k.tiktoken")
    return build_bpe_encoder(rank_file), load_bpe_encoding(rank_file)


def unpack_documents(rows, sequence_length):
    """Reconstruct each document's token IDs, validating the position IDs and padding of every row."""
    segments_by_doc = defaultdict(list)
    for row in rows:
        ids, positions = (
            np.frombuffer(data, row.dtype).tolist()
            for data in (row.input_ids, row.position_ids)
        )
        padding = sequence_length - row.n_tokens
        assert (
            ids[row.n_tokens :] == [EOS_TOKEN_ID] * padding
            and row.cu_seqlens[-1] == row.n_tokens
        )
        assert (
            positions
            == [
                n
                for start, stop in pairwise(row.cu_seqlens)
                for n in range(stop - start)
            ]
            + [0] * padding
        )
        for doc_id, offset, (start, stop) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        ):
            assert offset % sequence_length == 0
            segments_by_doc[doc_id].append((offset, ids[start:stop]))
    return {
        doc_id: [token for _, ids in sorted(segments) for token in ids]
        for doc_id, segments in segments_by_doc.items()
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t \x85 　ab's1.é漢") | st.text(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    encoder, reference = tokenizers
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(reference.encode_ordinary, texts)
    )


def test_word_encodings_are_cached_until_capacity_is_exceeded():
    calls = []

    def encode_as_lengths(words):
        calls.append(words)
        return [[len(word)] for word in words]

    encoder = WordEncoder(lambda data: data == ord(" "), encode_as_lengths, capacity=2)
    encoded = [
        encoder.encode(pa.array([text]))[0].tolist()
        for text in (" bb a bb", " a ccc", " a")
    ]
    assert encoded == [[3, 2, 3], [2, 4], [2]] and calls == [
        [" a", " bb"],
        [" ccc"],
        [" a"],
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_sequence_with_least_remaining_capacity(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=400), reverse=True
    )
    free_space = []
    for length, sequence_idx in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert free_space[sequence_idx] == min(
            space for space in free_space if space >= length
        )
        free_space[sequence_idx] -= length


def test_written_sequences_contain_every_token_once_with_low_padding(
    spark, tokenizers, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        *(generate_text(n, n % 40) for n in range(600)),
        None,
    ]
    packed_df = write_packed(
        pack_documents(make_numbered_corpus(spark, texts), None, 128, 50_000),
        str(tmp_path / "table"),
    )
    rows = packed_df.orderBy("shard", "sequence_no").collect()
    expected = {
        n: [*tokenizers[1].encode_ordinary(text), EOS_TOKEN_ID]
        for n, text in enumerate(texts[:-1])
    }
    assert unpack_documents(rows, 128) == expected
    assert sum(row.n_tokens for row in rows) > 0.98 * 128 * len(rows)
    assert len({row.shard for row in rows if len(EDGE_CASE_TEXTS) in row.doc_ids}) > 1
    assert_same_rows(
        pack_documents(
            make_numbered_corpus(spark, texts).repartition(3), None, 128, 50_000
        ),
        rows,
    )

    assert export_matrices(packed_df, str(tmp_path / "matrices")) == rows[-1].shard + 1
    matrices = np.vstack(
        [
            np.load(path, mmap_mode="r")
            for path in sorted(tmp_path.glob("matrices/*.npy"))
        ]
    )
    assert matrices.shape == (len(rows), 128) and matrices.tobytes() == b"".join(
        row.input_ids for row in rows
    )
    index = np.load(tmp_path / "matrices/00000000.npz")
    assert index["position_ids"][0].tobytes() == rows[0].position_ids
    assert (
        index["cu_seqlens"][: index["cu_seqlens_offsets"][1]].tolist()
        == rows[0].cu_seqlens
    )


def test_preserves_tokens_for_long_words_null_ids_and_duplicate_rows(spark, tokenizers):
    rows = [(1, "ab" * 30_000), (2, " " * 100_000), (None, "a"), (3, ""), (3, "")]
    actual = unpack_documents(
        pack_documents(make_corpus(spark, rows), sequence_length=70_000).collect(),
        70_000,
    )
    assert actual.pop(3) == [EOS_TOKEN_ID, EOS_TOKEN_ID]
    assert {
        doc_id: tokenizers[1].decode(ids[:-1]) for doc_id, ids in actual.items()
    } == dict(rows[:3])


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_shards(spark, tokenizers, doc_id):
    duplicated_text = generate_text("hot", 10)
    other_texts = {n: generate_text(n, 10) for n in range(10, 510)}
    documents_df = make_corpus(
        spark, [(doc_id, duplicated_text)] * 2000 + list(other_texts.items())
    )
    rows = pack_documents(documents_df, None, 128, 10_000).collect()
    expected = {
        n: [*tokenizers[1].encode_ordinary(text), EOS_TOKEN_ID]
        for n, text in (other_texts | {doc_id: duplicated_text}).items()
    }
    assert unpack_documents(rows, 128) == expected | {doc_id: expected[doc_id] * 2000}
    shard_sizes = Counter(row.shard for row in rows)
    assert len(shard_sizes) > 10 and max(shard_sizes.values()) < 1.5 * len(rows) / len(
        shard_sizes
    )

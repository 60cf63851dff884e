"""End-to-end tests for the LLM queries and the corpus pipeline."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from lakeprep.llm import queries, statements
from lakeprep.llm.__main__ import main
from lakeprep.llm.pieces import decode_pieces
from lakeprep.llm.vocabulary import load_bpe_encoding, read_vocabulary
from lakeprep.sources.literals import create_local_df
from lakeprep.workspace import stage
from tests.llm.corpus import make_corpus, collect_sorted, generate_text
from tests.llm.test_packing import unpack_documents
from tests.llm.test_simhash import brute_force_groups, fingerprint
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {
        name: {
            row[0]: row
            for row in queries.read_corpus_table(spark, data_dir, name).collect()
        }
        for name in TABLES
    }


@pytest.fixture(scope="module")
def texts(tables):
    return {doc_id: row.text for doc_id, row in tables["documents"].items()}


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.quality_rule_verdicts]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = query(spark, data_dir)
    expected = conn.sql(getattr(statements, query.__name__.upper()))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_packed_sequences_decode_to_original_documents(spark, data_dir, texts):
    tokenizer = load_bpe_encoding(read_vocabulary(None, "byte_bpe_50k.tiktoken"))
    tokens_by_doc = unpack_documents(
        queries.packed_sequences(spark, data_dir).collect(), 2048
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == texts


def test_simhash_groups_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    groups = brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_url_models_agree_with_rules(spark, data_dir, tables):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert len(rows) == len(tables["pages"])
    assert (
        np.mean(
            [
                (row.allow_probability >= 0.5) == (row.verdict == "allow")
                for row in rows
                if row.rule
            ]
        )
        > 0.9
    )


def test_replaces_all_emails_phone_numbers_ips_and_tokens(spark, data_dir, texts):
    pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b"
    )
    originals = {match for text in texts.values() for match in pattern.findall(text)}
    assert originals
    for row in queries.personal_data_surrogates(spark, data_dir).collect():
        before = pattern.findall(texts[row.doc_id])
        after = pattern.findall(row.text)
        assert len(before) == len(after) and originals.isdisjoint(after)
        assert row.text == texts[row.doc_id] or re.search(r"\d", texts[row.doc_id])


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, tables, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.upper()))

    items = [normalize(row.text) for row in tables["benchmark"].values()]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_quality_classifier_accuracy_on_held_out_set(spark, data_dir, tables):
    rows = queries.quality_scores(spark, data_dir).collect()
    labels = tables["labels"]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id].quality
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(correct) > 0.97


def test_cli_writes_sentence_pieces_that_round_trip(spark, data_dir, texts, tmp_path):
    main(["sentence_pieces", "--tables", data_dir, "--result", f"{tmp_path}/pieces"])
    assert spark.read.parquet(f"{tmp_path}/pieces").filter(
        "round_trips"
    ).count() == len(texts)


def test_language_classifier_accuracy_on_held_out_set(spark, data_dir, tables):
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == tables["documents"][row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_empty_tables_produce_empty_results(spark, data_dir, tmp_path):
    for name in TABLES:
        df = queries.read_corpus_table(spark, data_dir, name).limit(
            1 if name == "benchmark" else 0
        )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        all_queries = [*queries.QUERIES.values(), corpus_pipeline.run]
        assert all(
            pool.map(
                lambda query: query(spark.newSession(), str(tmp_path)).isEmpty(),
                all_queries,
            )
        )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    good = {n: generate_text(n, 40) for n in range(20)}
    # Synthetic low-quality documents.
    low_quality = {
        n: generate_text(n, 40).upper().replace(" ", "!! ") for n in range(20, 40)
    }
    item = generate_text("item", 12)
    unique_text = generate_text("own", 30)
    null_id_text = generate_text("unnamed", 20_000)
    edge_cases = {
        40: None,
        41: "",
        42: good[0],
        43: f"{unique_text}\n{good[1]}",
        44: good[2].replace(" ", "  "),
        45: f"so {item}",
    }
    rows = [
        *(good | low_quality | edge_cases).items(),
        (3, good[3]),
        (None, null_id_text),
    ]
    labels = [(n, int(n in good)) for n in range(5, 35)]
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_local_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    input_df = make_corpus(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "score": lit("mine")}
    )

    docs, dropped_ids = input_df, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = {row.doc_id for row in docs.collect()}, stage(
            transform(spark, docs, str(tmp_path))
        )
        assert docs.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text) and row.score == "mine"
            for row in collect_sorted(docs)
        )
        dropped_ids.append(ids_before - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{*low_quality, 40, 41}, {42}, {44}, {45}]
    decoded = decode_pieces(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)))
    assert_same_rows(
        decoded.select("doc_id", "text"),
        [*good.items(), (43, unique_text), (None, null_id_text)],
    )

"""Queries that run each training-data operator with default settings on a full table in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from lakeprep.llm.decontamination import flag_contaminated
from lakeprep.llm.language import fit_language_model, identify_languages
from lakeprep.llm.line_dedup import remove_repeated_runs
from lakeprep.llm.packing import pack_documents, write_packed
from lakeprep.llm.pieces import encode_pieces
from lakeprep.llm.quality_classifier import classify_quality, fit_quality_model
from lakeprep.llm.quality_rules import apply_quality_rules
from lakeprep.llm.simhash import find_near_duplicate_groups
from lakeprep.llm.surrogates import replace_personal_data
from lakeprep.llm.url_filter import ALLOW, BLOCK, classify_urls
from lakeprep.workspace import new_scratch_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Spark redacts configs with "secret" in their name when it lists the configuration.
SURROGATE_KEY_SETTING = "spark.lakeprep.surrogates.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split (two thirds) of the quality labels."""
    return read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all token ids into sequences of 2,048 tokens, write them, and return the written data."""
    return write_packed(
        pack_documents(read_corpus_table(spark, data_dir, "documents")),
        new_scratch_folder(spark, "packed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus from each document."""
    return remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to language models trained on rule-matched URLs."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with format-preserving surrogates.

    The key is read from the session config. The default key is public and only suitable for trial runs.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "trial run")
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        key.encode(),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark).select(
        "doc_id", "contaminated", "similarity", "matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classified = classify_quality(
        documents, fit_quality_model(documents, read_training_labels(spark, data_dir))
    )
    return classified.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with rejected lines removed."""
    verdicts = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(*leading_cols, *verdicts.drop("text", *leading_cols).columns)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split, and flag held-out rows."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        packed_sequences,
        deduplicated_lines,
        simhash_groups,
        url_verdicts,
        personal_data_surrogates,
        benchmark_contamination,
        quality_scores,
        quality_rule_verdicts,
        sentence_pieces,
        predicted_languages,
    )
}

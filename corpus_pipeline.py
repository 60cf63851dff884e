"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns and passes
extra columns through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lakeprep.llm.decontamination import flag_contaminated
from lakeprep.llm.line_dedup import remove_repeated_runs
from lakeprep.llm.pieces import encode_pieces
from lakeprep.llm.quality_classifier import classify_quality, fit_quality_model
from lakeprep.llm.queries import read_corpus_table, read_training_labels
from lakeprep.llm.simhash import drop_near_duplicates
from lakeprep.sinks.tables import write_table
from lakeprep.workspace import own_scratch, new_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        classify_quality(_to_operator_input(docs), model)
        .filter("predicted = 1")
        .select("original.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``.

    Documents left with no words are dropped. Documents that were already null or empty are unchanged.
    """
    deduped = remove_repeated_runs(_to_operator_input(docs)).filter(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_removed_lines") > 0, length).otherwise(row["n_chars"]),
        )
    return deduped.select(row.alias("edited")).select("edited.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. All texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    flagged = flag_contaminated(
        _to_operator_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token IDs and whether they round-trip to its text (null for null text)."""
    return encode_pieces(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet before the next stage reads it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_folder = new_scratch_folder(spark, stage_name)
        with own_scratch(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), output_folder)
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))

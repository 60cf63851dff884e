"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeprep.sources.literals import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "document",
    "WORKING_0",
    "salt",
    "words",
    "count",
    "position",
    "value",
    "original",
    "a.b",
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "x",
    "  two  spaces  ",
    "Ünïcode ΣΊΣΥΦΟΣ straße İ 漢字かな \U0001f600 é",
    "no-break  space　 and \n  indents\r\n\x00",
    "<s> <unk> <0x41> <|endoftext|> it's 1234",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a reproducible text of ``n_words`` synthetic words that varies with ``seed``."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru sa ti vo bel dor fin gal".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    return create_local_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def make_numbered_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a corpus with sequential document IDs starting at 0."""
    return make_corpus(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id`` (nulls last), asserting that the extra columns are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == name
        for row in (row.asDict() for row in rows)
        for name in CONFLICTING_COLUMNS
    )
    return sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))

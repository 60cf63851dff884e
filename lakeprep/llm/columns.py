"""Column expressions and helpers for adding result columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def trimmed(line: Column) -> Column:
    """Strip leading and trailing whitespace from a line."""
    return btrim(line, lit(WHITESPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the equivalent of ``range(0, stop, step)`` as an array column."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` array elements starting at index ``start``. Out-of-bounds elements are null.

    This avoids ``slice``, which copies the whole array on every call inside a lambda.
    """
    return [
        get(values, start + offset if offset else start) for offset in range(length)
    ]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def document_key() -> Column:
    """Return a sortable key that identifies a document even when ids are null or duplicated."""
    return make_struct(doc_id=col("doc_id"), text_hash=xxhash64("text"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"working_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as top-level columns."""
    temp_name = temp_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_document_results(
    documents_df: DataFrame,
    results_df: DataFrame,
    build_output: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left-join per-document results and add the fields of ``build_output(result)`` as columns.

    ``results_df`` must have at most one row per ``document``, which is joined to ``key`` (by default
    :func:`document_key`). Unmatched documents get a null result. Results grow with the corpus,
    so they are never broadcast; a shuffle hash join avoids sorting the texts.
    """
    join_key = temp_column_name(documents_df)
    keyed_df = documents_df.withColumn(join_key, document_key() if key is None else key)
    result_name = temp_column_name(keyed_df)
    lookup_df = results_df.select(
        col("document").alias(join_key),
        struct(*results_df.drop("document").columns).alias(result_name),
    )
    return with_struct_fields(
        keyed_df.join(lookup_df.hint("shuffle_hash"), join_key, "left"),
        build_output(col(result_name)),
    ).drop(join_key, result_name)

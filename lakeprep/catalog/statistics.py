"""Low-cost estimates for the catalog: sample-based schema inference and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeprep import layout
from lakeprep.functions.fields import field_names, record_fields
from lakeprep.functions.numbers import distinct_sketch
from lakeprep.functions.records import variant_string_sql
from lakeprep.workspace import stage


def infer_sampled_schema(lines_df: DataFrame, files_per_folder: int = 400) -> DataFrame:
    """Infer each raw folder's columns from sampled files, with the fraction of files containing each column.

    Selecting the files with the smallest key hashes gives a uniform, deterministic sample.
    Each task keeps only its local top N by hash, and only sampled files are parsed.
    """
    lines_df = layout.filter_raw_folders(lines_df)
    files_df = lines_df.select("raw_folder", "object_key").distinct()
    hash_rank_sql = "row_number() OVER (PARTITION BY raw_folder ORDER BY xxhash64(object_key), object_key)"
    sample_df = stage(
        files_df.selectExpr("*", f"{hash_rank_sql} AS draw")
        .filter(f"draw <= {files_per_folder}")
        .join(
            files_df.groupBy("raw_folder").agg(expr("count(*) AS file_count")),
            "raw_folder",
        )
        .selectExpr(
            "object_key",
            "file_count",
            f"least(file_count, {files_per_folder}) AS sampled_files",
        )
    )
    return (
        field_names(lines_df.join(sample_df, "object_key"))
        .selectExpr("*", "explode(names) AS column_name")
        .groupBy("raw_folder", "column_name", "file_count", "sampled_files")
        .agg(expr("count(DISTINCT object_key) / sampled_files AS file_share"))
    )


def compute_text_column_statistics(lines_df: DataFrame) -> DataFrame:
    """Compute the count, maximum length and approximate distinct count of strings per raw folder and column."""
    return (
        record_fields(layout.filter_raw_folders(lines_df))
        .selectExpr("raw_folder", "explode(fields) AS (name, value)")
        .selectExpr(
            "raw_folder",
            "lower(name) AS column_name",
            f"{variant_string_sql('value')} AS text",
        )
        .filter("text IS NOT NULL")
        .groupBy("raw_folder", "column_name")
        .agg(
            expr("count(*) AS value_count"),
            expr("max(char_length(text)) AS max_length"),
            expr(f"hll_sketch_estimate({distinct_sketch('text')}) AS approx_distinct"),
        )
    )

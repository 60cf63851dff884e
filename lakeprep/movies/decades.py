"""Movie aggregation, ranking and partitioning by decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number

from lakeprep.functions.sql import identifier
from lakeprep.sinks.csv import read_csv, write_csv

_RELEASE_YEAR = r"IF(year RLIKE r'\A *[+-]?[0-9]{1,9} *\z', CAST(year AS INT), NULL)"


def with_decade(movies: DataFrame) -> DataFrame:
    """Return title, ``release_year``, rating and ``decade``. A non-integer year gives a null year and decade."""
    return movies.selectExpr(
        "movie_title", f"{_RELEASE_YEAR} AS release_year", "rating"
    ).selectExpr("*", "CAST(release_year - pmod(release_year, 10) AS BIGINT) AS decade")


def aggregate_by_decade(movies: DataFrame) -> DataFrame:
    """Compute the title count and mean rating per decade, including the null decade."""
    return (
        with_decade(movies)
        .groupBy("decade")
        .agg(
            expr("count(movie_title) AS movie_count"),
            expr("avg(rating) AS rating_mean"),
        )
    )


def _movie_count_ordering() -> list:
    return [desc("movie_count"), asc_nulls_last("decade")]


def get_top_decades(movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` decades by movie count, ranked from 1."""
    top = aggregate_by_decade(movies).orderBy(_movie_count_ordering()).limit(top_n)
    return top.select(
        row_number().over(Window.orderBy(_movie_count_ordering())).alias("place"), "*"
    )


def write_decade_report(
    spark: SparkSession, database: str, table_name: str, report_path: str
) -> DataFrame:
    """Write a catalog table's decade totals to one CSV file, by descending movie count, and read it back."""
    totals = aggregate_by_decade(
        spark.table(f"{identifier(database)}.{identifier(table_name)}")
    )
    write_csv(
        totals.repartition(1).sortWithinPartitions(_movie_count_ordering()), report_path
    )
    return read_csv(spark, [report_path], totals.schema)


def write_by_decade(movies: DataFrame, path: str) -> DataFrame:
    """Write all movies as CSV partitioned by decade, and read them back."""
    movies_with_decade = with_decade(movies)
    write_csv(movies_with_decade, path, ["decade"])
    return read_csv(movies.sparkSession, [path], movies_with_decade.schema)

"""Rebuild extracts from archived deliveries with legacy join semantics and reconcile published extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    transform,
)

from lakeprep import layout
from lakeprep.functions.csv_rows import csv_fields, cast_field
from lakeprep.operators.joins import join_summary, prefilter_by_keys
from lakeprep.profiles.accounts import compute_crossed_payouts
from lakeprep.profiles.enrollment import compute_crossed_enrollments
from lakeprep.profiles.extract import (
    EXTRACT_COLUMNS,
    LINE_COLUMNS,
    MissingDeliveryError,
)
from lakeprep.profiles.repeats import audit_user_keys, join_column_groups
from lakeprep.profiles.schema import USER_KEY
from lakeprep.reporting import log, log_findings
from lakeprep.session import limit_codegen_method_size
from lakeprep.sinks.csv import write_named_csvs
from lakeprep.sinks.tables import save_table, write_table
from lakeprep.sources.store import ObjectStore
from lakeprep.workspace import stage, stage_by, stage_with_count

# Skew threshold: users with more rows than this are compared value by value across multiple tasks.
ROWS_COMPARED_TOGETHER = 100

_KEY = ["datenum", "userId", "recordKeeperId", "planOwnerId"]
_JOINED_PIECES = (
    "initContribPct",
    "unrestrictedCompanyStockPercent",
    "outsideaccountholdingslistempty",
)
_VALUES = [name for name in EXTRACT_COLUMNS if name not in _KEY]
_SIDES = ("published", "recomputed")


def build_joined_extract_rows(profiles: DataFrame) -> DataFrame:
    """Return ``datenum`` and the 41 extract columns, with the fan-out described in :func:`join_column_groups`."""
    joined_exprs = {name: LINE_COLUMNS[name] for name in _JOINED_PIECES}
    base_exprs = {
        name: sql
        for name, sql in LINE_COLUMNS.items()
        if name in _VALUES and name not in joined_exprs
    }
    join_keys = [*USER_KEY, "datenum"]
    return (
        join_column_groups(profiles, base_exprs, joined_exprs)
        .join(compute_crossed_enrollments(profiles), join_keys, "left")
        .join(compute_crossed_payouts(profiles), join_keys, "left")
        .withColumn("investmentobjectiveiexists", col("income_accounts").isNotNull())
        .select("datenum", *EXTRACT_COLUMNS)
    )


def rebuild_extracts(
    archive: DataFrame,
    output: ObjectStore,
    keeper: str | None = None,
    datenum: str | None = None,
) -> DataFrame:
    """Write extracts for archived deliveries, matching the legacy joins row for row, and return the rows.

    ``keeper`` and ``datenum`` filter the archive; ``MissingDeliveryError`` is raised if no rows match.
    Rows without a record keeper are written separately. Extracts of other deliveries are left unchanged.
    """
    filters = {
        name: value
        for name, value in (("recordkeeperid", keeper), ("datenum", datenum))
        if value is not None
    }
    for name, value in filters.items():
        archive = archive.filter(col(name) == value)
    if filters and archive.isEmpty():
        raise MissingDeliveryError(f"The archive has no row with {filters}")
    for run in (
        audit_user_keys(archive).filter("repeated_users + null_key_rows > 0").collect()
    ):
        log_args = (
            run.recordkeeperid,
            run.datenum,
            run.repeated_users,
            run.null_key_rows,
        )
        log.info(
            "Delivery %s of %s: %d repeated user keys, %d rows with a null id",
            *log_args,
        )

    # IDs come from the data, so URL-encode them before using them in an object key.
    key_parts = {
        "keeper": "url_encode(recordKeeperId)",
        "datenum": "url_encode(datenum)",
    }
    extract_key = coalesce(
        layout.EXTRACT.build(**key_parts), layout.KEEPERLESS_EXTRACT.build(**key_parts)
    )
    extracts_df = stage(
        build_joined_extract_rows(archive).withColumn("extract_key", extract_key)
    )
    object_keys = [
        key for (key,) in extracts_df.select("extract_key").distinct().collect()
    ]
    write_named_csvs(
        extracts_df.drop("datenum"), "extract_key", output.files, object_keys
    )
    return extracts_df.drop("extract_key")


def list_published_extracts(lake: ObjectStore) -> DataFrame:
    """List the extracts currently in the lake, with their ``datenum``."""
    return layout.filter_extracts(lake.live_listing(layout.EXTRACT.prefix))


def published_rows(
    lake: ObjectStore, listing_df: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``object_key``, ``line_no``, ``body`` and ``datenum`` for every CSV row of the lake's extracts.

    Pass the result of :func:`list_published_extracts` as ``listing_df`` if it is already available.
    The listing's string columns named in ``carried`` are propagated to each row.
    """
    listing_df = list_published_extracts(lake) if listing_df is None else listing_df
    return layout.filter_extracts(
        lake.lines_of(listing_df, numbered=True, csv=True, carried=carried)
    )


def reconcile_published(
    archive: DataFrame, lake: ObjectStore, report_path: str
) -> DataFrame:
    """Reconcile the lake's published extracts with the archive and return a verdict per user and day.

    Empty strings are treated as null, numbers are compared by value, payouts are rounded to cents
    and rows are deduplicated. The report consists of the tables ``verdicts``, ``unmatched`` and
    ``quarantine`` (rows that do not have 41 fields).
    """
    parsed_df = stage_by(
        published_rows(lake)
        .selectExpr("*", f"{csv_fields('body')} AS fields")
        .selectExpr("*", f"array_size(fields) <=> {len(EXTRACT_COLUMNS)} AS is_record")
        .withColumn("body", expr("IF(is_record, NULL, body)")),
        "is_record",
    ).filter("get(fields, 0) IS DISTINCT FROM 'userId'")
    malformed_df = parsed_df.filter("NOT is_record").select(
        "object_key", "line_no", "body"
    )
    log_findings(
        write_table(malformed_df, f"{report_path}/quarantine").drop("body"),
        "Malformed published rows",
    )

    with limit_codegen_method_size(lake.spark):
        df = stage_by(
            _union_with_source_flags(
                parsed_df.filter("is_record"), build_joined_extract_rows(archive)
            ),
            *_SIDES,
        )
    side_sql = "IF(published, 'published', 'recomputed') AS side"
    save_table(
        df.filter("published != recomputed").selectExpr(side_sql, *_KEY, *_VALUES),
        f"{report_path}/unmatched",
    )
    return write_table(_classify_differences(df), f"{report_path}/verdicts")


def _union_with_source_flags(
    published_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Union and deduplicate both sources, flagging which of them contain each row."""
    types = {
        name: "double" if dtype == "int" else dtype
        for name, dtype in recomputed_df.drop("datenum").dtypes
    }
    published_exprs = [
        f"{cast_field(f'fields[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in enumerate(types.items())
    ]
    recomputed_exprs = [
        (
            f"nullif({name}, '') AS {name}"
            if dtype == "string"
            else f"CAST({name} AS {dtype}) AS {name}"
        )
        for name, dtype in types.items()
    ]
    return (
        published_df.selectExpr("datenum", *published_exprs, "TRUE AS is_published")
        .union(recomputed_df.selectExpr("datenum", *recomputed_exprs, "FALSE"))
        .withColumn("sumpayoutamount", F.round("sumpayoutamount", 2))
        .groupBy(*_KEY, *_VALUES)
        .agg(
            expr("any(is_published) AS published"),
            expr("any(NOT is_published) AS recomputed"),
        )
    )


def _classify_differences(df: DataFrame) -> DataFrame:
    verdict_sql = """CASE
        WHEN recomputed_rows = 0 THEN 'only_published'
        WHEN published_rows = 0 THEN 'only_recomputed'
        WHEN matched_rows = greatest(published_rows, recomputed_rows) THEN 'same'
        ELSE 'differs' END"""
    count_exprs = [expr(f"count_if({side}) AS {side}_rows") for side in _SIDES]
    verdicts_df = (
        df.groupBy(*_KEY)
        .agg(*count_exprs, expr("count_if(published AND recomputed) AS matched_rows"))
        .withColumn("verdict", expr(verdict_sql))
    )
    flags = {
        "differs": expr("verdict = 'differs'"),
        "partly_matched": expr("verdict = 'differs' AND matched_rows > 0"),
        "is_large": expr(
            f"published_rows + recomputed_rows > {ROWS_COMPARED_TOGETHER}"
        ),
    }
    users_df = stage_by(verdicts_df.withColumns(flags), *flags)
    string_values = array(*(col(name).cast("string") for name in _VALUES)).alias(
        "texts"
    )
    comparison_df = (
        prefilter_by_keys(
            df.filter("published AND recomputed"),
            users_df.filter("partly_matched"),
            _KEY,
        )
        .union(df.filter("published != recomputed"))
        .select(*_KEY, *_SIDES, string_values)
    )
    hot_keys_df, hot_key_count = stage_with_count(
        users_df.filter("is_large").select(*_KEY, "verdict")
    )
    if hot_key_count:
        non_skewed_df = join_summary(
            comparison_df, hot_keys_df.drop("verdict"), _KEY, "left_anti"
        )
        skewed_df = join_summary(
            comparison_df,
            hot_keys_df.filter("verdict = 'differs'").drop("verdict"),
            _KEY,
        )
        diffs_df = _diff_positions_by_user(non_skewed_df).union(
            _diff_positions_by_value(skewed_df)
        )
    else:
        diffs_df = _diff_positions_by_user(comparison_df)
    column_names = array_join(
        transform("places", lambda position: lit(_VALUES)[position]), ","
    )
    return (
        join_summary(users_df.filter("differs"), diffs_df, _KEY, "left")
        .select(*verdicts_df.columns, column_names.alias("differing_columns"))
        .union(users_df.filter("NOT differs").select(*verdicts_df.columns, lit(None)))
    )


def _diff_positions_by_user(df: DataFrame) -> DataFrame:
    """Return, per user, the indices (``places``) in ``texts`` where the two sides' value sets differ.

    Each row is shuffled once.
    """
    published_sql, recomputed_sql = (
        f"sort_array(array_distinct(transform({side}, row -> row[place])))"
        for side in _SIDES
    )
    positions_sql = f"filter(sequence(0, {len(_VALUES) - 1}), place -> {published_sql} != {recomputed_sql}) AS places"
    agg_exprs = (
        expr(f"collect_list(IF({side}, texts, NULL)) AS {side}") for side in _SIDES
    )
    return (
        df.repartition(*_KEY)
        .groupBy(*_KEY)
        .agg(*agg_exprs)
        .selectExpr(*_KEY, positions_sql)
    )


def _diff_positions_by_value(df: DataFrame) -> DataFrame:
    """Skew-tolerant variant of :func:`_diff_positions_by_user`, at the cost of shuffling one row per value."""
    return (
        df.select(*_KEY, *_SIDES, posexplode("texts").alias("place", "value"))
        .groupBy(*_KEY, "place", "value")
        .agg(expr("any(published) != any(recomputed) AS one_sided"))
        .groupBy(*_KEY)
        .agg(expr("sort_array(collect_set(IF(one_sided, place, NULL))) AS places"))
    )

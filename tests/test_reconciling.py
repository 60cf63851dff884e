"""Tests for reconciling published and recomputed rows. All users are synthetic."""

import pytest

from lakeprep.operators.joins import prefilter_by_keys
from lakeprep.profiles import rebuild
from lakeprep.profiles.extract import EXTRACT_COLUMNS
from lakeprep.profiles.schema import ARCHIVE_SCHEMA
from lakeprep.sources.literals import create_local_df
from lakeprep.workspace import stage_by
from tests.support import assert_same_rows, collect_stage_metrics

EXTRACT_KEY = "raw/007/rni/rni_user/RK01_007.csv"


def make_archive_df(spark, user_ages):
    run_fields = {"recordkeeperid": "RK01", "planownerid": "alder", "datenum": "007"}
    profiles = (
        {"userid": user_id, "age": age, **run_fields} for user_id, age in user_ages
    )
    return create_local_df(
        spark,
        [tuple(map(row.get, ARCHIVE_SCHEMA.names)) for row in profiles],
        ARCHIVE_SCHEMA,
    )


def make_published_row(user_id, age):
    values = {
        "userId": user_id or "",
        "recordKeeperId": "RK01",
        "planOwnerId": "alder",
        "age": str(age),
        "personalizationlistempty": "true",
        "outsideaccountholdingslistempty": "true",
        "investmentobjectiveiexists": "false",
    }
    return ",".join(values.get(name, "") for name in EXTRACT_COLUMNS)


@pytest.mark.parametrize("together", [2, 100])
def test_differences_are_independent_of_group_size_threshold(
    spark, monkeypatch, together
):
    def make_row(user_id, published, recomputed, **values):
        return (
            "20191209",
            user_id,
            "RK01",
            "alder",
            *map(values.get, rebuild._VALUES),
            published,
            recomputed,
        )

    monkeypatch.setattr(rebuild, "ROWS_COMPARED_TOGETHER", together)
    rows = [
        make_row("pair", True, False, age="1"),
        make_row("pair", False, True, salary="2"),
        make_row(None, True, True, age="1"),
        make_row(None, True, True, salary="2"),
        make_row(None, True, False, age="1", salary="2"),
        make_row("same", True, True),
    ]
    string_fields = ", ".join(
        f"{name} string" for name in (*rebuild._KEY, *rebuild._VALUES)
    )
    result_df = rebuild._classify_differences(
        create_local_df(
            spark, rows, f"{string_fields}, published boolean, recomputed boolean"
        )
    )
    expected = [("pair", "age,salary"), (None, ""), ("same", None)]
    assert_same_rows(result_df.select("userId", "differing_columns"), expected)


def test_prefilter_by_keys_drops_rows_without_losing_matches(spark):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key = 7")
    assert_same_rows(prefilter_by_keys(df, keys_df, ["key"]), keys_df)


def test_reconciliation_accounts_for_null_ids_duplicates_and_malformed_rows(
    spark, store, tmp_path
):
    archive_df = make_archive_df(
        spark,
        [
            ("twice", 1),
            ("twice", 1),
            ("mixed", 2),
            ("mixed", 3),
            (None, 4),
            ("lost", 5),
        ],
    )
    rows = [
        make_published_row(*row)
        for row in [("twice", 1), ("twice", 1.0), ("mixed", 2), (None, 6), ("extra", 7)]
    ]
    # The last three rows are intentionally malformed.
    lake = store(
        "lake",
        {EXTRACT_KEY: [",".join(EXTRACT_COLUMNS), *rows, "short", "", 'stray"quote']},
    )
    assert_same_rows(
        rebuild.reconcile_published(archive_df, lake, str(tmp_path / "report")).drop(
            "recordKeeperId", "planOwnerId"
        ),
        [
            ("007", "twice", 1, 1, 1, "same", None),
            ("007", "mixed", 1, 2, 1, "differs", "age"),
            ("007", None, 1, 1, 0, "differs", "outsideaccountholdingslistempty,age"),
            ("007", "lost", 0, 1, 0, "only_recomputed", None),
            ("007", "extra", 1, 0, 0, "only_published", None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report/unmatched")).select("side", "age"),
        [
            ("recomputed", 3.0),
            ("recomputed", 4.0),
            ("recomputed", 5.0),
            ("published", 6.0),
            ("published", 7.0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report/quarantine")),
        [
            (EXTRACT_KEY, 7, "short"),
            (EXTRACT_KEY, 8, ""),
            (EXTRACT_KEY, 9, 'stray"quote'),
        ],
    )

    rebuild.reconcile_published(
        make_archive_df(spark, []), store("empty"), str(tmp_path / "report")
    )
    for table in ("verdicts", "unmatched", "quarantine"):
        assert spark.read.parquet(str(tmp_path / "report" / table)).isEmpty()


def test_finding_unmatched_rows_does_not_rescan_matched_rows(spark, store, tmp_path):
    user_ages = [(f"U{n}", n) for n in range(200)]
    archive_df = make_archive_df(spark, [*user_ages, ("U0", 1)])
    # The last row is intentionally malformed.
    lake = store(
        "lake",
        {EXTRACT_KEY: [*(make_published_row(*row) for row in user_ages), "short"]},
    )
    report_dir = str(tmp_path / "report")
    input_counts = collect_stage_metrics(
        spark,
        lambda: rebuild.reconcile_published(archive_df, lake, report_dir),
        "inputRecords",
    )
    # Each side is read once, the matched rows twice and the users once.
    assert 5 * len(user_ages) <= sum(input_counts) < 6 * len(user_ages)


def test_stage_by_avoids_sort_and_prunes_reads_by_flag(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id % 2 = 0 AS even", "id", "id < 10 AS small"
    )
    assert collect_stage_metrics(
        spark, lambda: stage_by(df, "even", "small"), "peakExecutionMemory"
    ) == [0]
    staged_df = stage_by(df, "even", "small")
    assert_same_rows(staged_df, df)
    assert collect_stage_metrics(
        spark, staged_df.filter("small AND NOT even").collect, "inputRecords"
    ) == [5]

"""Tests for crawling published CSV extracts. All rows are synthetic."""

from lakeprep.catalog import extracts
from tests.support import assert_same_rows, collect_stage_metrics


def test_column_positions_are_resolved_per_file_not_per_row(
    catalog, store, monkeypatch, capsys
):
    original_replace_table = extracts.replace_table

    def explain_and_replace(df, *args):
        df.explain()
        original_replace_table(df, *args)

    monkeypatch.setattr(extracts, "replace_table", explain_and_replace)
    folder = "raw/20191209/rni/rni_user"
    store(
        "lake",
        {
            f"{folder}/a.csv": ["id,name", "1,", '2,"a,b"'],
            f"{folder}/b.csv": ["flag,ID", "TRUE,3"],
        },
    )
    assert_same_rows(
        extracts.crawl_extracts(catalog).select(
            "column_name", "data_type", "filled_count"
        ),
        [("id", "bigint", 3), ("name", "string", 1), ("flag", "boolean", 1)],
    )
    per_row_plan, _, per_file_plan = capsys.readouterr().out.partition("Join")
    assert "array_position" in per_file_plan and "array_position" not in per_row_plan
    # The types were inferred from these same values, so their format is not validated again.
    assert "RLIKE" not in per_row_plan


def test_finding_headers_and_rejected_rows_does_not_rescan_records(
    spark, catalog, store
):
    records = [f"{n},text" for n in range(200)]
    store("lake", {"raw/20191209/rni/rni_user/a.csv": ["id,name", *records, "short"]})
    input_counts = collect_stage_metrics(
        spark, lambda: extracts.crawl_extracts(catalog).collect(), "inputRecords"
    )
    # Expect three full scans: type inference, the table write and the counts over that table.
    assert sum(count >= len(records) for count in input_counts) == 3


def test_rows_are_matched_to_headers_without_a_join(
    catalog, store, monkeypatch, capsys
):
    original_stage_by = extracts.stage_by

    def explain_and_stage(df, *flags):
        df.explain()
        return original_stage_by(df, *flags)

    monkeypatch.setattr(extracts, "stage_by", explain_and_stage)
    store("lake", {"raw/20191209/rni/rni_user/a.csv": ["id", "1"]})
    extracts.crawl_extracts(catalog)
    plan = capsys.readouterr().out
    assert "is_record" in plan and "Join" not in plan


def test_irregular_headers_and_rows_are_skipped_or_quarantined(
    spark, catalog, store, tmp_path
):
    folder = "raw/007/rni/rni_user"
    # Several of these files are intentionally malformed.
    files = {
        "empty": [],
        "bare": ["unused"],
        "marked": ['\ufeffid,"two\nlines"', "1,", "1,", 'id,"two\nlines"', "", ",x"],
        "open": ['"id', "2"],
        "stray": ['i"d', "3", 'i"d'],
        "blank": ["", "", "4.5"],
    }
    store("lake", {f"{folder}/{name}.csv": rows for name, rows in files.items()})
    assert_same_rows(
        extracts.crawl_extracts(catalog),
        [
            ("007", "id", "bigint", 4, 2),
            ("007", "two\nlines", "string", 4, 1),
            ("007", "unused", "string", 4, 0),
            ("007", "", "double", 4, 1),
        ],
    )
    rejected = [
        ("marked", 5, ""),
        ("open", 1, '"id'),
        ("open", 2, "2"),
        ("stray", 1, 'i"d'),
        ("stray", 2, "3"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lake" / extracts.REJECTED_ROWS_FOLDER)),
        [(f"{folder}/{name}.csv", line_no, body) for name, line_no, body in rejected],
    )


def test_crawl_returns_no_rows_when_lake_has_no_extracts(catalog):
    assert extracts.crawl_extracts(catalog).isEmpty()

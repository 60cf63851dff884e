"""Tests for the command-line interface, using synthetic profiles and records."""

import pytest

from lakeprep.cli import COMMANDS, main
from lakeprep.queries import QUERIES
from lakeprep.sources.literals import create_local_df
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_delivery_key,
    read_file_tree,
    make_listing_df,
    make_manifest,
    make_profile,
    write_files,
)


def run(command, **options):
    flags = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([command, *flags])


@pytest.mark.parametrize("command", COMMANDS)
def test_command_fails_without_required_options(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([command])
    assert "required" in capsys.readouterr().err


def test_list_queries_prints_every_query_with_description(capsys):
    assert main(["list-queries"]) == 0
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )


def test_extract_path_uses_output_datenum(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            make_delivery_key(): [make_profile("a")],
            make_delivery_key(owner="birch"): [make_profile("b")],
        },
    )
    date_options = {"input_datenum": "20191209", "output_datenum": "20191210"}
    assert (
        run(
            "extract",
            deliveries=tmp_path / "in",
            output=tmp_path,
            keeper="RK01",
            owner_prefix="al",
            **date_options,
        )
        == 0
    )
    assert [
        row["userId"]
        for row in read_csv_rows(
            tmp_path / "raw/20191210/rni/rni_user/RK01_20191210.csv"
        )
    ] == ["a"]


def test_missing_delivery_exits_with_error_and_writes_nothing(
    spark, data_dir, tmp_path
):
    write_files(tmp_path / "in", {make_delivery_key(): [make_profile("a")]})
    date_options = {"input_datenum": "20191209", "output_datenum": "20191210"}
    assert (
        run(
            "extract",
            deliveries=tmp_path / "in",
            output=tmp_path / "out",
            keeper="RK1",
            **date_options,
        )
        == 1
    )
    assert (
        run(
            "rebuild-extracts",
            archive=f"{data_dir}/profiles.parquet",
            output=tmp_path / "out",
            keeper="RK1",
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_rebuilt_extract_reconciles_with_archive(spark, data_dir, tmp_path):
    archive_path = f"{data_dir}/profiles.parquet"
    assert (
        run(
            "rebuild-extracts",
            archive=archive_path,
            output=tmp_path / "lake",
            keeper="RK01",
            datenum="20190915",
        )
        == 0
    )
    assert (
        run(
            "reconcile-extracts",
            archive=archive_path,
            lake=tmp_path / "lake",
            report_path=tmp_path / "report",
        )
        == 0
    )
    published_df = spark.read.parquet(str(tmp_path / "report/verdicts")).filter(
        "published_rows > 0"
    )
    verdicts_df = published_df.select("recordKeeperId", "datenum", "verdict").distinct()
    assert_same_rows(verdicts_df, [("RK01", "20190915", "same")])


def test_copy_syncs_uses_inventory_and_exits_with_error_on_failed_copy(spark, tmp_path):
    write_files(
        tmp_path / "vendor",
        {
            "manifests/s.json": [make_manifest(39, 9)],
            "s/t/a": [{}],
            "s/t/unlisted": [{}],
        },
    )
    make_listing_df(spark, ["manifests/s.json", "s/t/a", "s/t/gone"]).write.parquet(
        str(tmp_path / "inventory")
    )
    path_options = {
        "vendor": tmp_path / "vendor",
        "vendor_inventory": tmp_path / "inventory",
        "lake": tmp_path / "lake",
    }
    assert run("copy-syncs", **path_options) == 1
    assert set(read_file_tree(tmp_path / "lake")) == {"heap/fpt/t/datenum=20191209/a"}


def test_missing_table_exits_with_error(spark, tmp_path, caplog):
    assert (
        run(
            "register-days",
            catalog=tmp_path,
            database="none",
            table_name="none",
            start="2019-12-10",
        )
        == 1
    )
    assert "no table none.none" in caplog.text


def test_decade_report_writes_single_csv_sorted_by_movie_count_desc(spark, tmp_path):
    movies = [
        ("a", "1985", 2.0),
        ("b", "1994", 4.0),
        ("", "1999", None),
        (None, "1990", 8.0),
    ]
    create_local_df(
        spark, movies, "movie_title string, year string, rating double"
    ).write.saveAsTable("films")
    for _ in range(2):
        assert (
            run(
                "decade-report",
                database="default",
                table_name="films",
                report_path=tmp_path,
            )
            == 0
        )
    (report_file,) = tmp_path.glob("*.csv")
    assert (
        report_file.read_text()
        == "decade,movie_count,rating_mean\n1990,2,6.0\n1980,1,2.0\n"
    )


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    assert (
        run(
            "query",
            name="movie_top_decades",
            snapshot=data_dir,
            result=tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10

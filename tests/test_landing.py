"""Tests for partitioning landing files by date. Profiles and malformed lines are synthetic."""

from datetime import datetime

from lakeprep.landing import relayout
from lakeprep.plans.landing import plan_by_marker_date
from lakeprep.sources.literals import create_local_df
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_file_tree,
    make_listing_df,
    make_profile,
    set_mtime,
)


def test_partition_date_is_derived_from_marker_mtime(spark):
    plan_df = plan_by_marker_date(
        make_listing_df(
            spark, ["rni/", "rni/k/o/", "rni/k/f", "x/k/o/f"], "2020-01-01"
        ),
        "unused",
    )
    assert_same_rows(
        plan_df.select("source_key", "target_key"),
        [("rni/k/o/", "rni_new_latest/k/o/datenum=20191231/")],
    )


def test_fallback_to_default_date_is_logged(spark, caplog):
    assert (
        plan_by_marker_date(make_listing_df(spark, ["rni/k/o/f"]), "20191209")
        .first()
        .datenum
        == "20191209"
    )
    assert "no time of the marker" in caplog.text


def test_target_key_collision_keeps_max_source_key(store, tmp_path, caplog):
    landing = store(
        "landing",
        {
            "rni/k/o/é 1.json": ["a"],
            "rni/k/o/deep/1": ["loses"],
            "rni/k/o/deep/2": ["wins"],
        },
    )
    set_mtime(tmp_path / "landing/rni", "2019-12-10T23:30")
    for _ in range(2):
        result_df = relayout.relayout(landing, store("lake"), "unused")
        assert_same_rows(
            result_df.filter("NOT kept").select("source_key"), [("rni/k/o/deep/1",)]
        )
        output_files = read_file_tree(
            tmp_path / "lake/rni_new_latest/k/o/datenum=20191209"
        )
        assert output_files == {"é 1.json": b"a\n", "deep": b"wins\n"}
    assert "overwritten by another: 1" in caplog.text


def test_load_writes_lines_with_source_key_and_reports_invalid_paths(spark, tmp_path):
    file_contents = {
        "rni/k/o/d/f": "a\n\nb",
        "rni/k/o/empty": "",
        "rni/k/o/": "",
        "rni/k/f": "\n",
    }
    rows = [(key, datetime(2019, 12, 10), body) for key, body in file_contents.items()]
    files_df = create_local_df(
        spark, rows, "object_key string, last_modified timestamp_ntz, body string"
    )
    assert_same_rows(
        relayout.load_by_file_date(files_df, str(tmp_path)).select(
            "source_key", "outcome", "line_count"
        ),
        [
            ("rni/k/o/d/f", "routed", 3),
            ("rni/k/o/empty", "routed", 0),
            ("rni/k/f", "bad_path", 1),
        ],
    )
    output_df = spark.read.parquet(
        str(tmp_path / "keeper=k/plan_owner=o/datenum=20191209")
    )
    assert_same_rows(
        output_df,
        [("rni/k/o/d/f", n, line) for n, line in enumerate(["a", "", "b"], start=1)],
    )


def test_late_arriving_files_are_added_to_daily_extract(store, tmp_path):
    for name in ("first", "second", "second"):
        landing = store(
            name, {f"rni/RK01/alder/{name}.json": [make_profile(name), "cut {"]}
        )
        set_mtime(tmp_path / name / f"rni/RK01/alder/{name}.json", "2019-12-10T23:59")
        extracts = relayout.relayout_and_extract(landing, store("lake"))
    assert_same_rows(
        extracts.totals.select("datenum", "record_count", "rejected_count"),
        [("20191209", 2, 2)],
    )
    rows = read_csv_rows(tmp_path / "lake/raw/20191209/rni/rni_user/RK01_20191209.csv")
    assert sorted(row["userId"] for row in rows) == ["first", "second"]


def test_rerun_overwrites_only_affected_partitions_regardless_of_size(
    spark, tmp_path, monkeypatch
):
    def load_files(file_contents):
        rows = [
            (key, datetime(2019, 12, 10), body) for key, body in file_contents.items()
        ]
        files_df = create_local_df(
            spark, rows, "object_key string, last_modified timestamp_ntz, body string"
        )
        relayout.load_by_file_date(files_df, str(tmp_path))
        return spark.read.parquet(str(tmp_path)).select("plan_owner", "body")

    monkeypatch.setattr("lakeprep.sinks.partitions.SMALL_PARTITION_BYTES", 100)
    load_files({"rni/k/é =%:/f": "first", "rni/k/other/f": "stays"})
    assert [key.rpartition("/")[2] for key in read_file_tree(tmp_path)] == [
        "part-00000.parquet"
    ] * 2
    for body in ("second", "large" * 30, "small again"):
        output_df = load_files({"rni/k/é =%:/f": body, "rni/k/small/f": body[:3]})
        assert_same_rows(
            output_df, [("é =%:", body), ("small", body[:3]), ("other", "stays")]
        )


def test_extract_does_not_read_other_date_partitions(store, tmp_path):
    landing = store("landing", {"rni/RK01/alder/f.json": [make_profile("new")]})
    set_mtime(tmp_path / "landing/rni/RK01/alder/f.json", "2019-12-10T12:00")
    lake = store(
        "lake",
        {"rni_new_latest/RK01/alder/datenum=20190101/f.gz": ["cannot be unpacked"]},
    )
    totals_df = relayout.relayout_and_extract(landing, lake).totals
    assert_same_rows(totals_df.select("datenum", "record_count"), [("20191209", 1)])

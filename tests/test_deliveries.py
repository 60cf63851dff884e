"""Tests for validating, loading and merging profile deliveries. Profiles and malformed lines are synthetic."""

from lakeprep.profiles import deliveries
from lakeprep.profiles.history import CurrentProfiles
from lakeprep.sinks.quarantine import QUARANTINE_PARTITION
from lakeprep.sources.literals import create_local_df
from tests.support import (
    serialize_line,
    assert_same_rows,
    make_delivery_key,
    make_lines_df,
    make_profile,
)


def test_validation_reports_first_matching_error_per_line(spark, tmp_path):
    cases = [
        (" \t\r", "blank"),
        ("[1]", "malformed"),
        ('{"userId": "u', "malformed"),
        (make_profile(7, age="old"), "no_key"),
        (make_profile(""), "no_key"),
        (make_profile("u", salary="12"), "ill_typed"),
        (make_profile("u", initContribPct={"double": None}), "ill_typed"),
        (make_profile("u", age=None, initContribPct={"double": 1}, extra=[]), None),
    ]
    counts_df = deliveries.validate_lines(
        make_lines_df(spark, {"f": [line for line, _ in cases]}), str(tmp_path)
    )
    assert_same_rows(counts_df, [("f", 8, 1, 2, 2, 2, 1)])
    expected = [
        ("f", n, serialize_line(line), error)
        for n, (line, error) in enumerate(cases, start=1)
        if error
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_reload_overwrites_only_its_partition_and_reads_ids_from_json(
    spark, store, tmp_path
):
    path = str(tmp_path / "table")
    deliveries.load_deliveries(
        store(
            "1",
            {
                make_delivery_key(): [make_profile("old")],
                make_delivery_key("007"): ["[]", make_profile("b")],
            },
        ),
        path,
    )
    loaded_df = deliveries.load_deliveries(
        store("2", {make_delivery_key(): [make_profile("new", "rk01")]}), path
    )
    assert_same_rows(
        loaded_df.select("keeper", "line_no", "userId", "recordKeeperId"),
        [("RK01", 1, "new", "rk01"), ("007", 2, "b", "RK01")],
    )
    assert_same_rows(
        spark.read.parquet(f"{path}/{QUARANTINE_PARTITION}").select("line_no", "body"),
        [(1, "[]")],
    )


def test_reload_removes_stale_valid_and_quarantined_rows(spark, store, tmp_path):
    path = str(tmp_path / "table")
    key = make_delivery_key("R:K é%")
    for line, valid_count in (("cut {", 0), (make_profile("u"), 1), ("cut {", 0)):
        assert (
            deliveries.load_deliveries(store("in", {key: [line]}), path).count()
            == valid_count
        )
        assert (
            spark.read.parquet(f"{path}/{QUARANTINE_PARTITION}").count()
            == 1 - valid_count
        )
    assert deliveries.load_deliveries(store("nothing"), path).isEmpty()


def test_merge_ignores_stale_profiles_and_is_idempotent(spark, tmp_path):
    current = CurrentProfiles(spark, str(tmp_path))
    archive_rows = [
        (user, "alder", "RK01", "2019-06", "20191101", "ae", None, 1.0, None)
        for user in ("stale", "fresh")
    ]
    current.start_from(create_local_df(spark, archive_rows, current.schema[:-1]))
    lines = [
        make_profile("stale", lastUpdated="2019-01"),
        make_profile("fresh", lastUpdated="2019-07"),
        make_profile("new"),
        make_profile(None),
    ]
    for _ in range(2):
        current.merge_deliveries(make_lines_df(spark, {make_delivery_key(): lines}))
        assert_same_rows(
            current.read().select("userid", "salary", "merge_action"),
            [
                ("stale", 1.0, "kept"),
                ("fresh", None, "updated"),
                ("new", None, "inserted"),
            ],
        )

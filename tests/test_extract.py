"""Tests for the user extract, from delivery files to CSV. Profiles and malformed lines are synthetic."""

import pytest

from lakeprep.profiles import extract
from lakeprep.profiles.inferred import extract_inferred
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_delivery_key,
    read_file_tree,
    make_profile,
)

RK01 = "raw/20191209/rni/rni_user/RK01_20191209.csv"
RK02 = "raw/20191209/rni/rni_user/RK02_20191209.csv"


def make_enrollment_data(*rows):
    field_names = (
        "lastServiceTierChange",
        "serviceTier",
        "enrollmentChannel",
        "enrollmentReason",
    )
    return {"enrollmentEvents": [dict(zip(field_names, row)) for row in rows]}


def make_accounts(*rows):
    return {
        f"A{n}": {"investmentObjective": objective, "payoutAmount": amount}
        for n, (objective, amount) in enumerate(rows)
    }


def test_extract_cross_joins_events_and_accounts_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    mixed_events = make_enrollment_data(
        ("2020-01-01", "ma", "web", "A"), ("2021-01-01", "ae", "phone", "B")
    )
    duplicate_profile = make_profile(
        "u3", accounts=make_accounts(("I", 2)), age="old", initContribPct=0.7
    )
    lines = [
        make_profile(
            "u1",
            enrollmentData=mixed_events,
            accounts=make_accounts(("I", 10), ("I", 5), ("G", 1)),
            age=40,
        ),
        make_profile(
            "u2",
            "elsewhere",
            enrollmentData=make_enrollment_data(("2020-06-01", "ma", "web", "A")),
            initContribPct={"double": 0.5},
        ),
        duplicate_profile,
        duplicate_profile,
        make_profile("u4", accounts=make_accounts(("I", None))),
        make_profile(None, accounts=make_accounts(("I", 3))),
        '{"userId": "cut',
        "",
    ]
    result = extract.extract_all(
        store(
            "in",
            {make_delivery_key(): lines, "rni/elsewhere.json": [make_profile("u9")]},
        ),
        store("out"),
    )

    rows = read_csv_rows(tmp_path / "out" / RK01)
    assert list(rows[0]) == list(extract.EXTRACT_COLUMNS) and len(rows[0]) == 41
    columns = [
        "userId",
        "recordKeeperId",
        "enrollmentReason",
        "enrollmentChannel",
        "investmentobjectiveiexists",
    ]
    assert_same_rows(
        [
            [
                row[name]
                for name in (*columns, "sumpayoutamount", "initContribPct", "age")
            ]
            for row in rows
        ],
        [
            ("u1", "RK01", "B", "web", "true", "32.0", "", "40"),
            ("u2", "elsewhere", "", "", "false", "", "0.5", ""),
            ("u3", "RK01", "", "", "true", "4.0", "0.7", ""),
            ("u4", "RK01", "", "", "true", "", "", ""),
            ("", "RK01", "", "", "false", "", "", ""),
        ],
    )
    counts_df = result.totals.select(
        "record_count",
        "rejected_count",
        "null_key_records",
        "user_count",
        "repeated_users",
    )
    assert_same_rows(counts_df, [(6, 2, 1, 4, 1)])
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / extract.QUARANTINE_FOLDER)
    )
    assert_same_rows(quarantine_df.select("body"), zip(lines[-2:]))


def test_rerun_overwrites_only_its_extract_and_filters_by_owner_prefix(store, tmp_path):
    files = {
        make_delivery_key(owner="alder"): [make_profile(f"a{n}") for n in range(20)],
        make_delivery_key(owner="Alder"): [make_profile("upper case")],
        make_delivery_key(owner="birch"): [make_profile("b")],
        make_delivery_key(day="20191208"): [
            make_profile("earlier"),
            make_profile("too"),
        ],
        make_delivery_key("RK02"): [make_profile("c", "RK02")],
    }
    deliveries = store("in", files)
    output = store("out")
    extract.extract_all(deliveries, output)
    rk02_files_before = read_file_tree(tmp_path / "out" / RK02)

    extract.extract_delivery(
        deliveries, output, "RK01", "20191209", "20191209", "al", single_file=True
    )
    assert {row["userId"] for row in read_csv_rows(tmp_path / "out" / RK01)} == {
        f"a{n}" for n in range(20)
    }
    assert len(list((tmp_path / "out" / RK01).glob("*.csv"))) == 1
    assert read_file_tree(tmp_path / "out" / RK02) == rk02_files_before


@pytest.mark.parametrize(
    "arguments", [("", "1", "1"), ("RK01", None, "1"), ("RK01", "1", "../1")]
)
def test_extract_delivery_rejects_missing_or_invalid_arguments(store, arguments):
    with pytest.raises(ValueError, match="non-empty folder name"):
        extract.extract_delivery(store("in"), store("out"), *arguments)


def test_backfill_skips_complete_extracts_and_rewrites_empty_or_partial_ones(
    store, tmp_path
):
    expected_actions = {
        "RK01": "keep",
        "RK02": "rewrite",
        "RK03": "rewrite",
        "RK04": "write",
    }
    files = {
        make_delivery_key(keeper): [make_profile("u", keeper)]
        for keeper in expected_actions
    } | {make_delivery_key("RK05"): ["no record"]}
    partial_extract_key = RK01.replace("RK01", "RK03")
    deliveries = store("in", files)
    output = store(
        "out",
        {
            RK01: ["earlier content"],
            RK02: [],
            f"{partial_extract_key}/part-0.csv": ["userId", "stale"],
        },
    )

    first_run_df = extract.extract_missing(deliveries, output).select(
        "keeper", "action", "user_count"
    )
    expected = [
        (keeper, action, None if action == "keep" else 1)
        for keeper, action in expected_actions.items()
    ]
    assert_same_rows(first_run_df, [*expected, ("RK05", "write", 0)])
    assert (tmp_path / "out" / RK01).read_text() == "earlier content\n"
    assert [
        row["userId"]
        for key in (RK02, partial_extract_key)
        for row in read_csv_rows(tmp_path / "out" / key)
    ] == ["u", "u"]

    files_before_rerun = read_file_tree(tmp_path / "out")
    assert {
        row.action for row in extract.extract_missing(deliveries, output).collect()
    } == {"keep"}
    assert read_file_tree(tmp_path / "out") == files_before_rerun


def test_column_types_and_branches_are_inferred_per_delivery(store, tmp_path):
    stoplight_data = {
        "outsideAccountHoldings": [{"assetId": "x"}],
        "companyStockStoplightData": {"unrestrictedCompanyStockPercent": 1.5},
    }
    full_profile = make_profile(
        "u1",
        age=40,
        salary=10,
        initContribPct={"double": 0.5},
        stoplightData=stoplight_data,
        enrollmentData=make_enrollment_data(("2020-01-01", "ma", "web", "A")),
        accounts=make_accounts(("I", 2), ("G", 1)),
    )
    sparse_lines = [
        make_profile("u3", age="old", initContribPct=0.25),
        make_profile("u4", age=30, initContribPct={"double": 0.5}),
        "cut {",
    ]
    deliveries = store(
        "in",
        {
            make_delivery_key(): [full_profile, make_profile("u2", salary=2.5)],
            make_delivery_key("RK02"): sparse_lines,
        },
    )
    schema_rows = extract_inferred(deliveries, store("out")).collect()

    column_info = {
        (row.extract_name[:4], row.column_name): (row.data_type, row.branch)
        for row in schema_rows
    }
    rows_by_user = {
        row["userId"]: row
        for key in (RK01, RK02)
        for row in read_csv_rows(tmp_path / "out" / key)
    }
    expected = {
        "age": [("bigint", None), "40", ("string", None), "30"],
        "salary": [("double", None), "10.0", ("string", None), ""],
        "initContribPct": [
            ("double", "present"),
            "0.5",
            ("string", "absent"),
            '{"double":0.5}',
        ],
        "outsideaccountholdingslistempty": [
            ("boolean", "present"),
            "false",
            ("string", "absent"),
            "True",
        ],
        "unrestrictedCompanyStockPercent": [
            ("double", "present"),
            "1.5",
            ("string", "absent"),
            "",
        ],
        "enrollmentReason": [("string", "present"), "A", ("string", "absent"), ""],
        "sumpayoutamount": [("double", "present"), "3.0", ("string", "absent"), ""],
    }
    assert len(schema_rows) == 2 * 41
    for name, expected_values in expected.items():
        assert [
            column_info["RK01", name],
            rows_by_user["u1"][name],
            column_info["RK02", name],
            rows_by_user["u4"][name],
        ] == expected_values

"""Tests that estimates are within their error bounds of exact results computed in pure Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakeprep.catalog import statistics
from lakeprep.profiles import estimates
from lakeprep.sources.literals import create_local_df
from lakeprep.syncs.traffic import estimate_frequent_pages
from tests.support import assert_same_rows, make_lines_df


def test_merged_daily_sketches_estimate_distinct_users(spark, tmp_path):
    rng = random.Random(1)
    schema = "userid string, planownerid string, recordkeeperid string, datenum string"
    users_by_group = defaultdict(list)
    for day in ("20190915", "20190930", "20191015"):
        rows = [
            (str(rng.randrange(20_000)), rng.choice(["a", "b", None]), "big", day)
            for _ in range(30_000)
        ]
        rows += [
            ("1", "23", "small", day),
            ("12", "3", "small", day),
            (None, "a", "nobody", day),
        ]
        sketches_df = estimates.write_user_sketches(
            create_local_df(spark, rows, schema), str(tmp_path)
        )
        for user, owner, keeper, _ in filter(all, rows):
            for period in (day[:6], "all"):
                users_by_group[keeper, period].append((user, owner))
    actual = {
        (keeper, period): counts
        for keeper, period, *counts in estimates.estimate_distinct_users(
            sketches_df
        ).collect()
    }
    assert actual == {
        key: [len(users), pytest.approx(len(set(users)), rel=0.03)]
        for key, users in users_by_group.items()
    }


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = random.Random(2)
    values_by_keeper = {
        "big": sorted(rng.lognormvariate(10, 2) - 500 for _ in range(40_000)),
        None: [0.0],
        "tied": [1.0] * 9 + [2.0],
    }
    rows = [
        (keeper, "1", value, None)
        for keeper, values in values_by_keeper.items()
        for value in [*values, float("nan"), float("inf")]
    ]
    rng.shuffle(rows)
    df = create_local_df(
        spark,
        rows,
        "recordkeeperid string, datenum string, salary double, savings double",
    )
    actual = estimates.estimate_financial_quantiles(df).collect()
    assert {row.recordkeeperid: row.value_count for row in actual} == {
        keeper: len(values) for keeper, values in values_by_keeper.items()
    }
    for row in actual:
        values, tolerance = (
            values_by_keeper[row.recordkeeperid],
            0.01 * row.value_count + 1,
        )
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_finds_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    view_counts = Counter(
        {"/hot": 30_000, "/edge": 900, "/Edge ": 449}
        | {f"/rare/{n}": 1 for n in range(58_651)}
    )
    paths = list(view_counts.elements())
    random.Random(3).shuffle(paths)
    files = {
        "s/pageviews/a": [*({"path": path} for path in paths), {"path": 1}, {}],
        "s/sessions/a": [{"path": "/hot"}],
    }
    assert sorted(
        map(tuple, estimate_frequent_pages(make_lines_df(spark, files)).collect())
    ) == [
        (path, pytest.approx(view_counts[path], abs=0.0025 * len(paths)), len(paths))
        for path in ("/edge", "/hot")
    ]


def test_column_statistics_include_only_string_values(spark):
    records = [{"Code": f"c{n % 20_000}", "mixed": n} for n in range(30_000)] + [
        {"mixed": "\U0001f600é", "code": None}
    ]
    stats_df = statistics.compute_text_column_statistics(
        make_lines_df(spark, {"fees/a": records, "other/a": [{"code": "x"}]})
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        ("fees", "code", 30_000, 6, pytest.approx(20_000, rel=0.03)),
        ("fees", "mixed", 1, 2, 1),
    ]


def test_file_sampling_is_unbiased_across_dates_and_deterministic(spark):
    def make_record(n):
        return (
            {"always": 1}
            | ({"Late": None} if n >= 2100 else {})
            | ({"rare": 1} if n % 20 == 0 else {})
        )

    files = {
        f"fees/datenum={n // 100:02}/{n}": [make_record(n)] * 2 for n in range(3000)
    }
    lines_df = make_lines_df(spark, files | {"rnl/a": [{"x": 1}], "rnl/b": [""]})
    actual = statistics.infer_sampled_schema(lines_df).collect()
    assert sorted(map(tuple, actual)) == [
        ("fees", "always", 3000, 400, 1.0),
        ("fees", "late", 3000, 400, pytest.approx(0.3, abs=0.08)),
        ("fees", "rare", 3000, 400, pytest.approx(0.05, abs=0.04)),
        ("rnl", "x", 2, 2, 0.5),
    ]
    assert_same_rows(statistics.infer_sampled_schema(lines_df.repartition(3)), actual)

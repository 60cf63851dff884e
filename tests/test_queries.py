"""Test that every query runs and matches its equivalent SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeprep.queries import QUERIES
from lakeprep.sql import STATEMENTS, build_equivalent_sql
from tests.awkward import EdgeCaseSnapshot
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def snapshots(spark, data_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseSnapshot(seed=7).write(spark, edge_case_dir)
    return {"usual": data_dir, "awkward": str(edge_case_dir)}


@pytest.fixture(scope="module")
def comparisons(request, spark, snapshots):
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""

    def check_query(name, snapshot):
        snapshot_dir = snapshots[snapshot]
        result_df = QUERIES[name](spark.newSession(), snapshot_dir)
        if name in STATEMENTS:
            assert_matches_sql(result_df, snapshot_dir, build_equivalent_sql(name))
        else:
            assert result_df.collect()

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    yield {
        test.name: pool.submit(check_query, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["usual"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_equivalent_sql_returns_rows(
    request, comparisons, name, snapshot
):
    comparisons[request.node.name].result()

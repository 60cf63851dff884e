"""Tests for query correctness and skew join handling when one hot key holds a third of the rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeprep.queries import QUERIES
from lakeprep.sources.snapshot import Snapshot
from lakeprep.sql import build_equivalent_sql
from lakeprep.syncs.copying import audit_copies
from tests.skewed import LARGE_DATA_SETTINGS, write_skewed_snapshot
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    snapshot_dir = str(tmp_path_factory.mktemp("skewed"))
    write_skewed_snapshot(spark, data_dir, snapshot_dir)
    return snapshot_dir


def as_if_large(spark):
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


def test_queries_match_sql_on_skewed_data(spark, skewed):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](as_if_large(spark), skewed),
            skewed,
            build_equivalent_sql(name),
        )

    query_names = [
        "profile_tier_history",
        "pageviews_daily_traffic",
        "lake_duplicate_files",
        "household_job_state",
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, query_names))


def test_copy_audit_uses_skew_join_for_large_sync(spark, skewed, capsys):
    snapshot = Snapshot(as_if_large(spark), skewed)
    # The hot key's rows compress so well that their partition is below the default skew factor (5x the median size).
    snapshot.spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    vendor, lake = (
        snapshot.store(name, snapshot.table(f"{name}_objects"))
        for name in ("vendor", "lake")
    )
    audit_df = audit_copies(snapshot.table("sync_manifests"), vendor, lake)
    assert_matches_sql(audit_df, skewed, build_equivalent_sql("sync_copy_audit"))
    audit_df.explain()
    assert "Join(skew=true) [sync_id" in capsys.readouterr().out

"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lakeprep.operators.joins import join_salted, join_summary
from lakeprep.queries import QUERIES
from lakeprep.session import scoped_settings
from lakeprep.sinks.tables import save_table

# Lower the thresholds so Spark plans a few hundred kilobytes as it would many gigabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 41) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("profile_account_rows", 1),
        ("household_job_state", 1),
        ("sync_partition_lag", 1),
        ("pageviews_daily_traffic", 2),
    ],
)
def test_each_input_is_parsed_once_in_the_jvm(spark, data_dir, plan_of, name, parses):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.count("from_json(") == parses
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_prefix_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["household_job_state"](spark, data_dir))
    assert "StringStartsWith(object_key,eventbus/household_job_updated/)" in plan


def test_unused_nested_fields_are_pruned(spark, data_dir, plan_of):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["stoplight_progress"](spark, data_dir))
    )
    assert (
        "initialsavingsstoplight" in schema
        and "holdings" not in schema
        and "accounts" not in schema
    )


@pytest.mark.parametrize(
    "name", ["income_payout_crossed", "enrollment_paired", "sync_pending"]
)
def test_plan_has_one_shuffle_and_no_explode(spark, data_dir, plan_of, name):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(QUERIES[name](spark, data_dir)), re.M
    )
    assert operators.count("Exchange") == 1 and "Generate" not in operators


def test_summary_join_splits_skewed_partition(spark, skewed, plan_of):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join_summary(skewed, skewed.groupBy("key").count(), ["key"]).agg(
            F.max("text"), F.max("count")
        )
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_save_table_splits_hot_partition_without_fragmenting_small_ones(
    spark, skewed, tmp_path
):
    with scoped_settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64"},
    ):
        save_table(skewed, str(tmp_path), ["key"])
    file_counts = {
        folder.name: len(list(folder.glob("*.parquet")))
        for folder in tmp_path.glob("key=*")
    }
    assert (
        file_counts["key=0"] >= 4
        and sorted(file_counts.values())[len(file_counts) // 2] == 1
    )


def test_paired_extract_writes_one_file_per_small_daily_partition(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    partitions = [
        path.split("/")[-2]
        for path in QUERIES["profile_flatten_paired"](session, data_dir).inputFiles()
    ]
    assert len(partitions) == len(set(partitions))


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    with scoped_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_salted(
            skewed,
            spark.range(40).selectExpr("id AS key", "-id AS found"),
            ["key"],
            ["text"],
            "left",
        )
        counts = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("key", "found", "task")
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in counts) == 60_000
        and sum(row.key == 0 for row in counts) > 1
    )
    assert all(row.found == (-row.key if row.key < 40 else None) for row in counts)

"""Tests that evaluate the models on held-out rows against NumPy reference implementations."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lakeprep.models import applications, users
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import TABLE_SCHEMAS, Snapshot
from lakeprep.syncs.manifests import classify_manifests
from tests.support import serialize_line, assert_same_rows, make_manifest

SCHEMA = """userid string, planownerid string, recordkeeperid string, datenum string, servicetier string, age int,
    salary double, initsalary double, savings double, currentriskvalue double, totallcfallocationpct double"""
NUM_USERS = 3000


@pytest.fixture(scope="module")
def people():
    """Generate synthetic users whose tier and salary have a known relationship to their other features."""
    rng = np.random.default_rng(1)
    age = rng.integers(20, 70, NUM_USERS)
    savings = rng.lognormal(10, 1, NUM_USERS)
    risk = rng.normal(1, 0.3, NUM_USERS)
    allocation = rng.choice([0, 50, 100], NUM_USERS) + rng.normal(0, 3, NUM_USERS)
    log_odds = (age - 45) / 15 - 2 * (risk - 1)
    initial_salary = rng.uniform(20_000, 120_000, NUM_USERS)
    return {
        "log_odds": log_odds,
        "servicetier": np.where(rng.logistic(size=NUM_USERS) < log_odds, "ma", "ae"),
        "age": age,
        "salary": 1.1 * initial_salary + 300 * age + rng.normal(0, 1000, NUM_USERS),
        "initsalary": initial_salary,
        "savings": savings,
        "currentriskvalue": risk,
        "totallcfallocationpct": allocation,
    }


@pytest.fixture(scope="module")
def archive(spark, people):
    feature_rows = zip(
        *(values.tolist() for name, values in people.items() if name != "log_odds")
    )
    rows = [(str(n), "p", "k", "2", *row) for n, row in enumerate(feature_rows)]
    edge_case_rows = [
        ("0", "p", "k", "1", "ma", 99, 1.0, 1.0, 1.0, 1.0, 1.0),
        (None, "p", "k", "2", "ma", 30, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("blank", "p", "k", "2", None, None, None, None, None, None, None),
        (
            "extreme",
            "p",
            "k",
            "2",
            "ma",
            30,
            float("nan"),
            -1e12,
            float("inf"),
            float("nan"),
            1.0,
        ),
    ]
    return create_local_df(spark, rows + edge_case_rows, SCHEMA)


def collect_sorted(df):
    """Collect rows with numeric user IDs into a pandas DataFrame, ordered to match ``people``."""
    return (
        df.where("try_cast(userid AS INT) IS NOT NULL")
        .orderBy(expr("try_cast(userid AS INT)"))
        .toPandas()
    )


def area_under_curve(scores, labels):
    return (scores[labels][:, None] > scores[~labels]).mean()


def test_tier_scores_achieve_near_optimal_auc_on_held_out_users(archive, people):
    scored_df = users.score_managed_tier(archive)
    assert scored_df.count() == NUM_USERS
    scored_pdf = collect_sorted(scored_df)
    test_mask = scored_pdf.is_test.to_numpy()
    labels = scored_pdf.is_managed.to_numpy()
    optimal_auc = area_under_curve(people["log_odds"][test_mask], labels[test_mask])
    assert (
        area_under_curve(scored_pdf.score.to_numpy()[test_mask], labels[test_mask])
        > optimal_auc - 0.02
    )
    assert scored_pdf.score.between(0, 1).all()

    relabelled_df = archive.withColumn(
        "servicetier", expr("IF(right(userid, 1) IN ('0', '1'), 'ma', servicetier)")
    )
    assert np.allclose(
        collect_sorted(users.score_managed_tier(relabelled_df)).score, scored_pdf.score
    )


def test_salary_predictions_are_positive_with_mae_within_noise_level(archive):
    predictions_df = users.predict_salaries(archive)
    test_pdf = collect_sorted(predictions_df).query("split_name == 'test'")
    assert (test_pdf.predicted_salary - test_pdf.known_salary).abs().mean() < 1000
    missing_salary_df = predictions_df.where("split_name = 'missing'").selectExpr(
        "userid", "predicted_salary BETWEEN 1 AND 1e6"
    )
    assert_same_rows(missing_salary_df, [("blank", True), ("extreme", True)])


def test_segment_inertia_is_close_to_best_of_ten_reference_kmeans_runs(archive):
    segments_pdf = collect_sorted(users.segment_savers(archive))
    points = segments_pdf[
        ["age", "currentriskvalue", "totallcfallocationpct"]
    ].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in range(6)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_inertia(seed):
        initial_centroids = points[
            np.random.default_rng(seed).choice(NUM_USERS, 6, replace=False)
        ]
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    segments = segments_pdf.segment.to_numpy()
    assert set(segments) == set(range(6))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert compute_squared_distances(segments)[
        np.arange(NUM_USERS), segments
    ].sum() <= 1.15 * min(map(compute_reference_inertia, range(10)))


@pytest.mark.parametrize("user", ["1", "2"])
def test_models_return_a_row_for_single_user_in_either_split(archive, user):
    single_user_df = archive.where(col("userid") == user)
    assert 0 <= users.score_managed_tier(single_user_df).first().score <= 1
    assert (
        users.predict_salaries(single_user_df).first().predicted_salary is None
    ) == (user == "1")
    assert users.segment_savers(single_user_df).first().segment == 0


def test_predicted_application_matches_nearest_training_manifests(
    spark, large_data_dir
):
    manifests_df = Snapshot(spark, large_data_dir).table("sync_manifests")
    features_by_sync = {
        row.sync_id: frozenset(
            (table.name, column)
            for table in row.tables or []
            if table
            for column in table.columns or []
        )
        for row in classify_manifests(manifests_df).collect()
    }
    predictions = applications.suggest_applications(manifests_df).collect()
    train_examples = {
        (features_by_sync[row.sync_id], row.rule_application)
        for row in predictions
        if row.split_name == "train"
    }

    def find_nearest_applications(sync_id):
        overlaps = [
            (len(features_by_sync[sync_id] & features), application)
            for features, application in train_examples
        ]
        return {
            application for count, application in overlaps if count == max(overlaps)[0]
        }

    test_rows, unlabelled_rows = (
        [row for row in predictions if row.split_name == split]
        for split in ("test", "unknown")
    )
    assert (
        np.mean(
            [row.predicted_application == row.rule_application for row in test_rows]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                row.predicted_application in find_nearest_applications(row.sync_id)
                for row in unlabelled_rows
            ]
        )
        >= 0.8
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)


@pytest.mark.parametrize(("sync", "suggested"), [("sync_1", None), ("sync_2", "lpw")])
def test_application_suggestion_requires_training_manifest(spark, sync, suggested):
    manifests = {sync: make_manifest(33, 6), "sync_7": {}, "sync_8": "cut {"}
    rows = [
        (f"manifests/{name}.json", datetime(2019, 12, 10), serialize_line(body))
        for name, body in manifests.items()
    ]
    predictions_df = applications.suggest_applications(
        create_local_df(spark, rows, TABLE_SCHEMAS["sync_manifests"])
    )
    assert_same_rows(
        predictions_df.select("sync_id", "predicted_application"),
        [(sync, suggested), ("sync_7", suggested)],
    )

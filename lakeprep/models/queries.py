"""Jobs that train and apply each model on the snapshot in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.models import applications, users
from lakeprep.sources.snapshot import Snapshot


def learn_sync_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the application of every readable manifest."""
    return applications.suggest_applications(
        Snapshot(spark, data_dir).table("sync_manifests")
    )


def learn_managed_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of being in the managed tier."""
    return users.score_managed_tier(Snapshot(spark, data_dir).table("profiles"))


def learn_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted salary alongside their known salary, if any."""
    return users.predict_salaries(Snapshot(spark, data_dir).table("profiles"))


def learn_saver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by age, risk and fund allocation."""
    return users.segment_savers(Snapshot(spark, data_dir).table("profiles"))

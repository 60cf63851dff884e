"""Application prediction for syncs that the column-count rules cannot classify."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, expr, get, lit

from lakeprep.models.holdout import is_held_out
from lakeprep.syncs.manifests import classify_manifests
from lakeprep.workspace import stage

_TABLE_COLUMN_PAIRS_SQL = """coalesce(array_distinct(flatten(transform(tables, entry -> transform(
    coalesce(entry.columns, array()), name -> to_json(array(entry.name, name)))))), array())"""


def suggest_applications(manifests: DataFrame) -> DataFrame:
    """Return a ``predicted_application`` and its ``confidence`` for every readable manifest.

    Trains Naive Bayes on the (table, column) pairs of rule-classified syncs outside the holdout
    set. Unlike the rules, the model tolerates an added or dropped column.
    """
    split_sql = f"IF(application IS NULL, 'unknown', IF({is_held_out('sync_id')}, 'test', 'train'))"
    syncs = stage(
        classify_manifests(manifests)
        .filter("verdict != 'unreadable'")
        .selectExpr(
            "sync_id",
            "application AS rule_application",
            f"{split_sql} AS split_name",
            f"{_TABLE_COLUMN_PAIRS_SQL} AS pairs",
        )
    )
    output_cols = ["sync_id", "rule_application", "split_name"]
    train = syncs.filter("split_name = 'train'")
    if train.isEmpty():
        return syncs.selectExpr(
            *output_cols,
            "CAST(NULL AS STRING) AS predicted_application",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    label_indexer = StringIndexer(inputCol="rule_application", outputCol="label").fit(
        train
    )
    # Most hash buckets are empty, so the default smoothing would dominate the observed counts.
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="pairs", outputCol="features"),
            NaiveBayes(smoothing=1e-3),
        ]
    )
    applications = array(*map(lit, label_indexer.labelsArray[0]))
    return (
        pipeline.fit(label_indexer.transform(train))
        .transform(syncs)
        .select(
            *output_cols,
            get(applications, expr("CAST(prediction AS INT)")).alias(
                "predicted_application"
            ),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
    )

"""Models trained on each user's latest archived profile."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lakeprep.functions.numbers import is_finite
from lakeprep.models.holdout import is_held_out
from lakeprep.operators.picks import max_by_key
from lakeprep.profiles.schema import HAS_USER_KEY, MANAGED_TIER, USER_KEY
from lakeprep.workspace import stage


def _with_features(users: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    return users.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def _linear_predictor_sql(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[str]
) -> str:
    """Return the model's linear predictor as SQL, so scoring uses codegen and needs no feature vectors."""
    terms = [(model.intercept, "1"), *zip(model.coefficients, features)]
    return " + ".join(
        f"CAST('{weight}' AS DOUBLE) * CAST({feature} AS DOUBLE)"
        for weight, feature in terms
    )


def _get_latest_complete_profiles(
    profiles: DataFrame, features: Sequence[str], *tiebreak_cols: str
) -> DataFrame:
    """Return each user's latest row in which all ``features`` are non-null and finite."""
    complete = profiles.filter(" AND ".join([HAS_USER_KEY, *map(is_finite, features)]))
    return stage(max_by_key(complete, USER_KEY, ["datenum", *tiebreak_cols, *features]))


def score_managed_tier(profiles: DataFrame) -> DataFrame:
    """Predict each user's probability of being in the managed tier using logistic regression.

    Held-out users (``is_test``) are scored but excluded from training. With no training data,
    the score is 0.5.
    """
    features = ["age", "savings", "currentriskvalue", "totallcfallocationpct"]
    users = _get_latest_complete_profiles(profiles, features, "servicetier").selectExpr(
        "*",
        f"servicetier <=> '{MANAGED_TIER}' AS is_managed",
        f"{is_held_out('userid')} AS is_test",
    )
    output_cols = [*USER_KEY, "is_managed", "is_test"]
    train = users.filter("NOT is_test").selectExpr(
        *features, "CAST(is_managed AS DOUBLE) AS label"
    )
    if train.isEmpty():
        return users.selectExpr(*output_cols, "0.5D AS score")
    model = LogisticRegression(family="binomial", tol=1e-5).fit(
        _with_features(train, features)
    )
    return users.selectExpr(
        *output_cols,
        f"1 / (1 + exp(-({_linear_predictor_sql(model, features)}))) AS score",
    )


def predict_salaries(profiles: DataFrame) -> DataFrame:
    """Predict each user's salary using linear regression on initial salary, age and savings.

    Missing features are filled with 0 and paired with a missing-value indicator, so the model
    learns the imputation. Predictions are clipped to the training range, so they are always positive.
    """
    features = ["initsalary", "age", "savings"]
    finite_exprs = [
        f"IF({is_finite(name)}, {name}, NULL) AS {name}"
        for name in ("salary", *features)
    ]
    cleaned = profiles.filter(HAS_USER_KEY).selectExpr(
        *USER_KEY, "datenum", *finite_exprs
    )
    split_sql = (
        f"IF(salary > 0, IF({is_held_out('userid')}, 'test', 'train'), 'missing')"
    )
    feature_exprs = [
        *(f"coalesce({name}, 0)" for name in features),
        *(f"{name} IS NULL" for name in features),
    ]
    users = stage(
        max_by_key(cleaned, USER_KEY, ["datenum", "salary", *features])
    ).selectExpr(
        "*",
        "IF(salary > 0, salary, NULL) AS known_salary",
        f"{split_sql} AS split_name",
    )
    output_cols = [*USER_KEY, "known_salary", "split_name"]
    train = users.filter("split_name = 'train'")
    min_salary, max_salary = train.selectExpr(
        "min(known_salary)", "max(known_salary)"
    ).collect()[0]
    if min_salary == max_salary:
        return users.select(
            *output_cols, lit(min_salary).cast("double").alias("predicted_salary")
        )
    # Light regularisation keeps the normal equations solvable when a feature is constant.
    regression = LinearRegression(
        labelCol="known_salary", solver="normal", regParam=1e-6
    )
    prediction_sql = _linear_predictor_sql(
        regression.fit(_with_features(train, feature_exprs)), feature_exprs
    )
    return users.selectExpr(
        *output_cols,
        f"least(greatest({prediction_sql}, {min_salary}D), {max_salary}D) AS predicted_salary",
    )


def segment_savers(
    profiles: DataFrame, n_segments: int = 6, n_restarts: int = 4
) -> DataFrame:
    """Assign each user a ``segment`` using k-means on standardised age, risk and fund allocation.

    K-means can converge to a poor local optimum, so it runs with several seeds and the model
    with the lowest training cost is used.
    """
    features = ["age", "currentriskvalue", "totallcfallocationpct"]
    users = _get_latest_complete_profiles(profiles, features)
    stats = users.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in features)
    ).collect()[0]
    if not any(stddev for _, stddev in stats):
        return users.selectExpr(*USER_KEY, *features, "0 AS segment")
    scaled_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0"
        for name, (mean, stddev) in zip(features, stats)
    ]
    points = _with_features(users, scaled_exprs)

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int):
        return KMeans(
            k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(points)

    with ThreadPoolExecutor(n_restarts) as pool:
        best_model = min(
            pool.map(fit, range(n_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(points).select(*USER_KEY, *features, "segment")

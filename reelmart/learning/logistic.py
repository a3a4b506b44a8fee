"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, lit


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model for the probability of a boolean `label` from non-null numeric `features`.

    The returned expression scores any DataFrame with the feature columns. If the training data
    lacks either class, return its smoothed base rate instead, which is 0.5 for empty input.
    """
    count, positives = df.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    features = [feature.cast("double") for feature in features]
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(maxIter=25, regParam=1e-4, tol=1e-5).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (f * w for f, w in zip(features, weights, strict=True)), lit(model.intercept)
    )
    return 1 / (1 + exp(-margin))

"""Predict the probability of a payment's outcome from features available at creation time."""

from math import pi

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    cos,
    count,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    log10,
    sin,
    when,
)

from rowtide.functions.payments import normalise_code

INPUT_COLUMNS = (
    "amount",
    "currency",
    "createdDate",
    "merchantID",
    "operatorID",
    "transactionType",
    "isDirectPay",
)
"""All other columns are written after a payment is created and would cause target leakage."""

NUM_HASHED_FEATURES = 2**16
"""Feature hashing keeps the model at this size regardless of the number of merchants."""

WEIGHT_PRIOR = 0.3
"""Prior standard deviation of the weights, in log odds. Regularises rare categories."""


def train_and_predict(
    train_df: DataFrame, inference_df: DataFrame, model_path: str
) -> DataFrame:
    """Fit a logistic regression and return ``inference_df`` with the ``probability`` of label 1.

    The model is saved to the new folder ``model_path`` and reloaded for scoring. If either class
    is missing from ``train_df``, no model is fitted and every row gets the Laplace-smoothed
    positive rate of the training data.
    """
    row_count, positive_count = train_df.agg(
        count("*"), count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return inference_df.withColumn(
            "probability", lit((positive_count + 1) / (row_count + 2))
        )
    estimator = LogisticRegression(
        regParam=1 / (row_count * WEIGHT_PRIOR**2),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    estimator.fit(_with_features(train_df)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(inference_df)
    )
    return predictions.select(
        *inference_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of calibration and ranking metrics for ``probability`` against ``label``."""
    roc_auc = None
    if predictions.select("label").distinct().count() == 2:
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(predictions)
    return predictions.agg(
        count("*").alias("row_count"),
        avg("label").alias("mean_label"),
        avg("probability").alias("mean_probability"),
        avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        lit(roc_auc).cast("double").alias("roc_auc"),
    )


def _with_features(payments: DataFrame) -> DataFrame:
    """Add hashed features, including log amount, cyclically encoded hour, and buckets of both."""
    log_amount = log10(least(greatest("amount", lit(10)), lit(100_000)))
    valid_log_amount = when(F.col("amount") > 0, log_amount)
    hour_angle = hour("createdDate") * (2 * pi / 24)
    numeric_features = {
        "magnitude": 4 * (valid_log_amount - 3),
        "hour_sin": sin(hour_angle),
        "hour_cos": cos(hour_angle),
    }
    categorical_features = {
        "size_class": floor(valid_log_amount),
        "shift": floor(hour("createdDate") / 6),
        "currency_code": normalise_code("currency"),
        "merchant": F.col("merchantID"),
        "operator": F.col("operatorID"),
        "type": F.col("transactionType"),
        "direct": F.col("isDirectPay"),
    }
    string_features = {
        name: coalesce(col.cast("string"), lit(""))
        for name, col in categorical_features.items()
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*numeric_features, *string_features],
        outputCol="features",
    )
    return hasher.transform(payments.withColumns(numeric_features | string_features))

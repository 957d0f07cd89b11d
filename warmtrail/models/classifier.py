"""Logistic regression on an array column ``inputs`` and a boolean ``label``."""

from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame


def fit_classifier(
    examples: DataFrame, width: int, penalty: float
) -> LogisticRegressionModel:
    """Fit an L2-regularized model to examples with ``width`` features.

    One all-zero example per class acts as a weak prior, so the fit is defined even when the input
    is empty or contains a single class.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {width}) AS inputs", "double(id) AS label"
    )
    training = examples.selectExpr("inputs", "double(label) AS label").union(prior)
    estimator = LogisticRegression(family="binomial", regParam=penalty, tol=1e-4)
    return estimator.fit(training.withColumn("features", array_to_vector("inputs")))


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``inputs`` with the predicted ``probability`` of the positive class."""
    predictions = model.transform(df.withColumn("features", array_to_vector("inputs")))
    output_cols = [name for name in df.columns if name != "inputs"]
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("probability")
    )


def quality(predictions: DataFrame) -> dict[str, Any]:
    """Compute evaluation metrics for ``probability`` on the rows with a non-null ``label``.

    The area under the ROC curve is None unless both classes are present.
    """
    labelled = predictions.filter("label IS NOT NULL").selectExpr(
        "double(label) AS label", "probability"
    )
    metrics = labelled.selectExpr(
        "count(*) AS labelled_rows",
        "avg(label) AS true_rate",
        "avg(probability) AS predicted_rate",
    ).first()
    auc = None
    if metrics.labelled_rows and 0 < metrics.true_rate < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    return {**metrics.asDict(), "area_under_roc": auc}

"""Segment clients by clustering their normalized interest profiles."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from warmtrail.functions.scores import log_scaled
from warmtrail.parameters import CATEGORY_COUNT


def build_interest_profiles(
    vectors: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Return ``client_id, profile`` with the category scores log-scaled and L2-normalized.

    Clients with no positive category score are dropped.
    """
    category_scores = f"slice(features, 2, {category_count})"
    scaled = vectors.filter(f"array_max({category_scores}) > 0").selectExpr(
        "client_id", f"{log_scaled(category_scores)} AS logs"
    )
    # VectorAssembler stores mostly-zero vectors sparsely, making each k-means iteration cheaper.
    stages = [
        VectorSizeHint(
            inputCol="logs", size=category_count, handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["logs"], outputCol="sparse"),
        Normalizer(inputCol="sparse", outputCol="profile"),
    ]
    profiles = PipelineModel(stages).transform(
        scaled.withColumn("logs", array_to_vector("logs"))
    )
    return profiles.select("client_id", "profile")


def fit_segments(profiles: DataFrame, k: int = 8, seed: int = 0) -> KMeansModel:
    """Fit a k-means model with ``k`` segments."""
    estimator = KMeans(
        k=k,
        seed=seed,
        maxIter=25,
        tol=2e-3,
        featuresCol="profile",
        predictionCol="segment",
    )
    return estimator.fit(profiles)


def assign_segments(profiles: DataFrame, model: KMeansModel) -> DataFrame:
    """Return ``client_id, segment``, assigning each profile to its nearest cluster (0-based)."""
    return model.transform(profiles).select("client_id", "segment")

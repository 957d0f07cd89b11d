"""ML queries over client scores and behaviour. Tests check model quality rather than exact rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warmtrail.models.behavior import compute_client_behavior, rank_anomalies
from warmtrail.models.page_categories import predict_page_categories
from warmtrail.plans import models as jobs
from warmtrail.queries.settings import PARAMETERS, Site

RECOMMENDATION_CUTOFF = date(2013, 9, 1)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into eight interest segments based on their archived scores."""
    site = Site(spark, data_dir)
    return jobs.train_segment_model(
        site.archived_vectors(), site.scratch("segments")
    ).table("segments")


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each archived score vector onto ten principal components, numbered from 1."""
    site = Site(spark, data_dir)
    output = jobs.fit_principal_components(
        site.archived_vectors(), site.scratch("components")
    )
    return (
        output.table("coordinates")
        .selectExpr("client_id", "posexplode(coordinates) AS (pos, value)")
        .selectExpr("client_id", "pos + 1 AS component", "value")
    )


def response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past campaigns and predict the response probability of each newer contact."""
    site = Site(spark, data_dir)
    output = jobs.train_propensity_model(
        site.contacts(),
        site.clients(),
        site.dictionary(),
        site.scratch("propensity"),
        PARAMETERS,
    )
    return output.table("predictions").select("contact_id", "client_id", "probability")


def fictive_client_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored client's fictive flag and the probability predicted from its behaviour."""
    site = Site(spark, data_dir)
    output = jobs.find_fictive_clients(
        site.clients(), site.dictionary(), site.scratch("fictive"), PARAMETERS
    )
    return output.table("predictions").withColumnRenamed("label", "is_fictive")


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five categories per client, excluding those browsed before the cutoff date."""
    site = Site(spark, data_dir)
    output = jobs.recommend_categories(
        site.clients(),
        site.dictionary(),
        site.scratch("recommendations"),
        RECOMMENDATION_CUTOFF,
    )
    return output.table("recommendations").drop("succeeded")


def page_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each page in the hit log that is missing from the main dictionary."""
    site = Site(spark, data_dir)
    return predict_page_categories(site.hits(), site.dictionary())


def unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all readable clients, likely bots or bad data first, with each one's anomaly reason."""
    site = Site(spark, data_dir)
    return rank_anomalies(
        compute_client_behavior(site.clients(), site.dictionary(), PARAMETERS)
    )

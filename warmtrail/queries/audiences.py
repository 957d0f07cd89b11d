"""Queries that select, size and compare audiences."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.analytics import attribution, audiences, campaigns, households
from warmtrail.operators.heat import compute_client_heat
from warmtrail.queries.settings import PARAMETERS, Site

SEED_CAMPAIGN = "renewal"


def top_clients_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients in each category by total view frequency."""
    return audiences.top_clients_per_category(Site(spark, data_dir).scores(), count=100)


def top_categories_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top three categories and their shares of total view frequency."""
    return audiences.top_categories_per_client(Site(spark, data_dir).scores(), count=3)


def heat_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by heat and split them into deciles for contact priority."""
    return audiences.heat_deciles(
        compute_client_heat(Site(spark, data_dir).clients(), PARAMETERS)
    )


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of clients by interest similarity to the renewal campaign's responders."""
    site = Site(spark, data_dir)
    return audiences.find_lookalikes(
        site.scores(), campaigns.get_responders(site.contacts(), SEED_CAMPAIGN)
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience size by category and client flags, including all subtotals."""
    site = Site(spark, data_dir)
    return audiences.category_reach(site.clients(), site.dictionary())


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap and lift for pairs of categories."""
    return audiences.category_affinity(Site(spark, data_dir).scores())


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rate and lift by campaign and heat band as of the send date."""
    site = Site(spark, data_dir)
    return campaigns.campaign_lift(site.contacts(), site.clients(), PARAMETERS)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute visits to messages from the prior seven days, with last-touch and linear models."""
    site = Site(spark, data_dir)
    return attribution.attribute_visits(site.contacts(), site.hits(), window_days=7)


def cookie_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into households, the connected components of the shared-cookie graph."""
    return households.cookie_households(Site(spark, data_dir).clients())

"""Queries on traffic over time and navigation paths through the site."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.analytics import sketches, traffic
from warmtrail.operators.hits import categorize_hits
from warmtrail.plans.output import new_output
from warmtrail.queries.settings import Site


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and rolling 7-day distinct client counts per category."""
    site = Site(spark, data_dir)
    return traffic.category_trend(site.hits(), site.dictionary())


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly client retention, with cohorts defined by the week of the first visit."""
    return traffic.visit_retention(Site(spark, data_dir).visits())


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category-to-category transitions within visits."""
    site = Site(spark, data_dir)
    return traffic.category_transitions(site.hits(), site.dictionary())


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of page-to-page transitions."""
    return traffic.page_importance(Site(spark, data_dir).hits(), iterations=20)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per category and day, then estimate weekly and overall reach from them."""
    site = Site(spark, data_dir)
    daily_sketches = sketches.daily_reach_sketches(
        categorize_hits(site.hits(), site.dictionary())
    )
    return sketches.estimate_reach(_persist_sketches(site, daily_sketches))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per category, then estimate pairwise audience overlap from them."""
    site = Site(spark, data_dir)
    category_sketches = sketches.audience_sketches(
        categorize_hits(site.hits(), site.dictionary())
    )
    return sketches.estimate_overlap(_persist_sketches(site, category_sketches))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages, clients and cookies that account for a large share of collected hits."""
    return sketches.heavy_hitters(
        Site(spark, data_dir).hits(), ["page", "client_id", "cookie"]
    )


def _persist_sketches(site: Site, sketch_df: DataFrame) -> DataFrame:
    with new_output(site.spark, site.scratch("sketches")) as output:
        output.write_table("sketches", sketch_df)
    return output.table("sketches")

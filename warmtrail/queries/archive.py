"""Queries on the archived score files of an earlier run."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.analytics import bundles, neighbors, slots
from warmtrail.operators.score_files import parse_score_lines
from warmtrail.parameters import CATEGORY_COUNT
from warmtrail.plans.scoring import check_score_files
from warmtrail.queries.settings import Site
from warmtrail.sources.text import read_lines


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and count score lines, returning each as a vector or flagged as malformed."""
    site = Site(spark, data_dir)
    archive_dir = site.archive_folder()
    check_score_files(spark, archive_dir, site.scratch("score-check"))
    return parse_score_lines(read_lines(spark, archive_dir)).selectExpr(
        "is_good",
        "client_id",
        "features[0] AS heat",
        f"slice(features, 2, {CATEGORY_COUNT}) AS slots",
        "IF(is_good, NULL, line) AS bad_line",
    )


def score_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's last valid score line as a typed vector."""
    return Site(spark, data_dir).archived_vectors()


def slot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each of the 101 feature slots."""
    return slots.slot_statistics(Site(spark, data_dir).archived_vectors())


def slot_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise slot correlations to find redundant features."""
    return slots.slot_correlation(Site(spark, data_dir).archived_vectors())


def approx_slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each slot's positive values."""
    return slots.slot_quantiles(Site(spark, data_dir).archived_vectors())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's current and archived scores."""
    site = Site(spark, data_dir)
    return slots.score_drift(site.archived_vectors(), site.scores())


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five categories browsed by the same clients."""
    return bundles.find_frequent_itemsets(Site(spark, data_dir).archived_vectors())


def approx_similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's five approximate nearest neighbors by interest similarity."""
    return neighbors.similar_clients(Site(spark, data_dir).archived_vectors(), count=5)

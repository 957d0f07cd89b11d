"""Propensity model that predicts campaign response from client scores."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from warmtrail.functions.scores import dense_slots
from warmtrail.models.classifier import fit_classifier

# Campaigns are feature-hashed into this many buckets, so the model can score unseen campaigns.
_CAMPAIGN_BUCKETS = 32

# Chosen by cross-validation within the training period.
_PENALTY = 0.1


def build_propensity_examples(
    contact_scores: DataFrame, category_count: int
) -> DataFrame:
    """Build the model ``inputs`` for each contact, with ``responded`` as the ``label``.

    Heat and browsing volume are log-scaled, and each category is encoded as the square root of its
    share, so that heavy visitors do not dominate the fit.
    """
    sqrt_shares = "transform(slots, total -> IF(total > 0, sqrt(total / volume), 0D))"
    bucket = f"pmod(hash(campaign), {_CAMPAIGN_BUCKETS})"
    campaign_one_hot = f"""array_repeat(0D, {bucket}), array(1D),
        array_repeat(0D, {_CAMPAIGN_BUCKETS - 1} - {bucket})"""
    volume = (
        "aggregate(map_values(totals), 0D, (sum, total) -> sum + greatest(total, 0))"
    )
    slots = dense_slots("totals", category_count)
    return contact_scores.selectExpr(
        "*", f"{slots} AS slots", f"{volume} AS volume"
    ).selectExpr(
        "contact_id",
        "client_id",
        "sent_on",
        "responded AS label",
        f"concat(array(ln(heat), log1p(volume)), {sqrt_shares}, {campaign_one_hot}) AS inputs",
    )


def fit_propensity(examples: DataFrame, category_count: int) -> LogisticRegressionModel:
    """Fit the propensity model to the labelled examples."""
    feature_count = 2 + category_count + _CAMPAIGN_BUCKETS
    return fit_classifier(examples.filter("label IS NOT NULL"), feature_count, _PENALTY)

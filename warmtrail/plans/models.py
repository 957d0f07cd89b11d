"""Jobs that train, save, apply and evaluate models."""

from dataclasses import asdict
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession

from warmtrail.functions.sql import literal
from warmtrail.models import behavior, components, propensity, recommendations, segments
from warmtrail.models.classifier import quality, with_probability
from warmtrail.operators.contacts import score_contacts
from warmtrail.parameters import CATEGORY_COUNT, ScoreParameters
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources import files
from warmtrail.sources.scratch import cached

MODEL = "model"
COMPONENTS = "components.json"


def train_segment_model(
    vectors: DataFrame, output_path: str, segment_count: int = 8
) -> JobOutput:
    """Train and save an interest clustering ``model``; write client assignments to ``segments``."""
    profiles = segments.build_interest_profiles(vectors)
    with new_output(vectors.sparkSession, output_path) as output, cached(profiles):
        if profiles.isEmpty():
            assignments = profiles.selectExpr("client_id", "int(NULL) AS segment")
        else:
            model = segments.fit_segments(profiles, segment_count)
            model.save(output.folder(MODEL))
            assignments = segments.assign_segments(profiles, model)
        output.report["clients"] = output.write_table("segments", assignments).count()
    return output


def load_segments(output_path: str) -> KMeansModel:
    """Load the model saved by :func:`train_segment_model`, to assign segments to new clients."""
    return KMeansModel.load(f"{output_path}/{MODEL}")


def fit_principal_components(
    vectors: DataFrame,
    output_path: str,
    component_count: int = 10,
    category_count: int = CATEGORY_COUNT,
) -> JobOutput:
    """Fit and save the leading principal components, and write each client's ``coordinates``."""
    spark = vectors.sparkSession
    with new_output(spark, output_path) as output, cached(vectors):
        pca_model = components.fit_components(vectors, component_count, category_count)
        files.write_json(spark, output.folder(COMPONENTS), asdict(pca_model))
        output.write_table("coordinates", components.project(vectors, pca_model))
        output.report["variances"] = pca_model.variances
    return output


def load_components(
    spark: SparkSession, output_path: str
) -> components.PrincipalComponents:
    """Load the means and axes saved by :func:`fit_principal_components`, to project new scores."""
    return components.PrincipalComponents(
        **files.read_json(spark, f"{output_path}/{COMPONENTS}")
    )


def train_propensity_model(
    contacts: DataFrame,
    clients: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    parameters: ScoreParameters,
) -> JobOutput:
    """Train on contacts sent before the as-of date, and write ``predictions`` for the rest.

    Predictions use the saved ``model``. The report contains its evaluation metrics on the held-out
    contacts with a known outcome.
    """
    scores = score_contacts(contacts, clients, dictionary, parameters)
    examples = propensity.build_propensity_examples(scores, parameters.category_count)
    train_filter = f"sent_on < {literal(parameters.as_of)}"
    with new_output(contacts.sparkSession, output_path) as output, cached(examples):
        model = propensity.fit_propensity(
            examples.filter(train_filter), parameters.category_count
        )
        model.save(output.folder(MODEL))
        saved_model = LogisticRegressionModel.load(output.folder(MODEL))
        predictions = with_probability(
            examples.filter(f"NOT {train_filter}"), saved_model
        )
        output.report.update(quality(output.write_table("predictions", predictions)))
    return output


def find_fictive_clients(
    clients: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    parameters: ScoreParameters,
) -> JobOutput:
    """Write held-out ``predictions`` of which clients are fictitious; report evaluation metrics."""
    with new_output(clients.sparkSession, output_path) as output:
        behavior_features = behavior.compute_client_behavior(
            clients, dictionary, parameters
        )
        predictions = behavior.predict_fictive(behavior_features)
        output.report.update(quality(output.write_table("predictions", predictions)))
    return output


def recommend_categories(
    clients: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    cutoff: date,
    category_count: int = CATEGORY_COUNT,
) -> JobOutput:
    """Train a recommender on the views before ``cutoff`` and write its ``recommendations``.

    The report counts the recommendations confirmed by later views, for both model and baseline.
    """
    interests = recommendations.split_interests(
        clients, dictionary, cutoff, category_count
    )
    with new_output(clients.sparkSession, output_path) as output, cached(interests):
        model, baseline = recommendations.fit_recommenders(interests, category_count)
        predictions = output.write_table(
            "recommendations", recommendations.recommend(interests, model)
        )
        output.report.update(
            model_successes=_count_successes(predictions),
            baseline_successes=_count_successes(
                recommendations.recommend(interests, baseline)
            ),
        )
    return output


def _count_successes(predictions: DataFrame) -> int:
    return predictions.filter("succeeded").count()

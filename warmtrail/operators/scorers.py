"""Apply custom scoring rules to the store or any other source of browsing activity."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, NumericType, StringType

from warmtrail.errors import SchemaError
from warmtrail.functions.scores import VISIT_AGE_EXPR, is_recent, score_vector
from warmtrail.functions.sql import columns, literal
from warmtrail.operators.entities import Source, from_activity, from_records, from_store
from warmtrail.operators.scoring import tally, with_vector
from warmtrail.parameters import CATEGORY_COUNT, ScoreParameters

Parameters = TypeVar("Parameters")


@dataclass(frozen=True)
class Scorer(Generic[Parameters]):
    """A scoring rule and the type of the parameters it takes.

    The rule receives the labelled activity of clients that passed validation, and the parameters.
    It returns one row per client, with only ``client_id`` and ``features``, a numeric array.
    """

    rule: Callable[[DataFrame, Parameters], DataFrame]
    parameter_type: type[Parameters]

    def score_source(
        self, source: Source, dictionary: DataFrame, parameters: Parameters
    ) -> DataFrame:
        """Apply the rule to any source from :mod:`~warmtrail.operators.entities`.

        Raises:
            TypeError: The parameters have the wrong type. Raised before any data is read.
            SchemaError: The rule's result is not an id and a numeric vector.
        """
        if not isinstance(parameters, self.parameter_type):
            raise TypeError(
                f"this scorer takes {self.parameter_type.__name__}, not {type(parameters).__name__}"
            )
        vectors = self.rule(source(dictionary), parameters)
        _validate_vector_schema(vectors)
        return vectors.selectExpr(
            "client_id", "CAST(features AS array<double>) AS features"
        )

    def score(
        self, cells: DataFrame, dictionary: DataFrame, parameters: Parameters
    ) -> DataFrame:
        """Apply the rule to the store."""
        return self.score_source(from_store(cells), dictionary, parameters)

    def score_records(
        self, records: DataFrame, dictionary: DataFrame, parameters: Parameters
    ) -> DataFrame:
        """Apply the rule to typed records. Records for the same client are scored together."""
        return self.score_source(from_records(records), dictionary, parameters)

    def score_activity(
        self, activity: DataFrame, dictionary: DataFrame, parameters: Parameters
    ) -> DataFrame:
        """Apply the rule to any :mod:`~warmtrail.operators.activity` with a ``client_id``."""
        return self.score_source(from_activity(activity), dictionary, parameters)


def _validate_vector_schema(result: DataFrame) -> None:
    types = {field.name: field.dataType for field in result.schema}
    if not (
        sorted(result.columns) == ["client_id", "features"]
        and isinstance(types["client_id"], StringType)
        and isinstance(types["features"], ArrayType)
        and isinstance(types["features"].elementType, NumericType)
    ):
        raise SchemaError(
            "a rule must return a string client_id and an array of numbers named features,"
            f" not {result.schema.simpleString()}"
        )


def standard_rule(activity: DataFrame, parameters: ScoreParameters) -> DataFrame:
    """Build each client's vector: heat, followed by the total view frequency of each category."""
    scores = tally(activity.selectExpr("*", *parameters.as_columns()), check_id=False)
    return with_vector(scores, parameters.category_count).select(
        "client_id", "features"
    )


@dataclass(frozen=True)
class FadingParameters:
    """Parameters for :func:`fading_rule`. Visits ``horizon`` or more days old have zero weight."""

    as_of: date
    horizon: int = 30
    category_count: int = CATEGORY_COUNT


def fading_rule(activity: DataFrame, parameters: FadingParameters) -> DataFrame:
    """Score with linear time decay, weighting each past visit by the horizon minus its age.

    The vector is the total visit weight, followed by the weighted view frequency of each category.
    """
    horizon = literal(parameters.horizon)
    category_count = parameters.category_count
    weight = f"IF({is_recent(horizon)}, bigint({horizon} - {VISIT_AGE_EXPR}), 0)"
    per_category = (
        activity.selectExpr("*", f"{literal(parameters.as_of)} AS as_of")
        .groupBy("client_id", "category")
        .agg(
            *columns(
                f"sum(IF(opens_visit, {weight}, 0)) AS weight",
                f"sum({weight} * freq) AS total",
            )
        )
    )
    entries = f"""collect_list(struct(category, total))
        FILTER (WHERE category BETWEEN 1 AND {category_count} AND total != 0)"""
    return (
        per_category.groupBy("client_id")
        .agg(
            *columns("sum(weight) AS weight", f"map_from_entries({entries}) AS totals")
        )
        .selectExpr(
            "client_id",
            f"{score_vector('weight', 'totals', category_count)} AS features",
        )
    )


STANDARD_SCORER = Scorer(standard_rule, ScoreParameters)
FADING_SCORER = Scorer(fading_rule, FadingParameters)

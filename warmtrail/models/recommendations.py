"""Recommend categories that a client has not browsed yet."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.activity import label_activity, unpack_activity
from warmtrail.operators.matrices import as_indicators, cooccurrence, symmetric_matrix
from warmtrail.operators.scoring import score_status

_RECOMMENDATIONS_SCHEMA = "client_id string, place int, category int, succeeded boolean"


@dataclass(frozen=True)
class Recommender:
    """Scores categories as ``seen @ weights + bias``, where ``seen`` flags viewed categories."""

    weights: np.ndarray
    bias: np.ndarray


def split_interests(
    clients: DataFrame, dictionary: DataFrame, cutoff: date, category_count: int
) -> DataFrame:
    """Return ``client_id, early, later``: categories viewed before and on or after ``cutoff``.

    Only scored clients with at least one ``early`` category are included.
    """
    agg_prefix = (
        f"collect_set(category) FILTER (WHERE category BETWEEN 1 AND {category_count}"
    )
    return (
        label_activity(unpack_activity(clients), dictionary)
        .groupBy("client_id")
        .agg(
            *columns(
                f"{score_status('min(fault)')} AS status",
                f"{agg_prefix} AND visit_date < {literal(cutoff)}) AS early",
                f"{agg_prefix} AND visit_date >= {literal(cutoff)}) AS later",
            )
        )
        .filter("status = 'scored' AND size(early) > 0")
        .drop("status")
    )


def fit_recommenders(
    interests: DataFrame, category_count: int
) -> tuple[Recommender, Recommender]:
    """Fit an EASE model and a popularity baseline to the ``early`` categories.

    EASE is the ridge regression of each category on all others (Steck, "Embarrassingly
    Shallow Autoencoders for Sparse Data", 2019), which needs only their co-occurrence counts.
    """
    pair_counts = cooccurrence(interests, "early", category_count).toArrow()
    gram_matrix = symmetric_matrix(pair_counts, "together", category_count, first=1)
    popularity = np.diag(gram_matrix)
    # Avoid np.linalg.inv: its threaded LU can deadlock in OpenBLAS after the fork that starts Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    precision = (
        eigenvectors / (eigenvalues + max(popularity.mean(), 1)) @ eigenvectors.T
    )
    weights = np.eye(category_count) - precision / np.diag(precision)
    model = Recommender(weights, bias=np.zeros(category_count))
    return model, Recommender(np.zeros_like(weights), bias=popularity)


def recommend(interests: DataFrame, recommender: Recommender, k: int = 5) -> DataFrame:
    """Return ``client_id, place, category, succeeded`` for each client's top-k unseen categories.

    Ties are broken by the lower category id. ``succeeded`` is true if the category is in ``later``.
    """
    category_count = len(recommender.bias)

    def recommend_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = as_indicators(batch["early"], category_count)
            scores = np.where(
                seen, -np.inf, seen @ recommender.weights + recommender.bias
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(~np.take_along_axis(seen, top_k, axis=1))
            category_idx = top_k[rows, ranks]
            yield pa.record_batch(
                {
                    "client_id": batch["client_id"].take(rows),
                    "place": (ranks + 1).astype(np.int32),
                    "category": (category_idx + 1).astype(np.int32),
                    "succeeded": as_indicators(batch["later"], category_count)[
                        rows, category_idx
                    ],
                }
            )

    return interests.mapInArrow(recommend_batches, _RECOMMENDATIONS_SCHEMA)

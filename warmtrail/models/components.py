"""Principal components of the log-scaled score vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.scores import log_scaled
from warmtrail.operators.matrices import (
    as_lists,
    as_matrix,
    covariance,
    symmetric_matrix,
)
from warmtrail.parameters import CATEGORY_COUNT


@dataclass(frozen=True)
class PrincipalComponents:
    """Feature means, and the principal axes with their variances in descending order."""

    means: list[float]
    axes: list[list[float]]
    variances: list[float]


def fit_components(
    vectors: DataFrame, k: int = 10, category_count: int = CATEGORY_COUNT
) -> PrincipalComponents:
    """Fit the top ``k`` components. Spark computes the covariance in one pass over the clients."""
    feature_count = category_count + 1
    cov_entries = covariance(vectors, log_scaled("features"), feature_count).toArrow()
    means = np.zeros(feature_count)
    means[cov_entries["a"].to_numpy()] = cov_entries["mean_a"].to_numpy()
    variances, axes = np.linalg.eigh(
        symmetric_matrix(cov_entries, "covariance", feature_count)
    )
    variances = variances[::-1][:k]
    axes = axes.T[::-1][:k]
    # Eigenvector signs are arbitrary, so normalize them to keep runs comparable.
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[
        :, np.newaxis
    ]
    return PrincipalComponents(means.tolist(), axes.tolist(), variances.tolist())


def project(vectors: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Project each client onto the principal axes, returning ``client_id, coordinates``."""
    means = np.array(components.means)
    axes = np.array(components.axes)

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = (as_matrix(batch["logs"], len(means)) - means) @ axes.T
            yield pa.record_batch(
                {"client_id": batch["client_id"], "coordinates": as_lists(coordinates)}
            )

    log_features = vectors.selectExpr("client_id", f"{log_scaled('features')} AS logs")
    return log_features.mapInArrow(
        project_batches, "client_id string, coordinates array<double>"
    )

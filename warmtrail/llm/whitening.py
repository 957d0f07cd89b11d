"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark aggregates the mean and then the covariance, producing one small matrix per task. The
components come from :mod:`.qdwh` and are broadcast, so vectors are never shuffled or collected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from warmtrail.functions.sql import columns
from warmtrail.llm.qdwh import compute_top_eigenpairs
from warmtrail.llm.vectors import IS_FINITE
from warmtrail.operators.matrices import (
    as_lists,
    as_matrix,
    covariance,
    symmetric_matrix,
)
from warmtrail.sources import files

# Eigenvalues below this fraction of the largest are dominated by rounding error.
_MIN_VARIANCE = 1e-11

_COMPONENTS_SCHEMA = "component int, variance double, direction array<double>"
_TOTALS_FILE = "_totals.json"


@dataclass(frozen=True)
class VectorMean:
    """The mean of ``count`` vectors, stored as ``sums``. Integer sums are exact at any size."""

    count: int
    sums: tuple[int | float, ...]

    def subtract_from(self, vectors: pa.Array) -> np.ndarray:
        """Centre the vectors, subtracting the mean's integer part first to preserve precision."""
        quotients, remainders = zip(*(divmod(total, self.count) for total in self.sums))
        return (
            as_matrix(vectors, len(self.sums))
            - np.array(quotients)
            - np.array(remainders) / self.count
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    Attributes:
        components: Unit eigenvectors of the covariance, as columns in descending eigenvalue order.
        variances: The corresponding eigenvalues.
        total_variance: The trace of the covariance.
    """

    centre: VectorMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.centre.sums)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame, component_count: int | None = None
) -> WhiteningModel:
    """Fit the top ``component_count`` components (all by default) to the valid vectors.

    A vector is valid if it has no null or non-finite elements and has the most common nonzero
    length, with ties broken by the greater length. Rows are not deduplicated, regardless of id.
    The fit uses the population covariance. Other columns are ignored.

    Zero-variance directions cannot be whitened and are dropped, so empty input or identical vectors
    yield no components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    lengths = embeddings.filter(IS_FINITE).selectExpr("size(embedding) AS length")
    counts = lengths.filter("length > 0").groupBy("length").count()
    if (
        dimensions := counts.selectExpr("max(struct(count, length)).length").first()[0]
    ) is None:
        return WhiteningModel(VectorMean(0, ()), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = _filter_valid_vectors(embeddings, dimensions).select("embedding")
    centre = _compute_mean(vectors)
    products = vectors.mapInArrow(
        partial(_sum_centred_products, centre=centre), "a int, b int, total double"
    )
    cov_entries = products.groupBy("a", "b").agg(
        *columns(f"sum(total) / {centre.count} AS mean")
    )
    cov = symmetric_matrix(cov_entries.toArrow(), "mean", dimensions)
    variances, components = compute_top_eigenpairs(cov, component_count or dimensions)
    nonzero = variances > variances[0] * _MIN_VARIANCE
    return WhiteningModel(
        centre, components[:, nonzero], variances[nonzero], float(np.trace(cov))
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id, embedding, whitened`` per valid vector, with one coordinate per component.

    Rows are transformed without a shuffle, including those with null or duplicate ids. Vectors that
    would be invalid for the fit are dropped. Empty input returns no rows. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(embeddings, model.dimensions)
    if not len(model.variances):
        return vectors.selectExpr("*", "CAST(array() AS array<double>) AS whitened")
    # Small enough to broadcast: at most one value per pair of dimensions.
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(batch: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        whitening_matrix = local_model.components / np.sqrt(local_model.variances)
        return as_lists(local_model.centre.subtract_from(batch) @ whitening_matrix)

    return vectors.withColumn(
        "whitened", arrow_udf(whiten_batch, "array<double>")("embedding")
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix.

    Returns 0 if the model has no components.
    """
    if not (rank := len(model.variances)):
        return 0.0
    cov_entries = covariance(whitened, "whitened", rank).toArrow()
    return float(
        np.abs(symmetric_matrix(cov_entries, "covariance", rank) - np.eye(rank)).max()
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model to a new directory so later jobs can whiten vectors into the same space.

    The directory is readable as a Parquet table of ``component`` (1-based), ``variance`` and
    ``direction``. Fails if ``path`` already exists.
    """
    eigenpairs = zip(model.variances.tolist(), model.components.T.tolist())
    rows = [
        (component_id, *pair) for component_id, pair in enumerate(eigenpairs, start=1)
    ]
    with files.staged_folder(spark, path) as staging_dir:
        spark.createDataFrame(rows, _COMPONENTS_SCHEMA).write.parquet(staging_dir)
        totals = asdict(model.centre) | {"variance": model.total_variance}
        files.write_json(spark, f"{staging_dir}/{_TOTALS_FILE}", totals)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`, with no loss of precision."""
    totals = files.read_json(spark, f"{path}/{_TOTALS_FILE}")
    centre = VectorMean(totals["count"], tuple(totals["sums"]))
    rows = sorted(spark.read.schema(_COMPONENTS_SCHEMA).parquet(path).collect())
    directions = np.array([row.direction for row in rows]).reshape(
        len(rows), len(centre.sums)
    )
    variances = np.array([row.variance for row in rows])
    return WhiteningModel(centre, directions.T, variances, totals["variance"])


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    has_valid_length = f"size(embedding) = {dimensions}" if dimensions else "false"
    return embeddings.select("vec_id", "embedding").filter(
        f"{has_valid_length} AND {IS_FINITE}"
    )


def _compute_mean(vectors: DataFrame) -> VectorMean:
    is_integer = vectors.dtypes[0][1].endswith("int>")
    sum_expr = f"sum(CAST(entry AS {'decimal(28)' if is_integer else 'double'}))"
    entries = vectors.selectExpr("posexplode(embedding) AS (place, entry)")
    dimension_totals = entries.groupBy("place").agg(*columns("count(*)", sum_expr))
    _, counts, sums = zip(*sorted(dimension_totals.collect()))
    return VectorMean(counts[0], tuple(map(int if is_integer else float, sums)))


def _sum_centred_products(
    batches: Iterable[pa.RecordBatch], centre: VectorMean
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle (``a <= b``) of one partition's centred scatter matrix."""
    dimensions = len(centre.sums)
    scatter = np.zeros((dimensions, dimensions))
    for batch in batches:
        centred = centre.subtract_from(batch["embedding"])
        scatter += centred.T @ centred
    a, b = (indices.astype(np.int32) for indices in np.triu_indices(dimensions))
    yield pa.record_batch({"a": a, "b": b, "total": scatter[a, b]})

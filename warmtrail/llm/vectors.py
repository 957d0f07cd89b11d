"""Vector validation and quantisation for the embedding operators.

An embedding is a row with a ``vec_id`` and a numeric ``embedding`` array. The operators select only
those two columns to avoid column name collisions.
"""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql
from warmtrail.sources.scratch import as_table

# A null element makes this null. Unlike a per-element lambda, array_contains supports codegen.
IS_FINITE: Sql = " AND ".join(
    f"NOT array_contains(CAST(embedding AS array<double>), double('{non_finite}'))"
    for non_finite in ("NaN", "Infinity", "-Infinity")
)


def quantise_embeddings(
    embeddings: DataFrame, scale: int, offset: int = 0
) -> DataFrame:
    """Return ``vec_id, embedding`` with each element quantised to ``floor(scale * x) + offset``.

    Null vectors and vectors with a null or non-finite element are dropped. All other rows are kept,
    regardless of vector length. Scaled values are clamped to +/-2**62.

    The result is materialized because the operators read it several times.
    """
    quantised = f"greatest(least(floor({scale} * double(entry)), {2**62}), {-(2**62)}) + {offset}"
    vectors = embeddings.filter(IS_FINITE).selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantised}) AS embedding"
    )
    return as_table(vectors, "integer-vectors")

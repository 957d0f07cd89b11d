"""Mix sources to target weights using entropy balancing.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all sampling rates that meet
each source's target word count, those with the lowest relative entropy to a uniform rate of 1 are
``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts minimize the
convex dual of that problem. Long documents are therefore affected most: they are the first to be
repeated when a source is upsampled and the first to be dropped when it is downsampled.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.llm.rows import WORD_PATTERN, repeat_rows, row_key, resample_documents
from warmtrail.operators.joins import lookup_join, estimate_broadcast_bytes
from warmtrail.operators.ordering import with_global_row_number
from warmtrail.sources.scratch import as_table

Weights = Mapping[str | None, float] | Sequence[float]

# Non-null join key that sorts the null source last.
_SOURCE_KEY_EXPR = "coalesce('+' || source, '-')"

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
_DOCUMENTS_PER_BUCKET = 1000

# A tilt at which every sampling rate underflows to zero.
_LOG_ZERO = -1000.0


def plan_mix(
    documents: DataFrame, weights: Weights, scale: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each document's sampling plan as ``doc_id, size, source_size, target, rate, copies``.

    Sizes are word counts. A budget of ``scale`` times the total word count is split across sources
    by weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed. ``copies`` is ``rate`` rounded up or down to keep the source's word count close
    to its target. The result is independent of row order and partitioning.

    A null source is treated as a regular source. Null or blank texts have size 0 and are never
    sampled. Documents are never split, so a source can miss its target by part of a very long one.
    Every input row produces an output row, even with a null or duplicate id; copies are divided
    evenly among duplicate rows. Empty input returns no rows. Other columns only seed the rounding.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights assigned round-robin to the sources in code point order, null source last.
    """
    expanded = repeat_rows(
        _compute_copy_counts(documents, weights, scale, max_copies), "repeats"
    )
    copies_expr = "(copies + repeat) DIV repeats AS copies"
    return expanded.selectExpr(
        "doc_id", "size", "source_size", "target", "rate", copies_expr
    )


def mix_sources(
    documents: DataFrame, weights: Weights, scale: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample the documents according to :func:`plan_mix`, preserving all columns."""
    copy_counts = _compute_copy_counts(documents, weights, scale, max_copies)
    return resample_documents(documents, copy_counts)


def _compute_copy_counts(
    documents: DataFrame, weights: Weights, scale: float, max_copies: int
) -> DataFrame:
    """Return one row per distinct document with its input ``repeats`` and total ``copies``."""
    doc_sizes = documents.selectExpr(
        f"{row_key(documents)} AS row_key",
        "doc_id",
        f"{_SOURCE_KEY_EXPR} AS source_key",
        f"bigint(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)})) AS size",
    )
    doc_sizes = as_table(
        doc_sizes.groupBy(*doc_sizes.columns).agg(*columns("count(*) AS repeats")),
        "sizes",
    )
    size_counts = doc_sizes.groupBy("source_key", "size").agg(
        *columns("count(*) AS documents", "sum(size * repeats) AS words")
    )
    size_counts = as_table(size_counts, "size-counts")
    bucket_count_expr = f"ceil(sum(documents) / {_DOCUMENTS_PER_BUCKET}) AS lots"
    sources = size_counts.groupBy("source_key").agg(
        *columns("sum(words) AS source_size", bucket_count_expr)
    )
    targets = _with_target_word_counts(
        as_table(_with_weights(sources, weights), "sources"), scale, max_copies
    )
    tilts = _solve_tilts(size_counts, targets, max_copies)

    with_rates = lookup_join(doc_sizes, tilts, ["source_key"], "inner").selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        f"IF(size > 0, {_sampling_rate(max_copies)}, 0D) AS rate",
        "pmod(xxhash64(row_key), lots) AS lot",
        "shiftrightunsigned(xxhash64(1, row_key), 11) / pow(2, 53) AS draw",
    )
    schema = with_rates.selectExpr("*", "0L AS copies").schema.toNullable()
    return with_rates.groupBy("source_key", "lot").applyInArrow(
        _round_sampling_rates, schema
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weight_lookup = source_weights.selectExpr(
            f"{_SOURCE_KEY_EXPR} AS source_key", "weight"
        )
        return sources.join(weight_lookup, "source_key", "left").fillna({"weight": 0.0})
    weight_literals = ", ".join(literal(float(weight)) for weight in weights)
    numbered, _ = with_global_row_number(sources, "source_key")
    weight = f"array({weight_literals})[int((place - 1) % {len(weights)})] AS weight"
    return numbered.selectExpr("* EXCEPT (place)", weight)


def _with_target_word_counts(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no new source hits its cap."""
    cap_expr = f"double(source_size) * {max_copies}"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap_expr} <= weight * {literal(words_per_weight)}"
        remaining_words = f"sum(source_size) * {literal(float(scale))} - sum(IF({is_capped}, {cap_expr}, 0))"
        uncapped_weight = f"sum(IF({is_capped}, 0, weight))"
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining_words}, {uncapped_weight})"
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            target_expr = (
                f"least({cap_expr}, weight * {literal(words_per_weight)}) AS target"
            )
            return sources.selectExpr("* EXCEPT (weight)", target_expr)
        words_per_weight = next_words_per_weight


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method on the dual.

    Each iteration aggregates the gradient and the diagonal Hessian over the size counts of all
    sources. Falls back to bisection if a Newton step would leave the bracketing interval.
    """
    max_tilt = literal(math.log(max_copies) + 1)
    min_tilt = literal(_LOG_ZERO)
    initial_tilt = f"""CASE WHEN target >= source_size * {max_copies} THEN {max_tilt}
                     WHEN target = 0 THEN {min_tilt} ELSE 0D END"""
    state = targets.selectExpr(
        "*", f"{initial_tilt} AS tilt", f"{min_tilt} AS low", f"{max_tilt} AS high"
    )
    state_bytes = estimate_broadcast_bytes(state)
    rate_expr = _sampling_rate(max_copies)
    agg_exprs = columns(
        f"sum(words * {rate_expr}) - target AS gradient",
        f"sum(IF(tilt * size <= ln({max_copies}), words * {rate_expr} * size, 0)) AS hessian",
    )
    for _ in range(_MAX_ITERATIONS):
        with_tilts = lookup_join(
            size_counts, state, ["source_key"], "inner", state_bytes
        )
        derivatives = with_tilts.groupBy(*state.columns).agg(*agg_exprs)
        bracketed = derivatives.selectExpr(
            *targets.columns,
            "tilt",
            "tilt - try_divide(gradient, hessian) AS newton",
            "IF(gradient < 0, tilt, low) AS low",
            "IF(gradient > 0, tilt, high) AS high",
            f"abs(gradient) <= greatest(0.01, target * {literal(_TOLERANCE)}) AS is_solved",
        )
        next_tilt = """CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton
                          ELSE (low + high) / 2 END AS tilt"""
        state = as_table(
            bracketed.selectExpr("* EXCEPT (tilt, newton)", next_tilt), "tilts"
        )
        if not state.filter("NOT is_solved").count():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(
        f"the source targets were not met in {_MAX_ITERATIONS} Newton steps"
    )


def _sampling_rate(max_copies: int) -> Sql:
    return f"least(exp(tilt * size), {max_copies})"


def _round_sampling_rates(lot: pa.Table) -> pa.Table:
    """Round rates stochastically, longest documents first, so shorter ones offset the error."""
    lot = lot.sort_by([("size", "descending"), ("row_key", "ascending")])
    sizes = lot["size"].to_numpy()
    draws = lot["draw"].to_numpy()
    probabilities, copies = np.modf(lot["rate"].to_numpy() * lot["repeats"].to_numpy())
    indices = np.flatnonzero(probabilities)
    word_budget = expected_words = float((probabilities * sizes).sum())
    remaining_words = int(sizes[indices].sum())
    for index, size, probability, draw in zip(
        indices, sizes[indices], probabilities[indices], draws[indices]
    ):
        remaining_words -= size
        overshoot = size - word_budget
        shortfall = word_budget - remaining_words
        if overshoot > 0 or shortfall > 0:
            round_up = shortfall > overshoot
        else:
            round_up = draw < probability + (word_budget - expected_words) / size
        copies[index] += round_up
        word_budget -= size * round_up
        expected_words -= size * probability
    return lot.append_column("copies", pa.array(copies.astype(np.int64)))

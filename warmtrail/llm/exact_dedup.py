"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries identify frequent digests (heavy hitters). The row to keep for each is
computed exactly and broadcast, so their duplicates are resolved map-side. Only the remaining
digests are shuffled, and none of those is frequent enough to overload a task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.llm.rows import (
    WHITESPACE_PATTERN,
    ID_SORT_KEY,
    row_key,
    resample_documents,
)
from warmtrail.session import get_shuffle_partitions
from warmtrail.sources.scratch import as_table

_DIGEST_EXPR = f"unhex(sha2(regexp_replace(coalesce(text, ''), {literal(WHITESPACE_PATTERN)}, ''), 256)) AS digest"
_MIN_COUNTERS = 1024


def find_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for every document.

    Texts are duplicates if they match after removing ASCII whitespace; ``digest`` is the SHA-256 of
    that normalized text. Each group keeps the text with the most code points, breaking ties by
    smallest id (nulls last). If rows still tie, exactly one is kept.

    Null text is treated as empty, and long texts are hashed without truncation. Empty input returns
    no rows. Other columns are ignored.

    Args:
        counters: The Misra-Gries summary size and the maximum number of rows to broadcast. A digest
            is frequent if it occurs in more than ``1 / (counters + 1)`` of the rows. Defaults to
            the number of shuffle partitions or 1024, whichever is larger.
    """
    resolved = _resolve_duplicates(documents, "monotonically_increasing_id()", counters)
    return resolved.selectExpr(
        "rank.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "rank = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns.

    Duplicates are resolved on digests alone; see :func:`.rows.resample_documents` for their removal.
    """
    duplicates = _resolve_duplicates(documents, row_key(documents), counters).filter(
        "group_size > 1"
    )
    counts = columns("count(*) AS repeats", "bigint(any(rank = winner)) AS copies")
    return resample_documents(
        documents, duplicates.groupBy(expr("rank.tie AS row_key")).agg(*counts)
    )


def aggregate_frequent_digests(
    ranked: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return ``digest, group_size, winner`` for each frequent digest.

    ``winner`` is the group's lowest ``rank``. Counts are exact, with at most ``counters`` rows.
    """
    counters = counters or max(
        get_shuffle_partitions(ranked.sparkSession), _MIN_COUNTERS
    )
    build_summary = partial(_misra_gries, counters=counters)
    summaries = ranked.select("digest").mapInArrow(
        build_summary, "digest binary, count bigint"
    )
    merged = summaries.groupBy("digest").agg(*columns("sum(count) AS count"))
    # Frequent digests exceed the same share in the summaries, and at most `counters` digests can.
    threshold = merged.selectExpr(f"sum(count) / {counters + 1}").scalar()
    candidates = broadcast(merged.filter(col("count") > threshold))
    candidate_stats = (
        ranked.join(candidates, "digest", "semi")
        .groupBy("digest")
        .agg(*columns("count(*) AS group_size", "min(rank) AS winner"))
    )
    return as_table(
        candidate_stats.filter(f"group_size > {ranked.count() // (counters + 1)}"),
        "winners",
    )


def _resolve_duplicates(
    documents: DataFrame, tiebreaker: Sql, counters: int | None
) -> DataFrame:
    """Return each row's ``digest`` and ``rank``, with its group's ``group_size`` and ``winner``."""
    ranked = as_table(
        documents.selectExpr(_DIGEST_EXPR, _rank_expr(tiebreaker)), "digests"
    )
    frequent_digests = broadcast(aggregate_frequent_digests(ranked, counters))
    window = "OVER (PARTITION BY digest)"
    infrequent_rows = ranked.join(frequent_digests, "digest", "anti").selectExpr(
        "*", f"count(*) {window} AS group_size", f"min(rank) {window} AS winner"
    )
    return ranked.join(frequent_digests, "digest").unionByName(infrequent_rows)


def _rank_expr(tiebreaker: Sql) -> Sql:
    return f"struct(-length(coalesce(text, '')) AS shortness, {ID_SORT_KEY}, {tiebreaker} AS tie) AS rank"


def _misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a partition: merge each batch, then decrement until at most ``counters`` remain."""
    summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "count": np.ones(len(batch), np.int64)}
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": totals["digest"], "count": counts}).filter(
            counts > 0
        )
    yield from summary.to_batches()

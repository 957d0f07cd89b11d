"""Incrementally update the visit and traffic tables from the live hit stream.

There is no watermark: late hits are always counted, and redelivered hits are counted only once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.hits import VISIT_KEY, visit_hits
from warmtrail.sources.scratch import cached, checkpoint
from warmtrail.sources.tables import KeyedTable
from warmtrail.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    flag_dedup_candidates,
    start,
    upsert_batch,
)

_VISITS_SCHEMA = (
    "client_id string, cookie string, visit_date date, hit_count bigint, page_count bigint,"
    " is_verified boolean"
)
_TRAFFIC_SCHEMA = "hit_date date, hit_hour int, category string, hit_count bigint, verified_count bigint"
_TRAFFIC_KEY = ("hit_date", "hit_hour", "category")


def live_visits(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_visits`."""
    return KeyedTable(spark, f"{output_path}/visits", _VISITS_SCHEMA, VISIT_KEY)


def stream_visits(
    hits: DataFrame, output_path: str, options: StreamOptions | None = None
) -> StreamingQuery:
    """Maintain each visit's hit count, distinct page count and verification status.

    Each hit expands into two fact rows, one keyed by hit ID and one by visit and page. Facts are
    deduplicated and then counted, so no state entry holds a set that grows with the visit.
    """
    # Length prefixes prevent key collisions between (visit, page) pairs. The date comes first so
    # that each day's entries are contiguous in the state store.
    page_key = """concat_ws(':', string(visit_date), string(length(client_id)),
        string(length(cookie)), client_id, cookie, page)"""
    flagged_hits = flag_dedup_candidates(
        visit_hits(hits).select(*VISIT_KEY, "hit_id", "page", "is_verified"),
        {"may_add_hit": ["hit_id"], "may_add_page": [*VISIT_KEY, "page"]},
    )
    facts = flagged_hits.selectExpr(
        *VISIT_KEY,
        f"""stack(2,
            IF(may_add_hit, string(hit_id), NULL), true, is_verified IS TRUE,
            IF(may_add_page, {page_key}, NULL), false, false) AS (fact, is_hit, is_verified)""",
    )
    visits = (
        facts.filter("fact IS NOT NULL")
        .dropDuplicates(["fact"])
        .groupBy(*VISIT_KEY)
        .agg(
            *columns(
                "count_if(is_hit) AS hit_count",
                "count_if(NOT is_hit) AS page_count",
                "any(is_verified) AS is_verified",
            )
        )
    )
    table = live_visits(hits.sparkSession, output_path)
    return start(
        visits, partial(upsert_batch, table), output_path, options, [table.compact]
    )


def live_traffic(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_traffic`."""
    return KeyedTable(spark, f"{output_path}/traffic", _TRAFFIC_SCHEMA, _TRAFFIC_KEY)


def stream_traffic(
    hits: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Count hits per hour and dictionary category; uncategorized pages count as ``unmapped``.

    New hits are aggregated by hour and page before the dictionary join, so a hot key such as the
    home page contributes one row per hour. The dictionary is read once, when the stream starts.
    """
    table, dictionary = live_traffic(hits.sparkSession, output_path), checkpoint(
        dictionary
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = columns(
            "count(*) AS hit_count", "count_if(is_verified) AS verified_count"
        )
        with cached(
            batch_df.groupBy("hit_date", "hit_hour", "page").agg(*counts)
        ) as page_counts:
            # This action evaluates the batch, which commits its state even on a replay.
            min_date = page_counts.selectExpr("min(hit_date)").first()[0]
            if min_date is not None:
                existing = table.read().filter(f"hit_date >= {literal(min_date)}")
                table.upsert(
                    _increment_counts(with_category(page_counts, dictionary), existing),
                    batch_id,
                )

    hits_with_hour = hits.selectExpr(
        "hit_id",
        "date(hit_time) AS hit_date",
        "hour(hit_time) AS hit_hour",
        "page",
        "is_verified",
    )
    unique_hits = deduplicate_stream(hits_with_hour, ["hit_id"])
    return start(unique_hits, handle_batch, output_path, options, [table.compact])


def _increment_counts(page_counts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return updated totals for the hours and categories present in ``page_counts``."""
    category_expr = "coalesce(string(category), 'unmapped') AS category"
    deltas = page_counts.selectExpr(
        "* EXCEPT (page, category)", category_expr, "true AS is_raised"
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in ("hit_count", "verified_count"))
    return (
        deltas.unionByName(existing, allowMissingColumns=True)
        .groupBy(*_TRAFFIC_KEY)
        .agg(*columns(*sum_exprs, "any(is_raised) AS is_raised"))
        .filter("is_raised")
        .drop("is_raised")
    )

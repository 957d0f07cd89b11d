"""Build visits, scores and browsing paths from the collector's flat hit log.

Rows with the same ``hit_id`` are duplicates, so ``distinct()`` on the ID and the few columns
a step needs is enough to deduplicate redelivered hits.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from warmtrail.formats import (
    CATCH_ALL_CLIENT,
    STORED_DATE_FORMAT,
    STORED_VIEWS,
    STORED_VISITS,
)
from warmtrail.functions.sql import Sql, columns, contains_any, literal
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.joins import lookup_join
from warmtrail.operators.ordering import adjacent_pairs
from warmtrail.operators.scoring import score_flat
from warmtrail.operators.skew import aggregate_with_skew_handling
from warmtrail.parameters import CATEGORY_COUNT, ScoreParameters
from warmtrail.sources.scratch import checkpoint

VISIT_KEY = ("client_id", "cookie", "visit_date")
IS_COMPLETE = "client_id IS NOT NULL AND cookie IS NOT NULL AND page IS NOT NULL"

_PACKED_VIEW = STORED_VIEWS.join_fields(
    page="page", category_id="category_id", freq="freq"
)

# Hit time in whole epoch seconds, independent of the session time zone.
_HIT_EPOCH_SECONDS = """(unix_date(date(hit_time)) * 86400L
    + hour(hit_time) * 3600 + minute(hit_time) * 60 + second(hit_time))"""

# A signed-in hit as a struct that sorts by time, then ID. Null for anonymous hits.
_SIGNED_IN_HIT = "IF(client_id IS NULL, NULL, struct(hit_time, hit_id, client_id))"


def visit_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a client, cookie and page, and add their ``visit_date``."""
    return hits.filter(IS_COMPLETE).selectExpr("*", "date(hit_time) AS visit_date")


def with_arrival_delay(hits: DataFrame) -> DataFrame:
    """Deduplicate hits and add ``visit_date`` and the exact arrival ``delay`` in seconds."""
    deduplicated = hits.drop("is_verified", "category_id").distinct()
    delay = "CAST(received_at - hit_time AS decimal(20, 6)) AS delay"
    return deduplicated.selectExpr(
        "* EXCEPT (received_at)", "date(hit_time) AS visit_date", delay
    )


def categorize_hits(
    hits: DataFrame, dictionary: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Return ``hit_id, client_id, hit_date, category`` for known clients and valid categories."""
    return (
        with_category(hits.filter("client_id IS NOT NULL"), dictionary)
        .filter(f"category BETWEEN 1 AND {category_count}")
        .selectExpr("hit_id", "client_id", "date(hit_time) AS hit_date", "category")
    )


def validate_hits(hits: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for hits that cannot be stored in a history, or null if valid."""
    separators = STORED_VISITS.separators
    reason = f"""CASE
        WHEN client_id IS NULL THEN 'null_client_id'
        WHEN cookie IS NULL THEN 'null_cookie'
        WHEN page IS NULL THEN 'null_page'
        WHEN {contains_any('cookie', separators)} THEN 'separator'
        WHEN {contains_any('page', separators)} THEN 'separator' END"""
    return hits.selectExpr("*", f"{reason} AS reason")


def pack_visits(validated_hits: DataFrame) -> DataFrame:
    """Aggregate hits that passed :func:`validate_hits` into visits ``packed`` in storage format.

    Hits are pre-aggregated by page, so each visit collects only one entry per distinct page,
    which is all its packed string needs.
    """
    hits = _filter_valid_hits(validated_hits)
    return aggregate_with_skew_handling(
        hits, VISIT_KEY, lambda df: pack_views(_count_views(df))
    )


def aggregate_visit_views(
    validated_hits: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Aggregate hits that passed :func:`validate_hits` into one row per visit and page.

    Each row has the view's ``category_id`` and ``freq``, and whether any hit ``is_verified``.
    Passing a ``sample`` of ``validated_hits`` avoids an extra scan; see
    :func:`.skew.aggregate_with_skew_handling`.
    """
    valid_sample = None if sample is None else _filter_valid_hits(sample)
    return aggregate_with_skew_handling(
        _filter_valid_hits(validated_hits), VISIT_KEY, _count_views, valid_sample
    )


def pack_views(views: DataFrame) -> DataFrame:
    """Encode :func:`aggregate_visit_views` rows as ``packed`` visits, with views sorted by page."""
    sorted_views = (
        f"sort_array(collect_list(struct(page, {_PACKED_VIEW} AS text))).text"
    )
    visits = views.groupBy(*VISIT_KEY).agg(
        *columns(
            "any(is_verified) AS is_verified",
            "sum(freq) AS hit_count",
            f"array_join({sorted_views}, {literal(STORED_VIEWS.list_separator)}) AS views",
        )
    )
    return visits.selectExpr("* EXCEPT (views)", f"{_packed_visit('views')} AS packed")


def compute_packed_sizes(views: DataFrame) -> DataFrame:
    """Compute each visit's :func:`pack_views` size as ``packed_bytes`` without collecting views."""
    visits = views.groupBy(*VISIT_KEY).agg(
        *columns(
            "any(is_verified) AS is_verified",
            f"sum(octet_length({_PACKED_VIEW}) + 1) - 1 AS view_bytes",
        )
    )
    size = f"octet_length({_packed_visit(literal(''))}) + view_bytes AS packed_bytes"
    return visits.selectExpr(*VISIT_KEY, size)


def score_hits(
    hits: DataFrame, dictionary: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Compute ``client_id, heat, totals`` directly from hits, for clients of any size.

    Hits on unmapped pages count towards visits but not category totals.
    """
    scores = score_hits_with_unused_counts(hits, dictionary, parameters)
    return scores.filter("client_id IS NOT NULL").drop("unused_hits")


def score_hits_with_unused_counts(
    hits: DataFrame, dictionary: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Like :func:`score_hits`, but also count each client's unmapped hits as ``unused_hits``.

    Incomplete hits are counted in the same pass, as ``unused_hits`` under a null ``client_id``.
    """
    unused_category = parameters.category_count + 1

    def score(labelled_hits: DataFrame) -> DataFrame:
        # Split each hit into a visit row and a page view row to deduplicate them independently.
        facts = labelled_hits.selectExpr(
            "client_id",
            """stack(2,
                cookie, visit_date, NULL, NULL, NULL,
                NULL, NULL, hit_id, category, 1) AS (cookie, visit_date, hit_id, category, freq)""",
        )
        return score_flat(
            facts.distinct(), replace(parameters, category_count=unused_category)
        )

    is_used = f"{IS_COMPLETE} AND category IS NOT NULL"
    labelled_hits = with_category(hits, dictionary).selectExpr(
        f"IF({IS_COMPLETE}, client_id, NULL) AS client_id",
        "cookie",
        "date(hit_time) AS visit_date",
        "hit_id",
        f"IF({is_used}, nullif(category, {unused_category}), {unused_category}) AS category",
    )
    return aggregate_with_skew_handling(labelled_hits, ["client_id"], score).selectExpr(
        "client_id",
        "heat",
        f"map_filter(totals, (slot, total) -> slot != {unused_category}) AS totals",
        f"coalesce(totals[{unused_category}], 0) AS unused_hits",
    )


def moves(hits: DataFrame, value_col: str) -> DataFrame:
    """Return ``source, target`` pairs of ``value_col`` for consecutive hits within each visit."""
    return adjacent_pairs(
        visit_hits(hits),
        VISIT_KEY,
        ("hit_time", "hit_id"),
        _HIT_EPOCH_SECONDS,
        value_col,
    )


def attribute_anonymous_hits(hits: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Attribute each anonymous hit to its cookie's latest signed-in hit at or before that time.

    Returns ``hit_id, source_hit_id, client_id``; the last two are null if there is no match.

    Each cookie's hits are partitioned into time slices to spread hot cookies across tasks.
    Only slices containing an anonymous hit are scanned.
    """
    sliced_hits = hits.selectExpr(
        "cookie",
        f"{_HIT_EPOCH_SECONDS} DIV {slice_seconds} AS slice",
        "hit_time",
        "hit_id",
        f"IF(client_id = {literal(CATCH_ALL_CLIENT)}, NULL, client_id) AS client_id",
    )
    tracked_hits = sliced_hits.filter("cookie != ''")
    # The default window frame includes ties, so signed-in hits with the same timestamp count.
    source = f"max({_SIGNED_IN_HIT}) OVER (PARTITION BY cookie, slice ORDER BY hit_time) AS source"
    attributed_hits = (
        tracked_hits.filter("client_id IS NULL")
        .unionByName(_find_attribution_candidates(tracked_hits))
        .distinct()
        .selectExpr("hit_id", "client_id", source)
        .filter("client_id IS NULL")
        .selectExpr("hit_id", "source.hit_id AS source_hit_id", "source.client_id")
    )
    untracked_hits = sliced_hits.filter(
        "client_id IS NULL AND coalesce(cookie, '') = ''"
    ).select("hit_id")
    return attributed_hits.unionByName(
        untracked_hits.distinct(), allowMissingColumns=True
    )


def _find_attribution_candidates(tracked_hits: DataFrame) -> DataFrame:
    """For each slice with an anonymous hit, return its signed-in hits and the latest prior one."""
    preceding_window = "PARTITION BY cookie ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slices = checkpoint(
        tracked_hits.groupBy("cookie", "slice")
        .agg(
            *columns(
                f"max({_SIGNED_IN_HIT}) AS latest",
                "any(client_id IS NULL) AS has_anonymous",
            )
        )
        .selectExpr("*", f"max(latest) OVER ({preceding_window}) AS carried")
        .filter("has_anonymous AND coalesce(latest, carried) IS NOT NULL")
    )
    mixed_slices = slices.filter("latest IS NOT NULL").select("cookie", "slice")
    same_slice_hits = lookup_join(
        tracked_hits.filter("client_id IS NOT NULL"),
        mixed_slices,
        ["cookie", "slice"],
        "semi",
    )
    preceding_hits = slices.filter("carried IS NOT NULL").select(
        "cookie", "slice", "carried.*"
    )
    return same_slice_hits.unionByName(preceding_hits)


def _filter_valid_hits(validated_hits: DataFrame) -> DataFrame:
    valid_hits = visit_hits(validated_hits.filter("reason IS NULL"))
    return valid_hits.select("hit_id", *VISIT_KEY, "page", "category_id", "is_verified")


def _count_views(hits: DataFrame) -> DataFrame:
    return (
        hits.distinct()
        .groupBy(*VISIT_KEY, "page")
        .agg(
            *columns(
                "coalesce(max(category_id), 0) AS category_id",
                "count(*) AS freq",
                "any(is_verified IS TRUE) AS is_verified",
            )
        )
    )


def _packed_visit(views: Sql) -> Sql:
    formatted_date = f"date_format(visit_date, '{STORED_DATE_FORMAT}')"
    return STORED_VISITS.join_fields(
        cookie="cookie", date=formatted_date, is_verified="is_verified", views=views
    )

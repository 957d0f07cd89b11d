"""Merge recovered visits back into the current client histories."""

from pyspark.sql import DataFrame

from warmtrail import schemas
from warmtrail.formats import STORED_VISITS
from warmtrail.functions.parsing import parse_date
from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.operators.appending import CELL_LIMIT_BYTES
from warmtrail.operators.clients import stored_histories
from warmtrail.operators.hits import VISIT_KEY
from warmtrail.operators.joins import lookup_join, prefilter_by_keys
from warmtrail.sources.scratch import as_table

IS_WRITTEN: Sql = "status IN ('restored', 'rebuilt')"
STATUSES = ("restored", "rebuilt", "unchanged", "too_long", "unknown")


def validate_recovered(visits: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each row of :func:`.recovery.find_lost_visits`, null if valid.

    The reason is ``null_value``, ``bad_history``, or ``other_visit`` if ``packed`` contains a visit
    whose cookie or date does not match the row.
    """
    schemas.require_columns(visits, schemas.RECOVERED_VISITS)
    has_null = " OR ".join(
        f"{name} IS NULL" for name in (*VISIT_KEY, "last_version", "packed")
    )
    visit_texts = STORED_VISITS.split_records("packed")
    # A trailing separator is only safe at the end of a history, and more visits will be appended.
    has_empty_tail = (
        f"packed = '' OR endswith(packed, {literal(STORED_VISITS.list_separator)})"
    )
    matches_key = f"{_extract_cookie('_text')} = cookie AND {_extract_visit_date('_text')} <=> visit_date"
    reason = f"""CASE
        WHEN {has_null} THEN 'null_value'
        WHEN NOT {STORED_VISITS.is_well_formed('packed')} OR {has_empty_tail} THEN 'bad_history'
        WHEN NOT forall({visit_texts}, _text -> {matches_key}) THEN 'other_visit' END"""
    return visits.drop("reason").selectExpr("*", f"{reason} AS reason")


def restore_histories(
    cells: DataFrame, visits: DataFrame, cell_limit: int = CELL_LIMIT_BYTES
) -> DataFrame:
    """Return ``client_id, status, restored_visits, history`` per client in validated ``visits``.

    Recovered visits are appended after the retained ones, ordered by date and then cookie. They are
    deduplicated per cookie and date by highest ``last_version``, with ties broken by greatest text.

    =============  ==========================================================================
    ``restored``   The history is well-formed. Its visits are kept and missing ones are added.
    ``rebuilt``    The history is null or malformed, so all recovered visits are added. Intact
                   visits for other cookies or dates are kept, as they may be newer than any
                   readable version.
    ``unchanged``  All recovered visits are already present, so restoring is idempotent.
    ``too_long``   The result would exceed ``cell_limit`` bytes.
    ``unknown``    The client has no stored history. Erased clients are never recreated.
    =============  ==========================================================================

    Only the first two statuses have a ``history`` and non-zero ``restored_visits``. Sizes are summed
    before any text is collected, so no group exceeds the limit, however many visits were lost.
    """
    latest_packed = "max(struct(last_version, packed)).packed AS packed"
    recovered = as_table(
        visits.groupBy(*VISIT_KEY).agg(*columns(latest_packed)), "offered-visits"
    )
    stored = as_table(_join_stored_histories(cells, recovered), "stored-histories")
    segments = as_table(_build_history_segments(stored, recovered), "history-pieces")
    statuses = as_table(
        _compute_restore_status(stored, segments, cell_limit), "verdicts"
    )

    skipped_clients = statuses.filter(f"NOT {IS_WRITTEN}").select("client_id")
    sorted_segments = "sort_array(collect_list(struct(place IS NULL, place, visit_date, cookie, packed)))"
    histories = (
        lookup_join(segments, skipped_clients, ["client_id"], "anti")
        .groupBy("client_id")
        .agg(
            *columns(
                f"{STORED_VISITS.join_records(f'{sorted_segments}.packed')} AS history"
            )
        )
    )
    return statuses.join(histories, "client_id", "left")


def _join_stored_histories(cells: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return one row per client in ``recovered``. ``is_sound`` is null if it is not in the store."""
    clients = as_table(recovered.select("client_id").distinct(), "clients")
    is_well_formed = (
        f"coalesce({STORED_VISITS.is_well_formed('history')}, false) AS is_sound"
    )
    stored = stored_histories(
        prefilter_by_keys(cells, clients.toDF("row_key"))
    ).selectExpr("*", is_well_formed)
    return clients.join(stored, "client_id", "left")


def _build_history_segments(stored: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the ``packed`` segments of each new history. Only existing visits have a ``place``."""
    explode_visits = (
        f"posexplode({STORED_VISITS.split_records('history')}) AS (place, packed)"
    )
    existing = (
        stored.selectExpr("client_id", "is_sound", explode_visits)
        .filter(
            f"is_sound OR packed != '' AND {STORED_VISITS.is_well_formed('packed')}"
        )
        .selectExpr(
            "*",
            f"{_extract_cookie('packed')} AS cookie",
            f"{_extract_visit_date('packed')} AS visit_date",
        )
    )
    valid = existing.filter("is_sound")
    salvaged = existing.filter("NOT is_sound")
    retained = valid.unionByName(
        salvaged.join(recovered, list(VISIT_KEY), "anti")
    ).drop("is_sound")
    return retained.unionByName(
        recovered.join(valid, list(VISIT_KEY), "anti"), allowMissingColumns=True
    )


def _compute_restore_status(
    stored: DataFrame, segments: DataFrame, cell_limit: int
) -> DataFrame:
    """Compute each client's status from sizes alone, counting one separator between segments."""
    new_visit_count = f"sum(size({STORED_VISITS.split_records('packed')})) FILTER (WHERE place IS NULL) AS new"
    size_bytes = "sum(octet_length(packed) + 1) - 1 AS size"
    totals = segments.groupBy("client_id").agg(*columns(new_visit_count, size_bytes))
    status = f"""CASE
        WHEN is_sound IS NULL THEN 'unknown'
        WHEN new IS NULL THEN 'unchanged'
        WHEN size > {cell_limit} THEN 'too_long'
        WHEN is_sound THEN 'restored'
        ELSE 'rebuilt' END"""
    with_status = stored.join(totals, "client_id", "left").selectExpr(
        "*", f"{status} AS status"
    )
    return with_status.selectExpr(
        "client_id", "status", f"IF({IS_WRITTEN}, new, 0) AS restored_visits"
    )


def _extract_cookie(visit: Sql) -> Sql:
    return STORED_VISITS.field_text(STORED_VISITS.split_fields(visit), "cookie")


def _extract_visit_date(visit: Sql) -> Sql:
    return parse_date(
        STORED_VISITS.field_text(STORED_VISITS.split_fields(visit), "date")
    )

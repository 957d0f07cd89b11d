"""Repair malformed stored histories and expire old visits.

Both operators return only the histories they change. Retained visits keep their order and, unless
a view is dropped, their original text.
"""

from datetime import date

from pyspark.sql import DataFrame

from warmtrail.formats import STORED_VIEWS, STORED_VISITS
from warmtrail.functions.parsing import parse_date, parse_flag
from warmtrail.functions.sql import Sql, literal

# Splits a history into visits, each an array of raw field strings.
_SPLIT_VISITS = f"""transform({STORED_VISITS.split_records('history')},
    visit -> {STORED_VISITS.split_fields('visit')})"""


def repair_histories(histories: DataFrame) -> DataFrame:
    """Drop malformed visits and views; return ``client_id, dropped_visits, dropped_views, history``.

    A single malformed view prevents a client from being scored. This drops exactly what
    :func:`~warmtrail.operators.faults.find_history_errors` reports: visits with the wrong fields,
    an invalid flag or an invalid date, and malformed views in the remaining visits.
    """
    is_valid = f"""{STORED_VISITS.has_all_fields('parts')}
        AND {parse_flag(_extract_visit_field('is_verified'))} IS NOT NULL
        AND {parse_date(_extract_visit_field('date'))} IS NOT NULL"""
    views = STORED_VIEWS.split_records(_extract_visit_field("views"))
    valid_views = (
        f"filter({views}, view -> view != '' AND {STORED_VIEWS.is_well_formed('view')})"
    )
    all_views_valid = STORED_VIEWS.is_well_formed(_extract_visit_field("views"))

    has_invalid_date = f"exists({_SPLIT_VISITS}, parts -> {parse_date(_extract_visit_field('date'))} IS NULL)"
    malformed = (
        histories.filter(
            f"NOT {STORED_VISITS.is_well_formed('history')} OR {has_invalid_date}"
        )
        .selectExpr("client_id", f"{_SPLIT_VISITS} AS visits")
        .selectExpr("*", f"filter(visits, parts -> {is_valid}) AS kept")
    )
    other_fields = f"slice(parts, 1, {len(STORED_VISITS.fields) - 1})"
    packed_views = f"array_join({valid_views}, {literal(STORED_VIEWS.list_separator)})"
    repaired_visit = (
        f"IF({all_views_valid}, parts, array_append({other_fields}, {packed_views}))"
    )
    dropped_view_count = f"size({views}) - size({valid_views})"
    return malformed.selectExpr(
        "client_id",
        "size(visits) - size(kept) AS dropped_visits",
        f"aggregate(kept, 0, (total, parts) -> total + {dropped_view_count}) AS dropped_views",
        f"{_serialize_visits(f'transform(kept, parts -> {repaired_visit})')} AS history",
    )


def expire_visits(clients: DataFrame, cutoff_date: date) -> DataFrame:
    """Drop visits before ``cutoff_date`` from readable histories.

    Returns ``client_id, expired_visits, history``. This enforces a retention period and frees space
    in cells at their size limit. Visits with an invalid date are kept, as their age is unknown.
    """
    is_expired = (
        f"({parse_date(_extract_visit_field('date'))} < {literal(cutoff_date)})"
    )
    return (
        clients.selectExpr("client_id", f"{_SPLIT_VISITS} AS visits")
        .selectExpr("*", f"filter(visits, parts -> {is_expired} IS NOT TRUE) AS kept")
        .filter("size(kept) < size(visits)")
        .selectExpr(
            "client_id",
            "size(visits) - size(kept) AS expired_visits",
            f"{_serialize_visits('kept')} AS history",
        )
    )


def _extract_visit_field(name: str) -> Sql:
    return STORED_VISITS.field_text("parts", name)


def _serialize_visits(visits: Sql) -> Sql:
    """Serialize visits, each an array of fields, into a history string."""
    visit = f"array_join(parts, {literal(STORED_VISITS.field_separator)})"
    visit_texts = f"transform({visits}, parts -> {visit})"
    return f"array_join({visit_texts}, {literal(STORED_VISITS.list_separator)})"

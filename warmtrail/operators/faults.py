"""Locate validation errors in stored histories so that they can be repaired."""

from pyspark.sql import DataFrame

from warmtrail.formats import STORED_VIEWS, STORED_VISITS
from warmtrail.functions.parsing import parse_date, parse_flag, parse_integer
from warmtrail.functions.sql import Sql

# Sentinel view position for visit-level errors.
WHOLE_VISIT = -1


def find_history_errors(histories: DataFrame) -> DataFrame:
    """Return one row per error in a packed ``history``: ``client_id, visit_pos, view_pos, fault``.

    A visit or view with the wrong number of fields reports only ``visit_fields`` or
    ``view_fields``. Others may report ``bad_flag``, ``bad_date``, ``bad_category`` and ``bad_freq``.
    """
    views = _explode_invalid_views(_validate_visits(histories))

    def build_visit_check(error_code: str, condition: Sql) -> Sql:
        error_struct = (
            f"named_struct('view_pos', {WHOLE_VISIT}, 'fault', '{error_code}')"
        )
        return f"IF(coalesce(view_pos, 0) = 0 AND {condition}, {error_struct}, NULL)"

    def build_view_check(error_code: str, condition: Sql) -> Sql:
        error_struct = f"named_struct('view_pos', view_pos, 'fault', '{error_code}')"
        return f"IF(view_pos IS NOT NULL AND {condition}, {error_struct}, NULL)"

    def is_invalid_integer(field: str) -> Sql:
        return f"{has_all_fields} AND {parse_integer(STORED_VIEWS.field_text('parts', field))} IS NULL"

    has_all_fields = STORED_VIEWS.has_all_fields("parts")
    checks = [
        build_visit_check("visit_fields", "NOT has_fields"),
        build_visit_check("bad_flag", "has_fields AND NOT has_flag"),
        build_visit_check("bad_date", "has_fields AND NOT has_date"),
        build_view_check("view_fields", f"NOT {has_all_fields}"),
        build_view_check("bad_category", is_invalid_integer("category_id")),
        build_view_check("bad_freq", is_invalid_integer("freq")),
    ]
    results = views.selectExpr(
        "client_id", "visit_pos", f"inline(array({', '.join(checks)}))"
    )
    return results.filter("fault IS NOT NULL")


def _validate_visits(histories: DataFrame) -> DataFrame:
    """Return validation flags per visit. ``faulty_views`` holds its view list if malformed."""
    flag, date, views = (
        STORED_VISITS.field_text("parts", name)
        for name in ("is_verified", "date", "views")
    )
    return (
        histories.selectExpr(
            "client_id",
            f"posexplode({STORED_VISITS.split_records('history')}) AS (visit_pos, visit)",
        )
        .selectExpr(
            "client_id", "visit_pos", f"{STORED_VISITS.split_fields('visit')} AS parts"
        )
        .selectExpr(
            "client_id",
            "visit_pos",
            f"{STORED_VISITS.has_all_fields('parts')} AS has_fields",
            f"{parse_flag(flag)} IS NOT NULL AS has_flag",
            f"{parse_date(date)} IS NOT NULL AS has_date",
            f"IF({STORED_VIEWS.is_well_formed(views)}, NULL, {views}) AS faulty_views",
        )
    )


def _explode_invalid_views(visits: DataFrame) -> DataFrame:
    """Explode malformed view lists and split views into ``parts``; other visits keep one row."""
    views = f"IF(has_fields, {STORED_VIEWS.split_records('faulty_views')}, NULL)"
    return visits.selectExpr(
        "*", f"posexplode_outer({views}) AS (view_pos, view)"
    ).selectExpr("*", f"{STORED_VIEWS.split_fields('view')} AS parts")

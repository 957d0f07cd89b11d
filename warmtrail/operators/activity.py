"""Activity: the common flat schema used to score every source of browsing data.

There is one row per view, per visit without views and per client without visits, so a single
aggregation covers all visits and clients.

=============  ===================================================================
defect         Why the client is unreadable, if detected on this row; else null.
opens_visit    True on exactly one row of each visit.
date           The visit's date as stored; ``visit_date`` is the parsed date or null.
page, freq     The view, or null on a row without one.
=============  ===================================================================

:func:`label_activity` adds ``category``, ``fault`` and ``detail``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail import schemas
from warmtrail.formats import STORED_VISITS
from warmtrail.functions.layout import Layout
from warmtrail.functions.parsing import parse_date
from warmtrail.functions.sql import Sql
from warmtrail.operators.clients import unpack_views
from warmtrail.operators.dictionary import with_category


class ValidationRule(NamedTuple):
    """A condition that excludes a client from scoring, and the detail to report on a match."""

    status: str
    test: Sql
    detail: Sql


# Ordered by descending severity. The `fault` column is an index into this tuple.
VALIDATION_RULES = (
    ValidationRule("unreadable", "defect IS NOT NULL", detail="defect"),
    ValidationRule("bad_date", "opens_visit AND visit_date IS NULL", detail="date"),
    ValidationRule(
        "unknown_page", "page IS NOT NULL AND category IS NULL", detail="page"
    ),
)

_OPENS_VISIT = "visit_pos IS NOT NULL AND coalesce(view_pos, 0) = 0 AS opens_visit"


def unpack_activity(clients: DataFrame, layout: Layout = STORED_VISITS) -> DataFrame:
    """Explode a well-formed, packed ``history`` into activity rows."""
    views = unpack_views(clients, layout, keep_empty=True)
    return views.selectExpr("*", _OPENS_VISIT, "string(NULL) AS defect")


def unpack_stored_activity(clients: DataFrame) -> DataFrame:
    """Return activity for :func:`~warmtrail.operators.clients.stored_clients`, readable or not."""
    with_defects = clients.selectExpr(
        "* EXCEPT (history, status)",
        "IF(status = 'ok', NULL, status) AS defect",
        "IF(status = 'ok', history, NULL) AS history",
    )
    return unpack_views(with_defects, keep_empty=True).selectExpr("*", _OPENS_VISIT)


def flatten_nested_activity(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten typed ``visits`` to activity. A null list, element, page or frequency is a defect."""
    schemas.require_columns(records, schemas.SCORABLE_RECORDS)
    flagged = records.selectExpr(*keys, "visits", "visits IS NOT NULL AS has_list")
    visits = flagged.selectExpr(
        "*", "posexplode_outer(visits) AS (visit_pos, visit)"
    ).selectExpr(
        *keys,
        "visit_pos",
        "has_list AND (visit_pos IS NULL OR visit.views IS NOT NULL) AS has_lists",
        "visit.date",
        f"{parse_date('visit.date')} AS visit_date",
        "visit.views",
    )
    has_view = "view.page IS NOT NULL AND view.freq IS NOT NULL"
    return visits.selectExpr(
        "*", "posexplode_outer(views) AS (view_pos, view)"
    ).selectExpr(
        *keys,
        f"IF(has_lists AND (view_pos IS NULL OR {has_view}), NULL, 'null_value') AS defect",
        _OPENS_VISIT,
        "date",
        "visit_date",
        "view.page",
        "view.freq",
    )


def label_activity(
    activity: DataFrame,
    dictionary: DataFrame,
    per: Sequence[str] = (),
    sample_by: str | None = "client_id",
) -> DataFrame:
    """Add each view's dictionary ``category``, and the row's ``fault`` with its ``detail``.

    If the dictionary is too large to broadcast, hot pages are detected from a sample of clients,
    so the store is still shuffled and unpacked only once. This assumes each client fits in a cell.
    For clients of unbounded size, set ``sample_by`` to None to count all views.
    """
    fault_cases = " ".join(
        f"WHEN {rule.test} THEN {rank}" for rank, rule in enumerate(VALIDATION_RULES)
    )
    detail_cases = " ".join(
        f"WHEN {rule.test} THEN {rule.detail}" for rule in VALIDATION_RULES
    )
    return with_category(activity, dictionary, per, sample_by=sample_by).selectExpr(
        "*", f"CASE {fault_cases} END AS fault", f"CASE {detail_cases} END AS detail"
    )


def label_flat_activity(df: DataFrame) -> DataFrame:
    """Build labelled activity from separate visit and view rows, without assembling a history.

    Each row has a ``client_id``. A row with a ``visit_date`` is a visit; any other row represents
    ``freq`` page views in a ``category``.
    """
    return df.selectExpr(
        "*",
        "visit_date IS NOT NULL AS opens_visit",
        "int(NULL) AS fault",
        "string(NULL) AS detail",
    )

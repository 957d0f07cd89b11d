"""Merge newly collected visits into stored histories."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail.formats import CLIENT_CELLS, HISTORY_CELL, STORED_VISITS
from warmtrail.functions.sql import columns, literal
from warmtrail.operators.cells import is_cell, to_cells
from warmtrail.operators.clients import stored_clients, unpack_visits
from warmtrail.operators.hits import VISIT_KEY, pack_views, compute_packed_sizes
from warmtrail.operators.joins import lookup_join, prefilter_by_keys
from warmtrail.sources.scratch import as_table

CELL_LIMIT_BYTES = 524_288

_SEPARATOR = literal(STORED_VISITS.list_separator)

# Total bytes that visits add to a history, including one leading separator per visit.
_VISIT_BYTES = "sum(packed_bytes + 1)"

_STATUS = """CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN is_readable IS NULL THEN 'inserted'
    WHEN added_visits IS NULL THEN 'unchanged'
    ELSE 'appended' END"""


class MergeResult(NamedTuple):
    """The result of :func:`merge_visits`.

    Attributes:
        histories: ``client_id, status, added_visits, history`` for each client with a new visit.
            The status is ``inserted``, ``appended`` or ``unchanged`` on success. For rejected
            clients it is ``unreadable`` or ``too_long``, and the last two columns are null.
        refused_views: All views of the rejected visits, with that status as their ``reason``.
            They are left unpacked because a rejected visit can be arbitrarily large.
    """

    histories: DataFrame
    refused_views: DataFrame


def merge_visits(
    cells: DataFrame, views: DataFrame, cell_limit: int = CELL_LIMIT_BYTES
) -> MergeResult:
    """Append visits from :func:`.hits.aggregate_visit_views` to histories, by date then cookie.

    Visits whose cookie and date are already stored are skipped, so the merge is idempotent. Cells
    of clients without incoming visits are filtered out before the store is shuffled.

    The size of each new history is computed from its views before any text is collected. Visits
    are packed only for clients that stay within ``cell_limit`` bytes, which bounds the group size.
    """
    views = as_table(views, "new-views")
    visits = as_table(compute_packed_sizes(views), "new-visits")
    stored = as_table(_get_stored_histories(cells, visits), "stored-histories")
    existing_keys = unpack_visits(stored.select("client_id", "history")).select(
        *VISIT_KEY
    )
    duplicates = as_table(
        visits.join(existing_keys, list(VISIT_KEY), "semi"), "repeats"
    )
    rejected_clients = as_table(
        _find_rejected_clients(stored, duplicates, cell_limit), "refusals"
    )

    new_views = lookup_join(views, duplicates.select(*VISIT_KEY), VISIT_KEY, "anti")
    validated_views = lookup_join(new_views, rejected_clients, ["client_id"])
    packed = pack_views(
        validated_views.filter("reason IS NULL").repartition("client_id")
    )
    sorted_visits = (
        "sort_array(collect_list(struct(visit_date, cookie, packed))).packed AS added"
    )
    additions = packed.groupBy("client_id").agg(
        *columns("count(*) AS added_visits", sorted_visits)
    )
    histories = (
        stored.join(additions, "client_id", "left")
        .join(rejected_clients, "client_id", "left")
        .selectExpr(
            "client_id",
            f"{_STATUS} AS status",
            "IF(reason IS NULL, coalesce(added_visits, 0), NULL) AS added_visits",
            f"IF(reason IS NULL, concat_ws({_SEPARATOR}, history, added), NULL) AS history",
        )
    )
    return MergeResult(histories, validated_views.filter("reason IS NOT NULL"))


def histories_to_cells(histories: DataFrame, version: int) -> DataFrame:
    """Convert changed histories to cells. New clients are flagged as non-fictive and valid."""
    changed = histories.filter("status IN ('appended', 'inserted')").selectExpr(
        "*",
        "IF(status = 'inserted', false, NULL) AS is_fictive",
        "IF(status = 'inserted', true, NULL) AS is_valid",
    )
    cells = to_cells(changed, "client_id", CLIENT_CELLS, version)
    return cells.filter(f"value IS NOT NULL OR ({is_cell(HISTORY_CELL)})")


def _get_stored_histories(cells: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per client in ``visits``, with a null ``is_readable`` if not yet stored.

    ``most_bytes`` is the size of the history if all its ``visits`` were added. The first visit of
    a history needs no separator.
    """
    trimmed = f"nullif(trim(TRAILING {_SEPARATOR} FROM history), '')"
    totals = visits.groupBy("client_id").agg(*columns(f"{_VISIT_BYTES} AS visit_bytes"))
    visitors = as_table(totals.filter("client_id IS NOT NULL"), "visitors")
    stored = stored_clients(
        prefilter_by_keys(cells, visitors.selectExpr("client_id AS row_key"))
    )
    histories = visitors.join(stored, "client_id", "left").selectExpr(
        "client_id",
        "visit_bytes",
        "status = 'ok' AS is_readable",
        f"IF(status = 'ok', {trimmed}, NULL) AS history",
    )
    max_bytes_expr = (
        "coalesce(octet_length(history), -1) + coalesce(visit_bytes, 0) AS most_bytes"
    )
    return histories.selectExpr("* EXCEPT (visit_bytes)", max_bytes_expr)


def _find_rejected_clients(
    stored: DataFrame, duplicates: DataFrame, cell_limit: int
) -> DataFrame:
    """Return ``client_id, reason`` for unreadable or oversized clients, without packing visits."""
    skipped = duplicates.groupBy("client_id").agg(
        *columns(f"{_VISIT_BYTES} AS skipped_bytes")
    )
    candidates = stored.filter(f"NOT is_readable OR most_bytes > {cell_limit}")
    return (
        candidates.join(skipped, "client_id", "left")
        .filter(
            f"NOT is_readable OR most_bytes - coalesce(skipped_bytes, 0) > {cell_limit}"
        )
        .selectExpr(
            "client_id", "IF(NOT is_readable, 'unreadable', 'too_long') AS reason"
        )
    )

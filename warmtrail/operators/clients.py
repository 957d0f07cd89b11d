"""Convert clients between stored cells, typed nested records, and flat visits and views."""

from pyspark.sql import DataFrame

from warmtrail import schemas
from warmtrail.formats import CLIENT_CELLS, HISTORY_CELL, STORED_VISITS
from warmtrail.functions.layout import Layout
from warmtrail.functions.parsing import FLAG_PATTERN, parse_date
from warmtrail.functions.sql import matches
from warmtrail.operators.cells import from_cells, is_cell, to_cells
from warmtrail.operators.packed import decode_column, unpack

_STATUS = f"""CASE
    WHEN is_fictive IS NULL OR is_valid IS NULL OR history IS NULL THEN 'missing_cell'
    WHEN NOT {matches('is_fictive', FLAG_PATTERN)} THEN 'bad_flag'
    WHEN NOT {matches('is_valid', FLAG_PATTERN)} THEN 'bad_flag'
    WHEN NOT {STORED_VISITS.is_well_formed('history')} THEN 'bad_history'
    ELSE 'ok' END"""


def stored_clients(cells: DataFrame) -> DataFrame:
    """Return one row per stored client, with the latest raw values of its three cells.

    ``status`` is ``ok``, or the reason the client is unreadable: ``missing_cell``, ``bad_flag`` or
    ``bad_history``. The result is partitioned by ``client_id``, which unpacking preserves, so
    downstream aggregations by client need no further shuffle.
    """
    return from_cells(cells, "client_id", CLIENT_CELLS).selectExpr(
        "*", f"{_STATUS} AS status"
    )


def stored_histories(cells: DataFrame) -> DataFrame:
    """Return the latest raw history per client as ``client_id, history``, ignoring other cells."""
    return from_cells(cells.filter(is_cell(HISTORY_CELL)), "client_id", [HISTORY_CELL])


def filter_readable(clients: DataFrame) -> DataFrame:
    """Filter :func:`stored_clients` to readable clients, with typed flags and a packed history."""
    return clients.filter("status = 'ok'").selectExpr(
        "client_id",
        "try_cast(is_fictive AS boolean) AS is_fictive",
        "try_cast(is_valid AS boolean) AS is_valid",
        "history",
    )


def get_readable_clients(cells: DataFrame) -> DataFrame:
    """Return the readable clients in the store."""
    return filter_readable(stored_clients(cells))


def decode_clients(clients: DataFrame) -> DataFrame:
    """Decode readable histories to typed ``visits``. Dates stay strings to round-trip exactly."""
    return decode_column(clients, "history", STORED_VISITS, "visits")


def unpack_visits(
    clients: DataFrame, layout: Layout = STORED_VISITS, keep_empty: bool = False
) -> DataFrame:
    """Explode a well-formed ``history`` into visits; ``visit_date`` is null for an invalid date."""
    visits = unpack(clients, "history", layout, "visit_pos", keep_empty)
    return visits.selectExpr("*", f"{parse_date('date')} AS visit_date")


def unpack_views(
    clients: DataFrame, layout: Layout = STORED_VISITS, keep_empty: bool = False
) -> DataFrame:
    """Explode a well-formed ``history`` into one row per view, with the fields of its visit."""
    visits = unpack_visits(clients, layout, keep_empty)
    return unpack(visits, "views", layout.fields["views"], "view_pos", keep_empty)


def flatten_visits(records: DataFrame) -> DataFrame:
    """Explode typed ``visits`` into rows, skipping nulls but preserving original positions."""
    return _flatten(records, "visits", "visit_pos")


def flatten_views(records: DataFrame) -> DataFrame:
    """Explode typed ``visits`` into one row per view, with the fields of its visit."""
    return _flatten(flatten_visits(records), "views", "view_pos")


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``reason`` why a record cannot be stored: ``null_value``, ``separator``, or null."""
    schemas.require_columns(records, f"{schemas.CLIENTS}, version bigint")
    has_null = (
        "client_id IS NULL OR is_fictive IS NULL OR is_valid IS NULL OR version IS NULL"
    )
    reason = f"IF({has_null}, 'null_value', {STORED_VISITS.encoding_fault('visits')})"
    return records.selectExpr("*", f"{reason} AS reason")


def records_to_cells(validated_records: DataFrame) -> DataFrame:
    """Convert each record that passed :func:`validate_records` to three cells at its version."""
    packed = validated_records.filter("reason IS NULL").selectExpr(
        "client_id",
        "is_fictive",
        "is_valid",
        f"{STORED_VISITS.encode('visits')} AS history",
        "version",
    )
    return to_cells(packed, "client_id", CLIENT_CELLS, "version")


def _flatten(df: DataFrame, column: str, position_column: str) -> DataFrame:
    return (
        df.selectExpr(
            f"* EXCEPT ({column})",
            f"posexplode({column}) AS ({position_column}, _element)",
        )
        .filter("_element IS NOT NULL")
        .selectExpr("* EXCEPT (_element)", "_element.*")
    )

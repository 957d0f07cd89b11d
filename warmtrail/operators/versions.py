"""Derive the change history of cells from their versions in the store."""

from pyspark.sql import DataFrame

from warmtrail.formats import VALID_CELL, CellMapping
from warmtrail.functions.parsing import parse_flag
from warmtrail.functions.sql import columns, identifier
from warmtrail.operators.cells import (
    CELL_KEY,
    LATEST_VERSIONED_VALUE,
    VERSION_KEY,
    is_cell,
)
from warmtrail.operators.joins import lookup_join
from warmtrail.operators.skew import split_hot

HOUR_MILLIS = 3_600_000


def deduplicate_versions(cells: DataFrame, horizon: int | None = None) -> DataFrame:
    """Return one row per cell version, keeping the greatest value; null sorts lowest.

    Of a cell's versions at or before ``horizon``, only the latest is kept. That is enough to
    reconstruct the cell's value at the horizon or any later time.
    """
    if horizon is None:
        deduplicated = cells.groupBy(*VERSION_KEY).agg(*columns("max(value) AS value"))
        return deduplicated.select(*CELL_KEY, "value", "version")
    clamped = cells.selectExpr("*", f"greatest(version, {horizon}L) AS seen_from")
    deduplicated = clamped.groupBy(*CELL_KEY, "seen_from").agg(
        *columns(f"{LATEST_VERSIONED_VALUE} AS cell")
    )
    return deduplicated.select(*CELL_KEY, "cell.value", "cell.version")


def resolve_versions(
    cells: DataFrame, num_partitions: int | None = None, horizon: int | None = None
) -> DataFrame:
    """Apply :func:`deduplicate_versions` and flag each cell's latest version as ``is_current``.

    Ordinary clients are shuffled once, into ``num_partitions`` partitions by ``row_key``. The
    versions of a hot client are distributed across additional partitions.
    """
    ordinary, hot = split_hot(cells, ["row_key"])
    if num_partitions:
        ordinary = ordinary.repartition(num_partitions, "row_key")
    next_version = (
        f"lead(version) OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY version)"
    )
    ordinary_resolved = deduplicate_versions(ordinary, horizon).selectExpr(
        "*", f"{next_version} IS NULL AS is_current"
    )
    max_versions = hot.groupBy(*CELL_KEY).agg(*columns("max(version) AS highest"))
    hot_resolved = lookup_join(
        deduplicate_versions(hot, horizon), max_versions, CELL_KEY
    ).selectExpr("* EXCEPT (highest)", "version = highest AS is_current")
    return ordinary_resolved.unionByName(hot_resolved)


def get_changed_cells(cells: DataFrame, since: int) -> DataFrame:
    """Return cells that are new or whose current value differs from that at version ``since``."""
    snapshots = cells.groupBy(*CELL_KEY).agg(
        *columns(
            f"{LATEST_VERSIONED_VALUE} FILTER (WHERE version <= {since}) AS old",
            f"{LATEST_VERSIONED_VALUE} AS new",
        )
    )
    return snapshots.filter(
        "old IS NULL OR old.value IS DISTINCT FROM new.value"
    ).selectExpr(
        *CELL_KEY,
        "IF(old IS NULL, 'inserted', 'updated') AS change",
        "old.value AS old_value",
        "new.value AS new_value",
        "new.version",
    )


def build_flag_periods(
    cells: DataFrame,
    mapping: CellMapping = VALID_CELL,
    slice_versions: int = HOUR_MILLIS,
) -> DataFrame:
    """Build the version ranges over which each client's flag was unchanged (SCD Type 2).

    ``to_version`` is the start of the next period, or null for the current one. Versions without
    a valid flag are skipped.

    A client's versions are bucketed into slices of ``slice_versions`` and processed independently.
    Only the first and last run of each slice go to a single task, to be merged across boundaries.
    """
    flags = (
        cells.filter(is_cell(mapping))
        .groupBy("row_key", "version")
        .agg(*columns(f"{parse_flag('max(value)')} AS flag"))
        .filter("flag IS NOT NULL")
        .selectExpr("*", f"version DIV {slice_versions} AS slice")
    )
    slice_window = "OVER (PARTITION BY row_key, slice ORDER BY version)"
    runs = (
        flags.selectExpr("*", f"lag(flag) {slice_window} AS previous")
        .filter("previous IS DISTINCT FROM flag")
        .selectExpr("*", f"lead(version) {slice_window} AS to_version")
    )
    is_interior = "previous IS NOT NULL AND to_version IS NOT NULL"
    interior_runs = runs.filter(is_interior).select(
        "row_key", "version", "to_version", "flag"
    )
    return interior_runs.unionByName(
        _merge_runs_across_slices(runs.filter(f"NOT ({is_interior})"))
    ).selectExpr(
        "row_key AS client_id",
        "version AS from_version",
        "to_version",
        f"flag AS {identifier(mapping.column)}",
    )


def build_flag_periods_from_horizon(
    cells: DataFrame, horizon: int, mapping: CellMapping = VALID_CELL
) -> DataFrame:
    """Apply :func:`build_flag_periods` to the versions visible at or after ``horizon``.

    If the cell already existed at the horizon, its first period may have started in a discarded
    version, so its ``from_version`` is null. All other period boundaries match the full history.
    """
    visible = deduplicate_versions(cells.filter(is_cell(mapping)), horizon)
    first_flag_version = (
        f"min(version) FILTER (WHERE {parse_flag('value')} IS NOT NULL) AS from_version"
    )
    unknown_starts = (
        visible.groupBy("row_key")
        .agg(*columns("min(version) AS oldest", first_flag_version))
        .filter(f"oldest <= {horizon}L")
        .selectExpr("row_key AS client_id", "from_version", "true AS is_unsure")
    )
    periods = build_flag_periods(visible, mapping).join(
        unknown_starts, ["client_id", "from_version"], "left"
    )
    return periods.selectExpr(
        "client_id",
        "IF(is_unsure, NULL, from_version) AS from_version",
        "to_version",
        identifier(mapping.column),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge each slice's first run into the preceding run if the flag did not change."""
    client_window = "OVER (PARTITION BY row_key ORDER BY version)"
    segments = runs.selectExpr(
        "row_key",
        "version",
        "flag",
        f"coalesce(to_version, lead(version) {client_window}) AS to_version",
        f"previous IS NOT NULL OR lag(flag) {client_window} IS DISTINCT FROM flag AS starts_period",
    )
    return (
        segments.selectExpr(
            "*",
            f"max(IF(starts_period, version, NULL)) {client_window} AS period_start",
            f"lead(starts_period, 1, true) {client_window} AS ends_period",
        )
        .filter("ends_period")
        .selectExpr("row_key", "period_start AS version", "to_version", "flag")
    )

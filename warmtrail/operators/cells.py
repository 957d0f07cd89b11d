"""Convert between versioned wide-column cells and regular tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warmtrail.formats import CellMapping
from warmtrail.functions.sql import Sql, columns, identifier, literal

CELL_KEY = ("row_key", "family", "qualifier")
VERSION_KEY = (*CELL_KEY, "version")

# Select the highest version, breaking ties by greatest value (nulls lowest). Partial aggregation
# runs before the shuffle, so a frequently updated key shuffles only one row per task.
LATEST_VERSIONED_VALUE = "max(struct(version, value))"


def is_cell(mapping: CellMapping) -> Sql:
    """Build a predicate that matches any version of the mapped cell."""
    return f"family = {literal(mapping.family)} AND qualifier = {literal(mapping.qualifier)}"


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    latest = cells.groupBy(*CELL_KEY).agg(*columns(f"{LATEST_VERSIONED_VALUE} AS cell"))
    return latest.selectExpr(*CELL_KEY, "cell.value", "cell.version")


def next_version(cells: DataFrame) -> int:
    """Return the highest stored version plus one, or 1 for an empty store."""
    return cells.selectExpr("coalesce(max(version), 0) + 1").first()[0]


def from_cells(
    cells: DataFrame, key: str, mappings: Sequence[CellMapping]
) -> DataFrame:
    """Pivot to one row per row key, named ``key``, with each mapped cell's latest value or null.

    Version resolution and the pivot share a single shuffle.
    """
    value_exprs = [
        f"({LATEST_VERSIONED_VALUE} FILTER (WHERE {is_cell(mapping)})).value AS {identifier(mapping.column)}"
        for mapping in mappings
    ]
    return (
        cells.groupBy("row_key")
        .agg(*columns(*value_exprs))
        .withColumnRenamed("row_key", key)
    )


def validate_bindings(
    df: DataFrame, key: str, mappings: Sequence[CellMapping]
) -> DataFrame:
    """Add a ``reason`` that names the first null column among the key and the mapped columns."""
    cases = " ".join(
        f"WHEN {identifier(name)} IS NULL THEN {literal('null_' + name)}"
        for name in (key, *(mapping.column for mapping in mappings))
    )
    return df.selectExpr("*", f"CASE {cases} END AS reason")


def to_cells(
    df: DataFrame, key: str, mappings: Sequence[CellMapping], version: Sql | int
) -> DataFrame:
    """Unpivot to one string cell per row and mapping. ``version`` is a number or SQL expression."""
    cell_names = [(mapping.family, mapping.qualifier) for mapping in mappings]
    if not cell_names or len(set(cell_names)) != len(cell_names):
        raise ValueError("bindings must name at least one cell, and each cell once")
    cell_structs = ", ".join(f"""named_struct(
            'family', {literal(mapping.family)},
            'qualifier', {literal(mapping.qualifier)},
            'value', string({identifier(mapping.column)}))""" for mapping in mappings)
    return df.selectExpr(
        f"string({identifier(key)}) AS row_key",
        f"inline(array({cell_structs}))",
        f"bigint({version}) AS version",
    )

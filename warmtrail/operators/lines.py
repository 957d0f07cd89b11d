"""Convert between flat rows and text files with one :class:`Layout` record per line.

The layout's ``list_separator`` must be a line feed. Encoding supports at most one nested list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warmtrail.functions.fields import get_field_type
from warmtrail.functions.layout import Layout
from warmtrail.functions.sql import columns, contains_any, identifier

_LINE_BREAKS = "\r\n"


def validate_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Add a rejection ``reason`` for rows that cannot be encoded, or null if valid.

    ``df`` has one column per scalar field, including nested fields. The reason is ``null_value``;
    ``separator`` for text that contains a line break or could be confused with a separator; or
    ``bad_value`` for a value that its field type cannot represent exactly.
    """
    _require_line_layout(layout)
    field_types = {
        identifier(name): get_field_type(level.fields[name])
        for level in layout.levels()
        for name in _scalar_fields(level)
    }
    reserved_chars = "".join(layout.separators)
    encoded_fields = [
        field_type.write(name)
        for name, field_type in field_types.items()
        if field_type.may_hold(reserved_chars)
    ]
    separator_checks = [
        f"{contains_any(text, _LINE_BREAKS)} OR {layout.clashes(text)}"
        for text in encoded_fields
    ]
    reason = f"""CASE
        WHEN {' OR '.join(f'{name} IS NULL' for name in field_types)} THEN 'null_value'
        WHEN {' OR '.join(separator_checks) or 'false'} THEN 'separator'
        WHEN {' OR '.join(field_type.is_lost(name) for name, field_type in field_types.items())} THEN 'bad_value'
        END"""
    return df.selectExpr("*", f"{reason} AS reason")


def encode_lines(
    df: DataFrame,
    layout: Layout,
    order_by: Sequence[str] = (),
    set_aside: str | None = None,
) -> DataFrame:
    """Encode rows that passed :func:`validate_rows` into a ``line`` column.

    If the layout has a nested list, rows are grouped into one line by the outer fields and
    collected into that list, sorted by ``order_by``. Each such line must fit in one task.

    ``set_aside`` names a passthrough column. Rows where it is non-null are not encoded and are
    returned as that value with a null ``line``, so one pass yields both lines and skipped rows.
    """
    _require_line_layout(layout)
    keys = [identifier(name) for name in _scalar_fields(layout)]
    passthrough_cols = [identifier(set_aside)] if set_aside else []
    should_encode = f"{identifier(set_aside)} IS NULL" if set_aside else "true"
    if len(list(layout.levels())) > 2:
        raise ValueError("flat rows can fill only one nested list")
    for name, field_type in layout.fields.items():
        if isinstance(field_type, Layout):
            entry = ", ".join(
                [*map(identifier, order_by), f"{_record(field_type)} AS _text"]
            )
            entries = f"collect_list(struct({entry})) FILTER (WHERE {should_encode})"
            packed = field_type.join_records(f"sort_array({entries})._text")
            groups = df.groupBy(*keys, *passthrough_cols).agg(
                *columns(f"{packed} AS {identifier(name)}", "count(*) AS _rows")
            )
            # Restore duplicate passthrough rows that the aggregation collapsed.
            df = groups.selectExpr(
                "*", f"explode(sequence(1, IF({should_encode}, 1, _rows))) AS _n"
            )
    return df.selectExpr(
        f"IF({should_encode}, {_record(layout)}, NULL) AS line", *passthrough_cols
    )


def validate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``reason`` column: ``malformed`` if ``line`` cannot be decoded, otherwise null."""
    _require_line_layout(layout)
    reason = f"IF({layout.is_record('_parts')}, NULL, 'malformed') AS reason"
    return _with_parts(lines, layout).selectExpr("* EXCEPT (_parts)", reason)


def decode_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add a typed column per field. Values are undefined if a line fails :func:`validate_lines`."""
    field_exprs = [
        f"{layout.decode_field('_parts', name)} AS {identifier(name)}"
        for name in layout.fields
    ]
    return _with_parts(lines, layout).selectExpr("* EXCEPT (_parts)", *field_exprs)


def _with_parts(lines: DataFrame, layout: Layout) -> DataFrame:
    # Without explode, Spark would inline the split into later filters and repeat it per field.
    return lines.selectExpr(
        "*", f"explode(array({layout.split_fields('line')})) AS _parts"
    )


def _record(layout: Layout) -> str:
    return layout.join_fields(**{name: identifier(name) for name in layout.fields})


def _scalar_fields(layout: Layout) -> list[str]:
    return [
        name
        for name, field_type in layout.fields.items()
        if not isinstance(field_type, Layout)
    ]


def _require_line_layout(layout: Layout) -> None:
    if layout.list_separator != "\n" or "\r" in "".join(layout.separators):
        raise ValueError(
            "a file's records end at a line feed, and no separator may hold a return"
        )

"""Decode, unpack and encode a packed column of any :class:`Layout`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from warmtrail.functions.layout import Layout
from warmtrail.functions.sql import identifier


def validate_packed(df: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Validate ``column`` and add a ``reason``: ``null_value``, ``malformed``, or null if valid."""
    packed_col = identifier(column)
    reason = f"""CASE
        WHEN {packed_col} IS NULL THEN 'null_value'
        WHEN NOT {layout.is_well_formed(packed_col)} THEN 'malformed' END"""
    return df.selectExpr("*", f"{reason} AS reason")


def decode_column(
    df: DataFrame, column: str, layout: Layout, output_col: str
) -> DataFrame:
    """Replace well-formed text in ``column`` with ``output_col``, an array of typed structs."""
    packed_col = identifier(column)
    return df.selectExpr(
        f"* EXCEPT ({packed_col})",
        f"{layout.decode(packed_col)} AS {identifier(output_col)}",
    )


def unpack(
    df: DataFrame,
    column: str,
    layout: Layout,
    position_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode well-formed text in ``column`` into one row per record and one column per field.

    ``position_col`` names the zero-based record index column. Nested lists stay packed and can be
    unpacked separately. With ``keep_empty``, a null or empty list produces one row of nulls.

    Prefer this to :func:`decode_column` when the result will be exploded anyway: it supports
    codegen, and fields unused downstream are never parsed.
    """
    packed_col = identifier(column)
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    field_exprs = [
        f"{layout.field_value('_parts', name)} AS {identifier(name)}"
        for name in layout.fields
    ]
    return (
        df.selectExpr(
            "*",
            f"{explode_fn}({layout.split_records(packed_col)}) AS ({identifier(position_col)}, _record)",
        )
        .selectExpr(
            f"* EXCEPT ({packed_col}, _record)",
            f"{layout.split_fields('_record')} AS _parts",
        )
        .selectExpr("* EXCEPT (_parts)", *field_exprs)
    )


def encode_column(
    df: DataFrame, column: str, layout: Layout, output_col: str, strict: bool = False
) -> DataFrame:
    """Encode the array in ``column`` as packed text in ``output_col``.

    The format has no escaping, so nulls and values containing a separator cannot be encoded. Such
    rows get a null output and a ``reason``. With ``strict``, evaluating their output raises an
    error instead.
    """
    records_col = identifier(column)
    on_error_expr = (
        "raise_error(concat('cannot pack a record: ', reason))" if strict else "NULL"
    )
    validated_df = df.selectExpr("*", f"{layout.encoding_fault(records_col)} AS reason")
    return validated_df.withColumn(
        output_col,
        expr(f"IF(reason IS NULL, {layout.encode(records_col)}, {on_error_expr})"),
    )

"""Jobs that import and export histories and text files in external layouts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from warmtrail.functions.layout import Layout
from warmtrail.operators.lines import (
    validate_lines,
    validate_rows,
    decode_lines,
    encode_lines,
)
from warmtrail.operators.packed import validate_packed, decode_column, encode_column
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.session import session_settings
from warmtrail.sources import files
from warmtrail.sources.tables import read_table
from warmtrail.sources.text import read_lines

_VALID_PARTITION = "passed"

# There are few reason partitions, so one concurrent writer for each avoids a sort before writing.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def import_histories(
    rows: DataFrame, layout: Layout, output_path: str, strict: bool = False
) -> JobOutput:
    """Decode each row's packed ``history`` into typed ``visits`` and write the ``records`` table.

    ``rows`` whose history is null or malformed are quarantined.
    """
    validated_rows = validate_packed(rows, "history", layout)
    with new_output(rows.sparkSession, output_path, strict) as output:
        output.quarantine("rows", validated_rows.filter("reason IS NOT NULL"))
        valid_rows = validated_rows.filter("reason IS NULL").drop("reason")
        records = decode_column(valid_rows, "history", layout, "visits")
        output.report["imported_rows"] = output.write_table("records", records).count()
    return output


def export_histories(
    records: DataFrame, layout: Layout, output_path: str, strict: bool = False
) -> JobOutput:
    """Encode each record's typed ``visits`` as a packed ``history`` and write the ``rows`` table.

    ``records`` with a null or a separator in an exported field are quarantined.
    """
    encoded_records = encode_column(records, "visits", layout, "history")
    with new_output(records.sparkSession, output_path, strict) as output:
        output.quarantine(
            "records", encoded_records.filter("reason IS NOT NULL").drop("history")
        )
        rows = encoded_records.filter("reason IS NULL").drop("visits", "reason")
        output.report["exported_rows"] = output.write_table("rows", rows).count()
    return output


def export_lines(
    rows: DataFrame,
    layout: Layout,
    output_path: str,
    order_by: Sequence[str] = (),
    strict: bool = False,
) -> JobOutput:
    """Write flat rows to the text folder ``lines``; see :func:`.lines.encode_lines`.

    ``rows`` with a value that would not round-trip exactly are quarantined.
    """
    validated_rows = validate_rows(rows, layout)
    with new_output(rows.sparkSession, output_path, strict) as output:
        if len(list(layout.levels())) > 1:
            _export_grouped(output, validated_rows, layout, order_by)
        else:
            # Write directly from the rows to preserve their order.
            output.quarantine("rows", validated_rows.filter("reason IS NOT NULL"))
            output.write_lines(
                encode_lines(validated_rows.filter("reason IS NULL"), layout)
            )
    return output


def import_lines(
    spark: SparkSession,
    lines_path: str,
    layout: Layout,
    output_path: str,
    strict: bool = False,
) -> JobOutput:
    """Parse a text folder into ``records``, with the raw ``line`` and a typed column per field.

    Malformed ``lines`` are quarantined.
    """
    validated_lines = validate_lines(read_lines(spark, lines_path), layout)
    decoded_rows = decode_lines(
        validated_lines.withColumnRenamed("reason", "_reason"), layout
    )
    with new_output(spark, output_path, strict) as output:
        with _split_by_reason(output, decoded_rows) as (valid_path, rejected_rows):
            output.quarantine(
                "lines", rejected_rows.selectExpr("line", "_reason AS reason")
            )
            files.rename(spark, valid_path, output.folder("records"))
        output.report["imported_lines"] = output.table("records").count()
    return output


def _export_grouped(
    output: JobOutput,
    validated_rows: DataFrame,
    layout: Layout,
    order_by: Sequence[str],
) -> None:
    """Write grouped lines and quarantine rejected rows in a single pass over the input."""
    flagged_rows = validated_rows.selectExpr(
        "*", "IF(reason IS NULL, NULL, struct(*)) AS _rejected"
    )
    lines = encode_lines(flagged_rows, layout, order_by, set_aside="_rejected")
    lines_with_reason = lines.selectExpr("*", "_rejected.reason AS _reason")
    with _split_by_reason(output, lines_with_reason) as (valid_path, rejected_rows):
        output.quarantine("rows", rejected_rows.select("_rejected.*"))
        output.write_lines(read_table(output.spark, valid_path, "line string"))


@contextmanager
def _split_by_reason(
    output: JobOutput, rows: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Materialize ``rows`` once, partitioned by ``_reason``.

    Yields the Parquet path of the valid rows (null ``_reason``) and a DataFrame of rejected rows.
    Both are backed by a temporary folder under ``output`` that is deleted when the context exits.
    """
    spark = output.spark
    labeled_rows = rows.selectExpr(
        "* EXCEPT (_reason)", f"coalesce(_reason, '{_VALID_PARTITION}') AS _reason"
    )
    with files.temporary_folder(spark, output.path) as temp_path:
        with session_settings(spark, _UNSORTED_WRITE):
            labeled_rows.write.parquet(f"{temp_path}/rows", partitionBy="_reason")
        valid_path = f"{temp_path}/rows/_reason={_VALID_PARTITION}"
        if not files.exists(spark, valid_path):
            labeled_rows.drop("_reason").limit(0).write.parquet(valid_path)
        written_rows = read_table(spark, f"{temp_path}/rows", labeled_rows.schema)
        yield valid_path, written_rows.filter(f"_reason != '{_VALID_PARTITION}'")

"""Read and write folders of text files with one record per line.

Readers strip U+FEFF at the start of a file as a byte order mark (BOM). If a file's first line
itself starts with that character, an extra BOM is prepended so that the line round-trips unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, lit, struct

from warmtrail.sources import files

# Percent-encoded paths sort differently. Escape `+` first, or url_decode would read it as a space.
_FILE = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_POSITION = f"""struct(
    {_FILE} AS file,
    _metadata.file_block_start AS block_start,
    monotonically_increasing_id() AS sequence)"""

_BOM = r"'\uFEFF'"
_STARTS_WITH_BOM = f"startswith(line, {_BOM})"

# monotonically_increasing_id() stores the row number within the partition in the low 33 bits.
_ROW_IN_TASK = f"monotonically_increasing_id() & {2**33 - 1}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, into ``line``. Fails fast on a missing path."""
    return spark.read.schema("line string").text(path, recursiveFileLookup=True)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with a ``position`` that sorts by file name, then line order.

    The order is stable regardless of how Spark splits or combines the files.
    """
    return read_lines(spark, path).selectExpr("line", f"{_POSITION} AS position")


def read_partitioned_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Like :func:`read_ordered_lines`, for partition folders named ``<column>=<value>``."""
    if files.exists(spark, path) and not files.list_partition_values(
        spark, path, column
    ):
        lines = (
            read_lines(spark, path).filter("false").selectExpr("*", f"'' AS {column}")
        )
    else:
        lines = spark.read.schema(f"line string, {column} string").text(path)
    # Spark reads an empty partition value back as null.
    return lines.selectExpr(
        f"coalesce({column}, '') AS {column}", "line", f"{_POSITION} AS position"
    )


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column to a new folder. Fails if the folder already exists.

    If ``lines`` is sorted, reading the files in name order preserves that sort order.
    """
    lines = lines.select(*partition_by, "line")
    if not partition_by:
        _write_folder(lines, path, partition_by, "errorifexists")
        return
    # A partition's file may start mid-task, so write partitions that may need a BOM separately.
    bom_filters = [
        struct(*partition_by) == struct(*map(lit, values))
        for values in lines.filter(_STARTS_WITH_BOM)
        .select(*partition_by)
        .distinct()
        .collect()
    ]
    bom_free = (
        lines.filter(~array_contains(array(*bom_filters), True))
        if bom_filters
        else lines
    )
    bom_free.write.save(path, format="text", partitionBy=list(partition_by))
    for partition_filter in bom_filters:
        _write_folder(lines.filter(partition_filter), path, partition_by, "append")


def _write_folder(
    lines: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Write lines that share a single output folder, producing one file per task."""
    numbered = lines.selectExpr("*", f"{_ROW_IN_TASK} AS _row")
    if partition_by:
        numbered = numbered.sortWithinPartitions(*partition_by, "_row")
    line_expr = f"IF(_row = 0 AND {_STARTS_WITH_BOM}, {_BOM} || line, line) AS line"
    writer = numbered.selectExpr(*partition_by, line_expr).write
    writer.save(path, "text", mode, list(partition_by) or None, maxRecordsPerFile=0)

"""Scale the number of tasks with the data size to keep per-task memory bounded.

Spark coalesces small shuffle partitions, but never splits those of an aggregation or a window.
With a fixed partition count, every hash table and sort grows with the input.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from warmtrail.functions.sql import Sql, identifier
from warmtrail.session import session_settings, get_shuffle_partitions

TASK_BYTES_SETTING = "spark.warmtrail.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20

NESTED_TYPES = ("array", "map", "struct")

# Per-field overhead in a hash table, in bytes, excluding the field's text.
_FIELD_OVERHEAD = 32

# Approximate maximum shuffle compression ratio. Spark coalesces partitions by compressed size.
_SHUFFLE_COMPRESSION = 8

# A scan buffers its rows only once, for the shuffle sort, so it gets this many task budgets.
_SHARES_PER_SCAN = 4

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def estimate_row_bytes(df: DataFrame) -> Sql:
    """Return SQL estimating a row's size in a hash table. Nested values are measured as strings."""
    sizes = [str(_FIELD_OVERHEAD * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or dtype.startswith(NESTED_TYPES):
            sizes.append(f"coalesce(octet_length(string({identifier(name)})), 0)")
    return " + ".join(sizes)


def estimate_total_bytes(df: DataFrame) -> int:
    """Sum :func:`estimate_row_bytes` over all rows."""
    return df.selectExpr(f"coalesce(sum({estimate_row_bytes(df)}), 0)").first()[0]


def estimate_task_count(spark: SparkSession, size_bytes: float) -> int | None:
    """Return the task count for ``size_bytes``, with at most ``spark.warmtrail.taskBytes`` each.

    Returns None if Spark already gives a shuffle enough tasks, and otherwise at least one per core.
    """
    tasks = ceil(size_bytes / _get_task_bytes(spark))
    cores = spark.sparkContext.defaultParallelism
    return (
        max(tasks, cores) if tasks > min(cores, get_shuffle_partitions(spark)) else None
    )


def sized_shuffles(
    spark: SparkSession, size_bytes: int, fan_out: int = 1
) -> AbstractContextManager:
    """Configure shuffles within a ``with`` block to use enough partitions for ``size_bytes``.

    ``fan_out`` is the number of times a task replicates each input row. Shuffles much smaller than
    ``size_bytes`` are still coalesced into a few tasks. Upstream scans get more tasks too, since
    Spark splits files by compressed size and a task may buffer every row it reads.
    """
    if not (tasks := estimate_task_count(spark, size_bytes * fan_out)):
        return nullcontext()
    advisory_bytes = ceil(_get_task_bytes(spark) / _SHUFFLE_COMPRESSION / fan_out)
    settings = {
        "spark.sql.shuffle.partitions": str(max(tasks, get_shuffle_partitions(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
    }
    scan_tasks = ceil(size_bytes / _get_task_bytes(spark) / _SHARES_PER_SCAN)
    if scan_tasks > _get_scan_task_count(spark):
        settings[_SCAN_TASKS_SETTING] = str(scan_tasks)
    return session_settings(spark, settings)


def _get_scan_task_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))

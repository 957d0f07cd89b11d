"""Read and write bucketed, sorted Parquet directories so that Spark can use their layout.

Spark stores bucketing metadata in its catalog. A directory is registered as an external table only
long enough to plan a read or a write, so it needs no metastore and can be moved or copied.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from warmtrail.functions.sql import identifier, literal
from warmtrail.sources import files


def write_buckets(
    rows: DataFrame,
    path: str,
    count: int,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new directory with ``count`` buckets, keyed on the first column of ``order``.

    Each task writes one file per bucket it has rows for, so repartition ``rows`` to match first.
    """
    spark = rows.sparkSession
    writer = (
        rows.write.partitionBy(*partition_by).bucketBy(count, order[0]).sortBy(*order)
    )
    with _external_table(spark) as table:
        writer.saveAsTable(
            table, format="parquet", path=files.qualify_path(spark, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, count: int, order: Sequence[str]
) -> DataFrame:
    """Read a directory written by :func:`write_buckets`, or one of its subdirectories.

    Aggregations and joins on the bucket key need no shuffle, and filters on it prune buckets.
    """
    with _external_table(spark) as table:
        spark.sql(
            f"""CREATE TABLE {table} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)
            CLUSTERED BY ({identifier(order[0])}) SORTED BY ({", ".join(map(identifier, order))})
            INTO {count} BUCKETS LOCATION {literal(files.qualify_path(spark, path))}"""
        )
        return spark.table(table)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are kept."""
    table = f"warmtrail_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")

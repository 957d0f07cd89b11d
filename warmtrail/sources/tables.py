"""Parquet table readers, and keyed tables with atomic, idempotent batch upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from warmtrail.schemas import require_columns
from warmtrail.sources import files

_COMPACTED = "_compacted"


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema. Fails fast on a missing path."""
    return spark.read.schema(schema).parquet(path)


def read_checked(
    spark: SparkSession, path: str, schema: str, nested: bool = False
) -> DataFrame:
    """Read all columns of a Parquet table and validate that they include those in ``schema``.

    :func:`read_table` would fill a missing column with nulls. With ``nested``, subfolders are read
    recursively, as a store requires; otherwise they are treated as partitions.
    """
    df = spark.read.parquet(path, recursiveFileLookup=nested)
    require_columns(df, schema)
    return df


def batch_path(table_path: str, batch_id: int) -> str:
    """Return a batch's folder. Spark reads the ID back as the partition column ``batch``."""
    return f"{table_path}/batch={batch_id}"


def publish_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Atomically create the folder ``path`` using ``write_fn``, unless it already exists."""
    if not files.exists(spark, path):
        with files.staged_folder(spark, path) as staging:
            write_fn(staging)


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with upserts: each key's current row is the one with the highest batch ID.

    An upsert writes only its own rows and never modifies existing files, which may be in use.
    Neither does :meth:`compact`, after which readers skip the earlier batches.

    Attributes:
        partition_by: Key columns to partition by, which enables partition pruning on them.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, one per key, as batch ``batch_id``. Replaying a batch is a no-op."""
        if not self.has_batch(batch_id):
            self._publish(rows, batch_path(self.path, batch_id))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been upserted."""
        return (
            files.exists(self.spark, batch_path(self.path, batch_id))
            or batch_id <= self._compacted()
        )

    def next_batch(self) -> int:
        """Return a batch ID greater than any in use."""
        return max([self._compacted(), *self._batches()]) + 1

    def history(self) -> DataFrame:
        """Return the upserted rows with their ``batch``, excluding those removed by compaction."""
        schema = f"{self.schema}, batch bigint"
        last_compacted = self._compacted()
        history = self.spark.createDataFrame([], schema).limit(0)
        if last_compacted >= 0:
            snapshot = read_table(
                self.spark, self._compaction_path(last_compacted), schema
            )
            history = history.unionByName(snapshot)
        if delta_paths := [
            batch_path(self.path, b) for b in self._batches() if b > last_compacted
        ]:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            history = history.unionByName(reader.parquet(*delta_paths))
        return history

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().drop("batch")

    def compact(self) -> None:
        """Write a snapshot of the current rows, which readers use instead of the existing batches.

        This is safe during concurrent reads and upserts. Nothing is deleted: the folders of those
        batches and of earlier compactions can be expired once no reader has them open.
        """
        last_id = self.next_batch() - 1
        if last_id > self._compacted():
            self._publish(
                self._current(f"batch <= {last_id}"), self._compaction_path(last_id)
            )

    def _current(self, condition: str = "true") -> DataFrame:
        history = self.history().filter(condition)
        cols = history.columns
        values = ", ".join(name for name in cols if name not in self.key)
        latest = history.groupBy(*self.key).agg(
            expr(f"max_by(struct({values}), batch) AS row")
        )
        return latest.selectExpr(
            *(name if name in self.key else f"row.{name}" for name in cols)
        )

    def _publish(self, rows: DataFrame, path: str) -> None:
        writer = rows.write.partitionBy(*self.partition_by)
        publish_once(self.spark, path, writer.parquet)

    def _batches(self) -> list[int]:
        return list(
            map(int, files.list_partition_values(self.spark, self.path, "batch"))
        )

    def _compacted(self) -> int:
        """Return the ID of the last compacted batch, or -1 if there is none."""
        folder = f"{self.path}/{_COMPACTED}"
        return max(
            map(int, files.list_partition_values(self.spark, folder, "through")),
            default=-1,
        )

    def _compaction_path(self, last_batch_id: int) -> str:
        return f"{self.path}/{_COMPACTED}/through={last_batch_id}"

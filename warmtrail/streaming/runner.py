"""Shared streaming utilities: a file source, checkpointing and idempotent batch writes.

Each job stores its checkpoint and tables under one output folder. Spark replays the last batch on
restart; every sink publishes a batch atomically and at most once, so no data is lost or duplicated.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail.session import session_settings
from warmtrail.sources.scratch import new_scratch_path
from warmtrail.sources.tables import KeyedTable

# Late data is never dropped, so state is unbounded. Use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Minimum row count that justifies the overhead of a separate file and task.
_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        interval: Trigger interval, such as ``"1 minute"``. If unset, the stream processes all
            available data and stops.
        state_partitions: Number of state store partitions; fixed on the first run.
            Defaults to the session's number of shuffle partitions.
        compact_every: Number of batches between compactions of the stream's tables or store. This
            bounds the number of folders that a later batch or a reader has to merge.
    """

    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 100


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder, reading at most ``files_per_batch`` per trigger."""
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)


def replay_table(
    spark: SparkSession, path: str, schema: str, batches: int
) -> DataFrame:
    """Replay a static table in about ``batches`` micro-batches to backfill a streaming job.

    A table with fewer files than that is first copied into smaller files. A large table gets enough
    files to give every core one in every batch.
    """
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    if len(df.inputFiles()) < batches:
        batch_rows = df.count() / batches
        batch_files = min(
            1 + batch_rows // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(batch_rows / batch_files)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_stream(
        spark, path, schema, max(1, round(len(df.inputFiles()) / batches))
    )


def deduplicate_stream(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_cols`` across all batches."""
    candidates = flag_dedup_candidates(rows, {"is_candidate": key_cols}).filter(
        "is_candidate"
    )
    return candidates.drop("is_candidate").dropDuplicates(list(key_cols))


def flag_dedup_candidates(
    rows: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a boolean column per named key that is false for known duplicates of that key.

    Stateful deduplication has no map-side combine, so all duplicates of a hot key would go to one
    task. These flags let each task drop duplicates within its Arrow batches before the shuffle.
    """

    def add_flags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.table(
                batch.append_column("_row", pa.array(np.arange(len(batch))))
            )
            for name, key_cols in keys.items():
                groups = numbered.group_by(list(key_cols), use_threads=False)
                flags = np.zeros(len(batch), bool)
                flags[groups.aggregate([("_row", "min")])["_row_min"].to_numpy()] = True
                batch = batch.append_column(name, pa.array(flags))
            yield batch

    return rows.mapInArrow(
        add_flags, rows.selectExpr("*", *(f"true AS {name}" for name in keys)).schema
    )


def start(
    updates: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_path: str,
    options: StreamOptions | None = None,
    compaction_fns: Sequence[Callable[[], None]] = (),
) -> StreamingQuery:
    """Start or resume a streaming query that passes each batch of updated rows to ``handle_batch``.

    ``compaction_fns`` compact its sinks and are called every ``options.compact_every`` batches.
    """
    options = options or StreamOptions()

    def handle_and_compact(rows: DataFrame, batch: int) -> None:
        handle_batch(rows, batch)
        if (batch + 1) % options.compact_every == 0:
            for compact in compaction_fns:
                compact()

    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = updates.writeStream.foreachBatch(handle_and_compact).trigger(**trigger)
    with session_settings(updates.sparkSession, settings):
        return writer.start(
            outputMode="update", checkpointLocation=f"{output_path}/progress"
        )


def upsert_batch(table: KeyedTable, rows: DataFrame, batch: int) -> None:
    """Upsert a batch from a stateful stream, unless it has already been written."""
    if table.has_batch(batch):
        # State is only committed when the batch is evaluated, so send replays to the noop sink.
        rows.write.save(format="noop", mode="append")
    else:
        table.upsert(rows, batch)

"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from warmtrail.session import session_settings
from warmtrail.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a small cached result keeps every shuffle partition and is written as tiny files.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Delete shuffle files once the result is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "own_scratch", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    scratch_dir = _current_scratch_folder.get() or _shared_folder(spark)
    return f"{scratch_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch results in a temporary directory that is deleted on exit.

    Any result needed after the block must be written elsewhere before it exits.
    """
    with files.temporary_folder(spark, _shared_folder(spark)) as scratch_dir:
        token = _current_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_folder.reset(token)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly materialize ``frame`` in the shared checkpoint directory and truncate its lineage."""
    if _current_scratch_folder.get():
        return as_table(frame, "checkpoint")
    _shared_folder(frame.sparkSession)
    return frame.checkpoint()


def as_table(
    frame: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write a Parquet table so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. With iterative self-joins, that estimate soon
    grows to millions of digits and stalls the planner, so such loops must use this instead.

    With ``partition_by``, filters on that column benefit from partition pruning.
    """
    path = new_scratch_path(frame.sparkSession, purpose)
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP):
        frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across actions in a ``with`` block and unpersist it on exit.

    Lineage is preserved, so Spark can recompute partitions after executor loss. A DataFrame that
    the caller has already cached stays cached.
    """
    if frame.is_cached:
        yield frame
        return
    with session_settings(frame.sparkSession, _COALESCE_CACHED):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode has a fallback."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_checkpoint_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="warmtrail-")
    if not active_checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir

"""The wide-column client store: a folder of Parquet files with every written version of every cell.

=====================  =======================================================================
``*.parquet``          The store's initial cells, if any.
``write-<id>/``        One upsert.
``compaction-<n>/``    Earlier parts merged into one, bucketed by ``row_key`` and partitioned
                       by ``is_current``. Its manifest lists the replaced parts.
=====================  =======================================================================

Parts are immutable and published atomically, so upserts, a compaction and reads can run
concurrently. Replaced parts are skipped on read. They contain no newer versions, so
:func:`~warmtrail.operators.cells.get_latest_cells` is correct even on a plain Parquet scan of the
whole folder.

A compaction may set a retention *horizon*: a version before which history is no longer retained.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from warmtrail import schemas
from warmtrail.functions.sql import Sql, is_one_of, literal
from warmtrail.operators.cells import VERSION_KEY, get_latest_cells
from warmtrail.operators.skew import split_hot
from warmtrail.operators.versions import resolve_versions
from warmtrail.sources import files
from warmtrail.sources.buckets import read_buckets, write_buckets
from warmtrail.sources.tables import publish_once, read_checked, read_table

# Keep buckets small: one task reads each, and compressed history is expensive to process per byte.
BUCKET_BYTES = 32 * 2**20

# Approximate ratio of uncompressed cell text to stored bytes.
_COMPRESSION_RATIO = 4

_MAX_BUCKETS = 2**16
_COMPACTION_PATTERN = r"compaction-[0-9]{9}"
_MANIFEST = "_manifest.json"
_CURRENT_PARTITION = "is_current=true"

# Extracts the compaction name from a scanned row's file path; empty for rows from other parts.
COMPACTION_NAME_EXPR: Sql = (
    f"regexp_extract(_metadata.file_path, {literal(f'/({_COMPACTION_PATTERN})/[^/]+/[^/]+$')}, 1)"
)


@dataclass(frozen=True)
class StoreParts:
    """A snapshot of the parts in a store's folder.

    Attributes:
        live: Names of the active parts, which together hold every cell version.
        replaced: Names of superseded parts. They can expire once no reader or stream needs them.
    """

    spark: SparkSession
    path: str
    live: Sequence[str] = ()
    replaced: Sequence[str] = ()

    @property
    def compactions(self) -> list[str]:
        """The live compactions, oldest first."""
        return [name for name in self.live if re.fullmatch(_COMPACTION_PATTERN, name)]

    @property
    def writes(self) -> list[str]:
        """The upserts that have not been compacted yet."""
        return [name for name in self.live if name.startswith("write-")]

    @property
    def horizon(self) -> int | None:
        """The version from which history is retained, or None if all history is retained."""
        return (
            self._manifest(self.compactions[-1]).get("horizon")
            if self.compactions
            else None
        )

    def horizon_after(self, wanted: int | None) -> int | None:
        """Return the horizon after a compaction that requests ``wanted``. It never decreases."""
        return max({self.horizon, wanted} - {None}, default=None)

    def size(self, name: str) -> int:
        """Return the size of a part in bytes."""
        return files.size(self.spark, f"{self.path}/{name}")

    def bucket_count(self, compaction: str) -> int:
        """Return the number of buckets in a compaction."""
        return self._manifest(compaction)["buckets"]

    def read(self, names: Iterable[str]) -> DataFrame:
        """Read the cells of the given parts using size-based input splits, ignoring bucketing."""
        return _read(self.spark, *(f"{self.path}/{name}" for name in names))

    def read_by_bucket(self, compaction: str, subfolder: str = "") -> DataFrame:
        """Read a compaction's cells as a bucketed table, so Spark can use their layout."""
        folder = f"{self.path}/{compaction}/{subfolder}"
        buckets = self.bucket_count(compaction)
        return read_buckets(self.spark, folder, schemas.CELLS, buckets, VERSION_KEY)

    def read_settled(self, compaction: str) -> DataFrame:
        """Read a compaction's cells and their ``is_current`` flag using size-based input splits."""
        schema = f"{schemas.CELLS}, is_current boolean"
        return read_table(self.spark, f"{self.path}/{compaction}", schema)

    def add_compaction(
        self,
        cells: DataFrame,
        buckets: int,
        replaces: Sequence[str] = (),
        horizon: int | None = None,
    ) -> None:
        """Atomically publish ``cells`` as a compaction that replaces their source parts."""
        next_id = (
            max((int(name.partition("-")[2]) for name in self.compactions), default=0)
            + 1
        )
        horizon = self.horizon_after(horizon)
        manifest = {
            "buckets": buckets,
            "horizon": horizon,
            "replaces": [*self.replaced, *replaces],
        }
        versions = resolve_versions(cells, buckets, horizon)
        self._publish(versions, f"{self.path}/compaction-{next_id:09}", manifest)

    def copy_to(
        self,
        target: str,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda cells: cells,
        regroup: bool = False,
    ) -> None:
        """Copy the live parts to a new folder, preserving their rows, bucketing and horizon.

        Each file holds a single bucket, so no shuffle is needed. Upserts are merged into one part.

        Args:
            filter_fn: Filters the rows of each part. It must preserve all columns.
            regroup: Repartition by bucket before writing. Set this if ``filter_fn`` shuffles.
        """
        initial_files = sorted(set(self.live) - {*self.compactions, *self.writes})
        with files.staged_folder(self.spark, target) as staging:
            if initial_files:
                filter_fn(self.read(initial_files)).write.parquet(staging)
            if self.writes:
                upsert_cells(filter_fn(self.read(self.writes)), staging)
            for name in self.compactions:
                df = filter_fn(self.read_settled(name))
                if regroup:
                    regular, skewed = split_hot(df, ["row_key"])
                    df = regular.repartition(
                        self.bucket_count(name), "row_key"
                    ).unionByName(skewed)
                self._publish(
                    df, f"{staging}/{name}", self._manifest(name) | {"replaces": []}
                )

    def _publish(self, versions: DataFrame, folder: str, manifest: dict) -> None:
        buckets = manifest["buckets"]
        with files.staged_folder(self.spark, folder) as staging:
            write_buckets(
                versions, staging, buckets, VERSION_KEY, partition_by=["is_current"]
            )
            files.make_folder(self.spark, f"{staging}/{_CURRENT_PARTITION}")
            files.write_json(self.spark, f"{staging}/{_MANIFEST}", manifest)

    def _manifest(self, compaction: str) -> dict:
        return files.read_json(self.spark, f"{self.path}/{compaction}/{_MANIFEST}")

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "StoreParts":
        """List a store's current parts. A missing or single-file store has no parts."""
        listed = cls(spark, path, files.list_names(spark, path))
        if not listed.compactions:
            return listed
        replaced = set(listed._manifest(listed.compactions[-1])["replaces"]) & set(
            listed.live
        )
        return cls(spark, path, sorted(set(listed.live) - replaced), sorted(replaced))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read every cell version in the store. Fails before any job runs if the store is missing."""
    parts = StoreParts.of(spark, path)
    return parts.read(parts.live) if parts.compactions else _read(spark, path)


def read_validated_store(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_store`, but raise ``SchemaError`` if the files are missing cell columns."""
    parts = StoreParts.of(spark, path)
    if parts.compactions:
        return parts.read(parts.live)
    return read_checked(spark, path, schemas.CELLS, nested=True)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_store`, but exclude versions that a compaction has marked as outdated.

    A compacted store is already partitioned by ``row_key``, so grouping by client needs no shuffle.
    Only later writes are shuffled to match its buckets, unless they are too large for them.
    """
    parts = StoreParts.of(spark, path)
    if not parts.compactions:
        return _read(spark, path)
    base = max(parts.compactions, key=parts.size)
    current = parts.read_by_bucket(base, _CURRENT_PARTITION)
    buckets = parts.bucket_count(base)
    folders = {name: f"{name}/{_CURRENT_PARTITION}" for name in parts.compactions}
    deltas = [folders.get(name, name) for name in parts.live if name != base]
    if not deltas:
        return current
    max_delta_bytes = max(parts.size(base), buckets * BUCKET_BYTES)
    if any(total > max_delta_bytes for total in accumulate(map(parts.size, deltas))):
        return parts.read([folders[base], *deltas])
    return current.unionByName(
        get_latest_cells(parts.read(deltas)).repartition(buckets, "row_key")
    )


def read_clients(spark: SparkSession, path: str, row_keys: Sequence[str]) -> DataFrame:
    """Read every cell version for a few clients, using bucket pruning on compactions."""
    parts = StoreParts.of(spark, path)
    scans = [parts.read_by_bucket(name) for name in parts.compactions]
    if not scans:
        scans.append(_read(spark, path))
    elif uncompacted := sorted(set(parts.live) - set(parts.compactions)):
        scans.append(parts.read(uncompacted))
    return reduce(DataFrame.unionByName, scans).filter(is_one_of("row_key", row_keys))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with :func:`.resolve_versions` applied; a plain scan if fully compacted."""
    parts = StoreParts.of(spark, path)
    if len(parts.live) == len(parts.compactions) == 1:
        return parts.read_settled(parts.live[0])
    return resolve_versions(read_store(spark, path))


def upsert_cells(cells: DataFrame, path: str, write_id: str | None = None) -> DataFrame:
    """Upsert ``cells`` into the store, creating it if needed, and return the written cells.

    The write is atomic. Cells carry their own version, so rewriting the same cells is idempotent
    for readers. The write is skipped if the store already contains one with this ``write_id``.
    """
    spark = cells.sparkSession
    schemas.require_columns(cells, schemas.CELLS)
    require_folder(spark, path)
    folder = f"{path}/write-{write_id or uuid.uuid4().hex}"
    publish_once(spark, folder, cells.write.parquet)
    return _read(spark, folder)


def copy_store(spark: SparkSession, source: str, target: str) -> None:
    """Make a working copy of a store in a new folder, with its versions, buckets and horizon."""
    parts = StoreParts.of(spark, source)
    if parts.compactions:
        parts.copy_to(target)
    else:
        with files.staged_folder(spark, target) as staging:
            _read(spark, source).write.parquet(staging)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise NotADirectoryError if the store is a single file and therefore read-only."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        raise NotADirectoryError(
            f"{path} is a single file; write to a copy made by copy_store"
        )


def estimate_text_bytes(spark: SparkSession, path: str) -> int:
    """Estimate the live parts' uncompressed text size. Return 0 for a glob or missing ``path``."""
    if not files.exists(spark, path):
        return 0
    parts = StoreParts.of(spark, path)
    size_bytes = (
        sum(map(parts.size, parts.live))
        if parts.compactions
        else files.size(spark, path)
    )
    return size_bytes * _COMPRESSION_RATIO


def estimate_bucket_count(spark: SparkSession, stored_bytes: int) -> int:
    """Return a bucket count that keeps buckets small and uses all cores, within Spark's limit."""
    buckets = max(
        stored_bytes // BUCKET_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return min(buckets, _MAX_BUCKETS)


def _read(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(schemas.CELLS).parquet(*paths, recursiveFileLookup=True)

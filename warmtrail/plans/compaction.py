"""Jobs that compact the client store's parts, bucketed by client, to keep reads fast.

All cell versions are retained unless the store has a retention horizon. Values that share a cell
and version are deduplicated to the greatest, matching how readers break ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources import files
from warmtrail.sources.store import (
    StoreParts,
    estimate_bucket_count,
    read_validated_store,
    read_store,
    require_folder,
)

REPLACED_PARTS = "replaced.json"


def compact_store(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    buckets: int | None = None,
    horizon: int | None = None,
) -> JobOutput:
    """Compact the entire store in place into a single part.

    Readers, upserts and streams can keep using ``store_path`` during and after compaction. An
    interrupted run leaves the store unchanged, and no part is written if there is nothing to merge.
    No files are deleted: ``replaced.json`` lists the parts that can be expired.

    Args:
        buckets: Number of client buckets. Estimated from the data size by default.
        horizon: Drop versions already superseded as of this version, so that the store grows with
            the number of clients rather than writes. Reads at or after the horizon are unaffected.
            Later compactions inherit the horizon, and it never decreases.
    """
    read_validated_store(spark, store_path)
    require_folder(spark, store_path)
    files.require_outside(spark, output_path, store_path)
    parts = StoreParts.of(spark, store_path)
    is_compacted = len(parts.live) == len(parts.compactions) == 1
    has_target_layout = is_compacted and buckets in (
        None,
        parts.bucket_count(parts.live[0]),
    )
    parts_to_merge = (
        []
        if has_target_layout and parts.horizon_after(horizon) == parts.horizon
        else parts.live
    )
    with new_output(spark, output_path) as output:
        _merge_parts(parts, parts_to_merge, buckets, horizon)
        updated_parts = StoreParts.of(spark, store_path)
        files.write_json(spark, output.folder(REPLACED_PARTS), updated_parts.replaced)
        output.report = {
            "merged_parts": len(parts_to_merge),
            **get_compaction_stats(updated_parts),
        }
    return output


def compact_recent_writes(spark: SparkSession, store_path: str) -> None:
    """Merge the upserts since the last compaction, without rewriting the bulk of the store.

    This is cheap enough to run between micro-batches. Earlier compactions are included only if
    :func:`select_parts_to_merge` selects them, and the store's original files are not rewritten.
    """
    parts = StoreParts.of(spark, store_path)
    if parts.writes:
        part_sizes = {name: parts.size(name) for name in parts.compactions}
        _merge_parts(
            parts,
            [
                *select_parts_to_merge(part_sizes, sum(map(parts.size, parts.writes))),
                *parts.writes,
            ],
        )


def select_parts_to_merge(part_sizes: Mapping[str, int], new_bytes: int) -> list[str]:
    """Select the parts to merge with new data, using a size-tiered policy.

    Starting from the largest, parts are skipped while they exceed the combined size of the new data
    and all smaller parts. Unmerged parts therefore double in size from one to the next, so both the
    part count and write amplification grow logarithmically with the total data written.
    """
    part_names = sorted(part_sizes, key=part_sizes.get)
    while part_names and part_sizes[part_names[-1]] > new_bytes + sum(
        map(part_sizes.get, part_names[:-1])
    ):
        part_names.pop()
    return part_names


def arrange_store(
    spark: SparkSession, source_path: str, target_path: str, buckets: int | None = None
) -> StoreParts:
    """Write a compacted copy of a store to a new folder, retaining all versions."""
    read_validated_store(spark, source_path)
    files.require_outside(spark, target_path, source_path)
    buckets = buckets or estimate_bucket_count(spark, files.size(spark, source_path))
    cells = read_store(spark, source_path)
    horizon = StoreParts.of(spark, source_path).horizon
    with files.staged_folder(spark, target_path) as staging_path:
        StoreParts(spark, staging_path).add_compaction(cells, buckets, horizon=horizon)
    return StoreParts.of(spark, target_path)


def get_compaction_stats(parts: StoreParts) -> dict[str, int]:
    """Return the ``buckets`` and ``cell_versions`` counts of the store's latest compaction."""
    latest_part = parts.compactions[-1]
    return {
        "buckets": parts.bucket_count(latest_part),
        "cell_versions": parts.read([latest_part]).count(),
    }


def _merge_parts(
    parts: StoreParts,
    part_names: Sequence[str],
    buckets: int | None = None,
    horizon: int | None = None,
) -> None:
    if part_names:
        buckets = buckets or estimate_bucket_count(
            parts.spark, sum(map(parts.size, part_names))
        )
        parts.add_compaction(
            parts.read(part_names), buckets, replaces=part_names, horizon=horizon
        )

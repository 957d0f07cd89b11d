"""Jobs that process the collector's page hit log."""

from math import ceil

from pyspark.sql import DataFrame

from warmtrail.operators.appending import (
    CELL_LIMIT_BYTES,
    histories_to_cells,
    merge_visits,
)
from warmtrail.operators.cells import next_version
from warmtrail.operators.hits import (
    validate_hits,
    pack_visits,
    score_hits_with_unused_counts,
    aggregate_visit_views,
)
from warmtrail.operators.scoring import with_vector
from warmtrail.operators.sizing import sized_shuffles, estimate_total_bytes
from warmtrail.operators.skew import get_sample_fraction
from warmtrail.parameters import ScoreParameters
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources.scratch import as_table
from warmtrail.sources.store import read_latest, estimate_text_bytes, upsert_cells


def sessionize_hits(
    hits: DataFrame, output_path: str, strict: bool = False
) -> JobOutput:
    """Sessionize hits into ``visits`` in the store's packed layout; quarantine skipped ``hits``."""
    shuffle_settings = sized_shuffles(hits.sparkSession, estimate_total_bytes(hits))
    with new_output(hits.sparkSession, output_path, strict) as output, shuffle_settings:
        validated_hits = validate_hits(hits)
        _quarantine_skipped(output, validated_hits)
        visits = output.write_table("visits", pack_visits(validated_hits))
        output.report["visits"] = visits.count()
    return output


def append_hits(
    hits: DataFrame,
    store_path: str,
    output_path: str,
    cell_limit: int = CELL_LIMIT_BYTES,
) -> JobOutput:
    """Merge the visits in ``hits`` into the stored histories and upsert at a new highest version.

    ``histories`` records the outcome for each client. Skipped ``hits`` are quarantined, as are the
    ``visits`` (one row per view) of clients that are unreadable or would exceed ``cell_limit``
    bytes. The store is updated atomically as the last step. The job is idempotent: rerunning it
    with the same hits adds nothing.
    """
    spark = hits.sparkSession
    cells = read_latest(spark, store_path)
    with new_output(spark, output_path) as output:
        histories = _write_merge(
            output, hits, cells, estimate_text_bytes(spark, store_path), cell_limit
        )
        written_cells = upsert_cells(
            histories_to_cells(histories, output.report["version"]), store_path
        )
        output.report["cells_written"] = written_cells.count()
    return output


def merge_hits(
    hits: DataFrame,
    store_path: str,
    output_path: str,
    cell_limit: int = CELL_LIMIT_BYTES,
) -> JobOutput:
    """Like :func:`append_hits`, but the caller must upsert at the reported ``version``."""
    spark = hits.sparkSession
    cells = read_latest(spark, store_path)
    with new_output(spark, output_path) as output:
        _write_merge(
            output, hits, cells, estimate_text_bytes(spark, store_path), cell_limit
        )
    return output


def score_hit_log(
    hits: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    parameters: ScoreParameters,
) -> JobOutput:
    """Write each client's dense score vector to ``vectors``; report skipped and unmapped hits."""
    shuffle_settings = sized_shuffles(hits.sparkSession, estimate_total_bytes(hits))
    with new_output(hits.sparkSession, output_path) as output, shuffle_settings:
        scores_with_counts = as_table(
            score_hits_with_unused_counts(hits, dictionary, parameters), "hit-tallies"
        )
        scores = with_vector(
            scores_with_counts.filter("client_id IS NOT NULL"),
            parameters.category_count,
        )
        output.write_table("vectors", scores.select("client_id", "features"))
        metrics = scores_with_counts.selectExpr(
            "count(client_id) AS scored_clients",
            "coalesce(sum(IF(client_id IS NULL, unused_hits, 0)), 0) AS skipped_hits",
            "coalesce(sum(IF(client_id IS NULL, 0, unused_hits)), 0) AS unmapped_hits",
        )
        output.report.update(metrics.first().asDict())
    return output


def _write_merge(
    output: JobOutput,
    hits: DataFrame,
    cells: DataFrame,
    store_bytes: int,
    cell_limit: int,
) -> DataFrame:
    validated_hits = validate_hits(hits)
    sample_fraction = get_sample_fraction(hits)
    skipped_or_sampled, sample = _extract_skipped_and_sample(
        validated_hits, sample_fraction
    )
    hit_bytes = ceil(estimate_total_bytes(sample.drop("reason")) / sample_fraction)
    with sized_shuffles(output.spark, hit_bytes + store_bytes):
        _quarantine_skipped(output, skipped_or_sampled)
        merge_result = merge_visits(
            cells, aggregate_visit_views(validated_hits, sample), cell_limit
        )
        output.quarantine("visits", merge_result.refused_views)
        output.report["version"] = next_version(cells)
        return output.write_table("histories", merge_result.histories)


def _extract_skipped_and_sample(
    validated_hits: DataFrame, sample_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Scan the log once and return all skipped or sampled hits, and the sample on its own.

    The sample is only used to size tasks and detect skewed visits. Sessionization uses the full log.
    """
    flagged_hits = validated_hits.selectExpr(
        "*", f"rand(0) < {sample_fraction} AS _is_sampled"
    )
    skipped_or_sampled = as_table(
        flagged_hits.filter("reason IS NOT NULL OR _is_sampled"), "hit-excerpt"
    )
    return skipped_or_sampled.drop("_is_sampled"), skipped_or_sampled.filter(
        "_is_sampled"
    ).drop("_is_sampled")


def _quarantine_skipped(output: JobOutput, validated_hits: DataFrame) -> None:
    output.quarantine("hits", validated_hits.filter("reason IS NOT NULL").distinct())

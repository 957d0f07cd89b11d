"""Jobs on the store's version history: point-in-time lookups, change export and visit recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from warmtrail import schemas
from warmtrail.errors import HorizonError
from warmtrail.formats import HISTORY_CELL, VALID_CELL, CellMapping
from warmtrail.functions.sql import columns
from warmtrail.operators import restoring
from warmtrail.operators.appending import CELL_LIMIT_BYTES
from warmtrail.operators.cells import next_version, to_cells
from warmtrail.operators.fetching import fetch_cells
from warmtrail.operators.joins import collect_keys_if_small, prefilter_by_keys
from warmtrail.operators.recovery import find_lost_visits
from warmtrail.operators.versions import (
    get_changed_cells,
    build_flag_periods,
    build_flag_periods_from_horizon,
)
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources import files
from warmtrail.sources.scratch import as_table, own_scratch
from warmtrail.sources.store import (
    StoreParts,
    read_clients,
    read_latest,
    read_store,
    upsert_cells,
)


def fetch_clients(requests: DataFrame, store_path: str, output_path: str) -> JobOutput:
    """Look up cells for a ``requests`` table of any size; see :func:`.fetching.fetch_cells`.

    Writes the matching ``cells`` and the ``unanswered`` requests, and reports both row counts.
    Without a ``before`` column, all requests return the latest cells. Requests for a few
    clients scan only those clients' buckets in a compacted or bucketed store.

    History before the store's retention horizon is unavailable, so ``requests`` for that range
    are quarantined to avoid returning incorrect results.
    """
    spark = requests.sparkSession
    if "before" not in requests.columns:
        requests = requests.selectExpr("*", "bigint(NULL) AS before")
    schemas.require_columns(requests, schemas.REQUESTS)
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path) as output, own_scratch(spark):
        cells = _read_requested_cells(requests, store_path)
        # Read the horizon after listing the cells so it never lags them, even during compaction.
        if (horizon := StoreParts.of(spark, store_path).horizon) is not None:
            before_horizon = requests.filter(f"before <= {horizon}L")
            output.quarantine(
                "requests", before_horizon.withColumn("reason", lit("before_horizon"))
            )
            requests = requests.filter(f"before IS NULL OR before > {horizon}L")
        result = fetch_cells(cells, requests)
        output.report |= {
            "cells": output.write_table("cells", result.cells).count(),
            "unanswered_requests": output.write_table(
                "unanswered", result.unanswered
            ).count(),
        }
    return output


def export_changes(
    spark: SparkSession, store_path: str, output_path: str, since: int
) -> JobOutput:
    """Write the ``changes`` after version ``since``; see :func:`.versions.get_changed_cells`.

    Finds clients with newer writes first, so only their values are shuffled. If there are few,
    only their buckets are scanned for old versions. The report's ``until`` is the highest
    version covered: pass it as the next ``since``, or a lower one if writes can arrive late.

    Raises:
        HorizonError: ``since`` is before the store's retention horizon. Nothing is published.
    """
    newer_cells = read_latest(spark, store_path).filter(f"version > {since}L")
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path) as output, own_scratch(spark):
        updated_clients = newer_cells.groupBy("row_key").agg(
            *columns("max(version) AS version")
        )
        updated_clients = as_table(updated_clients, "written-clients")
        until = updated_clients.selectExpr(f"coalesce(max(version), {since}L)").first()[
            0
        ]
        cells = _read_client_versions(
            updated_clients.select("row_key"), store_path
        ).filter(f"version <= {until}L")
        if (
            horizon := StoreParts.of(spark, store_path).horizon
        ) is not None and since < horizon:
            raise HorizonError(
                f"version {since} is before the store's horizon, {horizon}"
            )
        metrics = output.write_table(
            "changes", get_changed_cells(cells, since)
        ).selectExpr(
            "count_if(change = 'inserted') AS inserted_cells",
            "count_if(change = 'updated') AS updated_cells",
        )
        output.report = metrics.first().asDict() | {"until": until}
    return output


def read_periods(
    spark: SparkSession, store_path: str, mapping: CellMapping = VALID_CELL
) -> DataFrame:
    """Return a flag's periods; see :func:`.versions.build_flag_periods`.

    A period's start is null if it may predate the retained history.
    """
    cells = read_store(spark, store_path)
    if (horizon := StoreParts.of(spark, store_path).horizon) is None:
        return build_flag_periods(cells, mapping)
    return build_flag_periods_from_horizon(cells, horizon, mapping)


def export_periods(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    mapping: CellMapping = VALID_CELL,
) -> JobOutput:
    """Write the ``periods`` from :func:`read_periods` and count those with an unknown start."""
    periods = read_periods(spark, store_path, mapping)
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path) as output:
        metrics = output.write_table("periods", periods).selectExpr(
            "count(*) AS periods", "count_if(from_version IS NULL) AS unknown_starts"
        )
        output.report = metrics.first().asDict()
    return output


def recover_visits(spark: SparkSession, store_path: str, output_path: str) -> JobOutput:
    """Write the ``visits`` from :func:`.recovery.find_lost_visits` and count them by cause.

    Does not modify the store. Run before compaction to include values that lost a version tie.
    """
    cells = read_store(spark, store_path)
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path) as output:
        metrics = output.write_table("visits", find_lost_visits(cells)).selectExpr(
            "count_if(cause = 'overwritten') AS overwritten_visits",
            "count_if(cause = 'damaged') AS damaged_visits",
        )
        output.report = metrics.first().asDict()
    return output


def restore_visits(
    visits: DataFrame,
    store_path: str,
    output_path: str,
    strict: bool = False,
    cell_limit: int = CELL_LIMIT_BYTES,
) -> JobOutput:
    """Merge selected rows from :func:`recover_visits` into the store at a new highest version.

    The caller selects the rows, since intentionally expired visits are also reported as lost.
    ``histories`` records the outcome for each client; see :func:`.restoring.restore_histories`.
    Invalid ``visits`` are quarantined first. The store is updated in a single final upsert.
    """
    spark = visits.sparkSession
    validated = restoring.validate_recovered(visits)
    cells = read_latest(spark, store_path)
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path, strict) as output, own_scratch(spark):
        output.quarantine("visits", validated.filter("reason IS NOT NULL"))
        merged = restoring.restore_histories(
            cells, validated.filter("reason IS NULL"), cell_limit
        )
        histories = output.write_table("histories", merged)
        version = next_version(cells)
        metrics = histories.selectExpr(
            "coalesce(sum(restored_visits), 0) AS restored_visits",
            *(
                f"count_if(status = '{status}') AS {status}_clients"
                for status in restoring.STATUSES
            ),
        )
        output.report |= metrics.first().asDict()
        if output.report["restored_visits"]:
            changed = histories.filter(restoring.IS_WRITTEN)
            upsert_cells(
                to_cells(changed, "client_id", [HISTORY_CELL], version), store_path
            )
            output.report["version"] = version
    return output


def _read_requested_cells(requests: DataFrame, store_path: str) -> DataFrame:
    """Read the requested clients' cells, scanning version history only if a request needs it."""
    spark = requests.sparkSession
    clients = as_table(
        requests.selectExpr("client_id AS row_key").dropna().distinct(), "clients"
    )
    if requests.filter("before IS NOT NULL").isEmpty():
        return prefilter_by_keys(read_latest(spark, store_path), clients)
    return _read_client_versions(clients, store_path)


def _read_client_versions(clients: DataFrame, store_path: str) -> DataFrame:
    """Read all versions of the distinct ``row_key`` values in ``clients``.

    The prefilter is approximate, so the result may include a few other keys.
    """
    spark = clients.sparkSession
    if (row_keys := collect_keys_if_small(clients)) is None:
        return prefilter_by_keys(read_store(spark, store_path), clients)
    # Materialize to avoid skew: otherwise one bucket task processes every version of a hot key.
    return as_table(read_clients(spark, store_path, row_keys), "requested-cells")

"""Jobs that read from and write to the client store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warmtrail.formats import HISTORY_CELL, CellMapping
from warmtrail.operators import upkeep
from warmtrail.operators.cells import (
    validate_bindings,
    get_latest_cells,
    next_version,
    to_cells,
)
from warmtrail.operators.clients import (
    validate_records,
    decode_clients,
    filter_readable,
    get_readable_clients,
    records_to_cells,
    stored_clients,
    stored_histories,
)
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources import files
from warmtrail.sources.scratch import cached
from warmtrail.sources.store import StoreParts, read_latest, read_store, upsert_cells


def snapshot_store(
    spark: SparkSession, store_path: str, output_path: str, buckets: int | None = None
) -> JobOutput:
    """Write the latest version of every cell to ``cells``, which can itself be used as a store.

    With ``buckets`` it is bucketed by client, like a compacted store; otherwise it is unbucketed.
    """
    cells = get_latest_cells(read_latest(spark, store_path))
    files.require_outside(spark, output_path, store_path)
    with new_output(spark, output_path) as output:
        if buckets:
            StoreParts(spark, output.folder("cells")).add_compaction(cells, buckets)
            written = read_store(spark, output.folder("cells"))
        else:
            written = output.write_table("cells", cells)
        output.report["cells"] = written.count()
    return output


def import_clients(
    spark: SparkSession, store_path: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Decode the store into ``clients``, a typed table with nested visits and views.

    Unreadable ``clients`` are quarantined with the raw text of their three cells.
    """
    clients = stored_clients(read_latest(spark, store_path))
    with new_output(spark, output_path, strict) as output, cached(clients):
        unreadable = clients.filter("status != 'ok'").withColumnRenamed(
            "status", "reason"
        )
        output.quarantine("clients", unreadable)
        decoded = decode_clients(filter_readable(clients))
        output.report["imported_clients"] = output.write_table(
            "clients", decoded
        ).count()
    return output


def write_clients(
    records: DataFrame, store_path: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Upsert each typed client record into the store as three cells at the record's ``version``.

    Invalid ``records`` are quarantined first, so a strict run fails before the store changes.
    """
    validated = validate_records(records)
    with new_output(records.sparkSession, output_path, strict) as output:
        output.quarantine("records", validated.filter("reason IS NOT NULL"))
        output.report["cells_written"] = upsert_cells(
            records_to_cells(validated), store_path
        ).count()
    return output


def write_bound_table(
    df: DataFrame,
    key: str,
    mappings: Sequence[CellMapping],
    version: int,
    store_path: str,
    output_path: str,
    strict: bool = False,
) -> JobOutput:
    """Upsert a keyed table into a store, writing one text cell per row and mapping.

    ``rows`` with a null in the key or any mapped column are quarantined in full.
    """
    validated = validate_bindings(df, key, mappings)
    cells = to_cells(validated.filter("reason IS NULL"), key, mappings, version)
    with new_output(df.sparkSession, output_path, strict) as output:
        output.quarantine("rows", validated.filter("reason IS NOT NULL"))
        output.report["cells_written"] = upsert_cells(cells, store_path).count()
    return output


def repair_store(spark: SparkSession, store_path: str, output_path: str) -> JobOutput:
    """Drop invalid visits and views from stored histories and record changes in ``histories``."""
    cells = read_latest(spark, store_path)
    repaired = upkeep.repair_histories(stored_histories(cells))
    return _replace_histories(repaired, next_version(cells), store_path, output_path)


def expire_visits(
    spark: SparkSession, store_path: str, output_path: str, before: date
) -> JobOutput:
    """Drop stored visits dated earlier than ``before`` and record changes in ``histories``.

    Older versions retain those visits until the store is replaced by a snapshot of it.
    """
    cells = read_latest(spark, store_path)
    pruned = upkeep.expire_visits(get_readable_clients(cells), before)
    return _replace_histories(pruned, next_version(cells), store_path, output_path)


def _replace_histories(
    histories: DataFrame, version: int, store_path: str, output_path: str
) -> JobOutput:
    with new_output(histories.sparkSession, output_path) as output:
        changed = output.write_table("histories", histories)
        upsert_cells(
            to_cells(changed, "client_id", [HISTORY_CELL], version), store_path
        )
        output.report.update(version=version, changed_histories=changed.count())
    return output

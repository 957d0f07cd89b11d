"""Queries on the wide-column store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warmtrail.formats import CellMapping
from warmtrail.operators.cells import VERSION_KEY, get_latest_cells
from warmtrail.operators.clients import (
    validate_records,
    decode_clients,
    records_to_cells,
)
from warmtrail.operators.erasure import find_invalid_clients
from warmtrail.plans import compaction, erasure, versions
from warmtrail.plans import store as jobs
from warmtrail.queries.settings import Site
from warmtrail.sources.store import read_store, read_versions
from warmtrail.sources.tables import read_table

# Versions are epoch milliseconds: midnight UTC on 1 and 20 September 2013.
CHANGES_SINCE = 1_377_993_600_000
CONTACT_VERSION = 1_379_635_200_000

RETAINED_FROM = date(2013, 6, 1)

CONTACT_CELLS = (
    CellMapping("contact", "client", "client_id"),
    CellMapping("contact", "campaign", "campaign"),
    CellMapping("contact", "sent", "sent_on"),
    CellMapping("outcome", "responded", "responded"),
)

# Pruned read schema with only the fields that the client import summary needs.
_FREQUENCIES = (
    "client_id string, is_fictive boolean, is_valid boolean,"
    " visits array<struct<views: array<struct<freq: int>>>>"
)


def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each cell."""
    return get_latest_cells(Site(spark, data_dir).latest_cells())


def cell_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the latest version of each cell."""
    site = Site(spark, data_dir)
    return jobs.snapshot_store(spark, site.store_path, site.scratch("snapshot")).table(
        "cells"
    )


def cells_to_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode parseable clients into typed records with nested visits and views."""
    return decode_clients(Site(spark, data_dir).clients())


def clients_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pending record that passes validation as three cells."""
    return records_to_cells(validate_records(Site(spark, data_dir).records()))


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of upserting the pending records, without writing to the store."""
    existing_cells = Site(spark, data_dir).latest_cells()
    return get_latest_cells(
        existing_cells.unionByName(clients_to_cells(spark, data_dir))
    )


def write_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending records into a copy of the store and return its latest cells."""
    site = Site(spark, data_dir)
    store_path = site.working_store()
    jobs.write_clients(site.records(), store_path, site.scratch("upsert"))
    return get_latest_cells(read_store(spark, store_path))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending records in two batches, compact after each, and return all versions."""
    site = Site(spark, data_dir)
    store_path = site.working_store()
    for batch_id in (0, 1):
        records = site.records().filter(f"pmod(record_id, 2) = {batch_id}")
        jobs.write_clients(records, store_path, site.scratch("upsert"))
        compaction.compact_store(spark, store_path, site.scratch("compaction"))
    return read_versions(spark, store_path).select(*VERSION_KEY, "value", "is_current")


def trim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and return a copy of the store, dropping versions superseded as of 1 September."""
    site = Site(spark, data_dir)
    store_path = site.working_store()
    compaction.compact_store(
        spark, store_path, site.scratch("compaction"), horizon=CHANGES_SINCE
    )
    return read_versions(spark, store_path).select(*VERSION_KEY, "value", "is_current")


def fetch_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the store by client and fetch each contact's cells as of the start of its send day."""
    site = Site(spark, data_dir)
    store_path = compaction.arrange_store(
        spark, site.store_path, site.scratch("store")
    ).path
    cutoff_expr = "unix_date(sent_on) * 86400000L AS before"
    requests = site.contacts().selectExpr("contact_id", "client_id", cutoff_expr)
    output = versions.fetch_clients(requests, store_path, site.scratch("fetched"))
    return output.table("cells").drop("before")


def recover_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits from older versions that a later write overwrote or corrupted."""
    site = Site(spark, data_dir)
    output = versions.recover_visits(spark, site.store_path, site.scratch("recovered"))
    return output.table("visits")


def restore_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all lost visits in a copy of the store and return the outcome for each history."""
    site = Site(spark, data_dir)
    lost_visits = recover_visits(spark, data_dir)
    output = versions.restore_visits(
        lost_visits, site.working_store(), site.scratch("restored")
    )
    return output.table("histories")


def import_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the store into a typed table and return each client's import status and totals."""
    site = Site(spark, data_dir)
    output = jobs.import_clients(spark, site.store_path, site.scratch("clients"))
    imported = (
        read_table(spark, output.folder("clients"), _FREQUENCIES)
        .selectExpr("*", "flatten(visits.views).freq AS freqs")
        .selectExpr(
            "client_id",
            "'ok' AS status",
            "is_fictive",
            "is_valid",
            "bigint(size(visits)) AS visit_count",
            "bigint(size(freqs)) AS view_count",
            "aggregate(freqs, 0L, (total, freq) -> total + freq) AS total_freq",
        )
    )
    quarantined = output.quarantined("clients").selectExpr(
        "client_id", "reason AS status"
    )
    return imported.unionByName(quarantined, allowMissingColumns=True)


def custom_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign contacts to a new store, four cells each, and read the cells back."""
    site = Site(spark, data_dir)
    store_path = site.scratch("contact-store")
    output_path = site.scratch("contact-upsert")
    jobs.write_bound_table(
        site.contacts(),
        "contact_id",
        CONTACT_CELLS,
        CONTACT_VERSION,
        store_path,
        output_path,
    )
    return read_store(spark, store_path).drop("version")


def repair_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop malformed visits and views in a copy of the store and return the repaired histories."""
    site = Site(spark, data_dir)
    return jobs.repair_store(spark, site.working_store(), site.scratch("repair")).table(
        "histories"
    )


def expire_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop visits before June in a copy of the store and return the updated histories."""
    site = Site(spark, data_dir)
    output = jobs.expire_visits(
        spark, site.working_store(), site.scratch("expiry"), RETAINED_FROM
    )
    return output.table("histories")


def erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all tables without invalid clients; return removed row counts per client and table."""
    site = Site(spark, data_dir)
    invalid_ids = find_invalid_clients(site.latest_cells())
    return erasure.erase_clients(invalid_ids, data_dir, site.scratch("erased")).table(
        "receipts"
    )


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells inserted or updated since 1 September."""
    site = Site(spark, data_dir)
    output = versions.export_changes(
        spark, site.store_path, site.scratch("changes"), CHANGES_SINCE
    )
    return output.table("changes")


def validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each client's valid and invalid periods from its validity flag's version history."""
    return versions.read_periods(spark, Site(spark, data_dir).store_path)

"""Job that erases clients from every table containing their data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from warmtrail import schemas
from warmtrail.errors import VerificationError
from warmtrail.functions.sql import columns, literal
from warmtrail.operators import erasure
from warmtrail.operators.erasure import OwnershipRule
from warmtrail.operators.joins import fits_broadcast
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources import files
from warmtrail.sources.dataset import Dataset
from warmtrail.sources.scratch import as_table, own_scratch
from warmtrail.sources.store import StoreParts, read_validated_store, read_store
from warmtrail.sources.tables import read_checked
from warmtrail.sources.text import read_lines, read_ordered_lines, write_lines

STORE = "store_cells"
SCORE_LINES = "score_archive"

_TABLES = {
    "page_hits": schemas.PAGE_HITS,
    "client_records": schemas.CLIENT_RECORDS,
    "partner_rows": schemas.PARTNER_ROWS,
    "campaign_responses": schemas.CAMPAIGN_RESPONSES,
}


def erase_clients(clients: DataFrame, data_path: str, output_path: str) -> JobOutput:
    """Copy the site's tables, excluding all rows for the ``client_id`` values in ``clients``.

    This covers every version of their cells, their hits and the anonymous hits attributed to them,
    their records, partner rows and contacts, and every score line prefixed with their ID.

    Writes each table as ``<name>.parquet`` with all its columns, and the score lines in their
    original order to the text folder ``score_archive``. The output can be the ``data_path`` of a
    later erasure. ``receipts`` records ``removed_rows`` per client and table, and the report counts
    the rows read, removed and kept. Inputs are not modified: the caller must delete them. The job's
    intermediate ID, cookie and hit tables are removed from scratch space, even on failure.

    A compacted store keeps its bucketing and retention horizon. Replaced parts are not copied.

    Raises:
        VerificationError: A copy, when read back, does not contain exactly the rows that should be
            retained. Nothing is published.
    """
    schemas.require_columns(clients, "client_id string")
    spark = clients.sparkSession
    data = Dataset(spark, data_path)
    parts = StoreParts.of(spark, data.store_path)
    cells = (
        parts.read(parts.live)
        if parts.compactions
        else read_validated_store(spark, parts.path)
    )
    tables = {
        STORE: cells,
        **{
            name: read_checked(spark, data.path(name), schema)
            for name, schema in _TABLES.items()
        },
        SCORE_LINES: _read_score_lines(data),
    }
    files.require_outside(
        spark, output_path, *map(data.path, tables), f"{data_path}/{SCORE_LINES}"
    )
    with new_output(spark, output_path) as output, own_scratch(spark):
        client_ids = (
            clients.select("client_id").filter("client_id IS NOT NULL").distinct()
        )
        client_ids = as_table(client_ids, "erased-clients")
        rules = _build_erasure_rules(client_ids, tables)
        removed_counts = {}
        for name, rows in tables.items():
            if name == STORE and parts.compactions:
                copy = _write_compacted_copy(output, parts, rules[name])
            else:
                copy = _write_copy(
                    output, name, erasure.unclaimed_rows(rows, rules[name])
                )
            source_stats = as_table(
                erasure.tally(rows.to(copy.schema), rules[name]), "tally"
            )
            output.report[name] = _verify_erasure(name, source_stats, copy, rules[name])
            removed_counts[name] = erasure.count_matched_rows(source_stats, rules[name])
        output.write_table("receipts", _build_receipts(client_ids, removed_counts))
        output.report["erased_clients"] = client_ids.count()
    return output


def _read_score_lines(data: Dataset) -> DataFrame:
    """Read the score lines table, falling back to the text folder written by an earlier erasure."""
    if files.exists(data.spark, data.path(SCORE_LINES)):
        return data.archive_lines()
    return read_ordered_lines(data.spark, f"{data.folder}/{SCORE_LINES}")


def _build_erasure_rules(
    clients: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, list[OwnershipRule]]:
    client_id_rule = erasure.build_client_id_rule(clients)
    return {name: [client_id_rule] for name in tables} | {
        STORE: [client_id_rule._replace(key="row_key")],
        "page_hits": [
            client_id_rule,
            erasure.build_anonymous_hit_rule(clients, tables["page_hits"]),
        ],
        SCORE_LINES: [erasure.build_line_prefix_rule(clients, tables[SCORE_LINES])],
    }


def _write_copy(output: JobOutput, name: str, kept: DataFrame) -> DataFrame:
    """Write a table's retained rows and return them as read back from the files."""
    if name != SCORE_LINES:
        return output.write_table(f"{name}.parquet", kept)
    write_lines(kept.orderBy("position"), output.folder(name))
    return read_lines(output.spark, output.folder(name))


def _write_compacted_copy(
    output: JobOutput, parts: StoreParts, rules: Sequence[OwnershipRule]
) -> DataFrame:
    """Like :func:`_write_copy`, but copy each store part separately to preserve read performance."""
    folder = output.folder(f"{STORE}.parquet")
    requires_shuffle = not all(
        fits_broadcast(rule.values, rule.value_bytes) for rule in rules
    )
    parts.copy_to(
        folder,
        lambda cells: erasure.unclaimed_rows(cells, rules),
        regroup=requires_shuffle,
    )
    return read_store(output.spark, folder)


def _verify_erasure(
    name: str, source_stats: DataFrame, copy: DataFrame, rules: Sequence[OwnershipRule]
) -> dict[str, int]:
    before = erasure.digest(source_stats, rules)
    after = erasure.digest(erasure.tally(copy, rules), rules)
    if after != before._replace(claimed=0):
        raise VerificationError(
            f"the copy of {name} has {after}, but the input has {before}"
        )
    return {
        "read": before.claimed + before.others,
        "removed": before.claimed,
        "kept": after.others,
    }


def _build_receipts(
    clients: DataFrame, removed_counts: Mapping[str, DataFrame]
) -> DataFrame:
    table_name_expr = (
        f"explode(array({', '.join(map(literal, removed_counts))})) AS table_name"
    )
    receipts = clients.selectExpr("client_id", table_name_expr, "0L AS removed_rows")
    for name, client_counts in removed_counts.items():
        receipts = receipts.unionByName(
            client_counts.selectExpr("*", f"{literal(name)} AS table_name")
        )
    total_expr = "sum(removed_rows) AS removed_rows"
    return receipts.groupBy("client_id", "table_name").agg(*columns(total_expr))

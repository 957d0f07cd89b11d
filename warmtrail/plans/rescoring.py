"""Incrementally sync a score table with the store by rescoring only the upserted clients."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail import schemas
from warmtrail.functions.sql import columns
from warmtrail.operators.clients import (
    validate_records,
    records_to_cells,
    stored_clients,
)
from warmtrail.operators.joins import prefilter_by_keys
from warmtrail.operators.scoring import score_cells, score_clients
from warmtrail.parameters import ScoreParameters
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources.store import read_latest, upsert_cells
from warmtrail.sources.tables import KeyedTable

_KEY = ("client_id",)


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sparse score table at ``path``, keyed by client."""
    return KeyedTable(spark, path, schemas.SCORES, _KEY)


def write_and_rescore(
    records: DataFrame,
    store_path: str,
    dictionary: DataFrame,
    table_path: str,
    output_path: str,
    parameters: ScoreParameters,
) -> JobOutput:
    """Upsert ``records`` into the store, and their clients' new scores into the score table.

    An empty score table is first backfilled from the whole store; later calls must use the same
    dictionary and parameters. Unwritable ``records`` are quarantined, and the report includes the
    new ``score_batch``. Scores are derived from the store alone, so repeated or restarted calls
    produce the same scores.
    """
    spark = records.sparkSession
    table = score_table(spark, table_path)
    validated_records = validate_records(records)
    with new_output(spark, output_path) as output:
        output.quarantine("records", validated_records.filter("reason IS NOT NULL"))
        if table.next_batch() == 0:
            table.upsert(
                score_cells(read_latest(spark, store_path), dictionary, parameters), 0
            )
        written_cells = upsert_cells(records_to_cells(validated_records), store_path)
        upserted_keys = written_cells.select("row_key").distinct()
        clients = stored_clients(
            prefilter_by_keys(read_latest(spark, store_path), upserted_keys)
        )
        clients = clients.join(upserted_keys.toDF("client_id"), "client_id", "semi")
        output.report["score_batch"] = batch_id = table.next_batch()
        table.upsert(score_clients(clients, dictionary, parameters), batch_id)
    return output


def get_scores_with_change(table: KeyedTable, since_batch: int) -> DataFrame:
    """Return the current scores with their ``change`` type since ``since_batch``, inclusive."""
    latest_score_expr = (
        "max_by(struct(status, heat, sort_array(map_entries(totals)) AS totals), batch)"
    )
    old_and_new_scores = (
        table.history()
        .groupBy("client_id")
        .agg(
            *columns(
                f"{latest_score_expr} FILTER (WHERE batch < {since_batch}) AS old",
                f"{latest_score_expr} AS new",
            )
        )
    )
    change_expr = "IF(old IS NULL, 'inserted', IF(old = new, 'unchanged', 'updated'))"
    return old_and_new_scores.selectExpr(
        "client_id",
        f"{change_expr} AS change",
        "new.status",
        "new.heat",
        "map_from_entries(new.totals) AS totals",
    )

"""Streaming reads from and writes to the client store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail import schemas
from warmtrail.functions.sql import is_one_of
from warmtrail.operators.clients import (
    validate_records,
    records_to_cells,
    stored_clients,
)
from warmtrail.operators.scoring import score_clients
from warmtrail.parameters import ScoreParameters
from warmtrail.plans.compaction import compact_recent_writes
from warmtrail.plans.output import QUARANTINE
from warmtrail.plans.rescoring import score_table
from warmtrail.sources import files
from warmtrail.sources.scratch import cached, checkpoint
from warmtrail.sources.store import COMPACTION_NAME_EXPR, StoreParts, upsert_cells
from warmtrail.sources.tables import KeyedTable, batch_path, publish_once
from warmtrail.streaming.runner import StreamOptions, read_stream, start, upsert_batch


def stream_records(
    records: DataFrame,
    store_path: str,
    output_path: str,
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Upsert incoming client records into the store and write invalid ones to ``quarantine``.

    A batch's quarantine folder is published last and acts as its commit marker. If the stream stops
    before that, the cells are rewritten on restart, which is idempotent for readers of the store.

    The stream compacts its small writes to the store every ``options.compact_every`` batches.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write(quarantine_path: str) -> None:
            upsert_cells(records_to_cells(batch_df), store_path)
            batch_df.filter("reason IS NOT NULL").write.parquet(quarantine_path)

        publish_once(
            batch_df.sparkSession,
            batch_path(f"{output_path}/{QUARANTINE}", batch_id),
            write,
        )

    compact = partial(compact_recent_writes, records.sparkSession, store_path)
    return start(
        validate_records(records), handle_batch, output_path, options, [compact]
    )


def read_store_stream(
    spark: SparkSession, store_path: str, output_path: str, files_per_batch: int
) -> DataFrame:
    """Read a store's cells as a stream for the job checkpointed under ``output_path``.

    The stream begins with a full snapshot of the store on the job's first run, followed by upserts
    only. Later compactions contain no new data, so their files are skipped.
    """
    start_path = f"{output_path}/start"
    compactions = StoreParts.of(spark, store_path).compactions

    def save_compaction_names(folder: str) -> None:
        files.write_json(spark, f"{folder}/compactions.json", compactions)

    cells = read_stream(spark, store_path, schemas.CELLS, files_per_batch)
    publish_once(spark, start_path, save_compaction_names)
    initial_compactions = files.read_json(spark, f"{start_path}/compactions.json")
    return cells.filter(is_one_of(COMPACTION_NAME_EXPR, ["", *initial_compactions]))


def live_scores(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the score table maintained by :func:`stream_scores`."""
    return score_table(spark, f"{output_path}/scores")


def stream_scores(
    cells: DataFrame,
    dictionary: DataFrame,
    parameters: ScoreParameters,
    output_path: str,
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Incrementally update a score table from cell writes, which may arrive out of order.

    The state holds each client's three latest cells, and a batch emits only the clients it updates.
    Cost therefore scales with the batch size, and the store is never scanned. The dictionary is
    read once, when the stream starts.
    """
    table, dictionary = live_scores(cells.sparkSession, output_path), checkpoint(
        dictionary
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache to update state once: a dictionary too large to broadcast causes two batch scans.
        with cached(batch_df):
            upsert_batch(
                table, score_clients(batch_df, dictionary, parameters), batch_id
            )

    return start(
        stored_clients(cells), handle_batch, output_path, options, [table.compact]
    )

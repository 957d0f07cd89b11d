"""Nightly job that ingests records and hits, extends the dictionary, and scores every client."""

from collections.abc import Callable
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from warmtrail import schemas
from warmtrail.formats import CLIENT_CELLS
from warmtrail.operators.appending import histories_to_cells
from warmtrail.operators.dictionary import load_dictionary
from warmtrail.parameters import ScoreParameters
from warmtrail.plans.compaction import arrange_store
from warmtrail.plans.dictionary import refresh_dictionary
from warmtrail.plans.hits import merge_hits
from warmtrail.plans.output import (
    LINES,
    JobOutput,
    register_run_arguments,
    get_published_output,
    new_output,
)
from warmtrail.plans.scoring import score_store
from warmtrail.plans.store import write_clients
from warmtrail.sources import files
from warmtrail.sources.store import read_validated_store, upsert_cells
from warmtrail.sources.tables import read_checked
from warmtrail.sources.text import read_ordered_lines


class NightlyInputs(NamedTuple):
    """Paths to the store, pending records, hit log and dictionary text files."""

    store: str
    records: str
    hits: str
    dictionary: str


class NightlyRun(NamedTuple):
    """Outputs of the four stages, and summary metrics for the run."""

    records: JobOutput
    hits: JobOutput
    dictionary: JobOutput
    scores: JobOutput
    report: dict[str, Any]


def ingest_and_score(
    spark: SparkSession,
    inputs: NightlyInputs,
    output_path: str,
    parameters: ScoreParameters,
) -> NightlyRun:
    """Upsert the records, append the hits, extend the dictionary, and score the result.

    Inputs are not modified. ``output_path`` contains ``store``, the working copy that receives both
    upserts; ``records``, ``hits``, ``dictionary`` and ``scores``, each stage's output with its
    quarantine; and ``summary``, written last. To resume an interrupted run, call this again with
    unchanged inputs: completed stages are skipped, and the results match an uninterrupted run.

    The working copy is bucketed by client, so later stages shuffle at most this run's writes.

    Raises:
        AnalysisException: An input is missing. Nothing has been written.
        SchemaError: An input is missing a declared column. Nothing has been written.
        FileExistsError: ``output_path`` holds a run with different arguments or is inside an input.
    """
    read_validated_store(spark, inputs.store)
    records = read_checked(spark, inputs.records, schemas.CLIENT_RECORDS)
    hits = read_checked(spark, inputs.hits, schemas.PAGE_HITS)
    entries = load_dictionary(read_ordered_lines(spark, inputs.dictionary))
    files.require_outside(spark, output_path, *inputs)
    register_run_arguments(spark, output_path, inputs._asdict() | asdict(parameters))

    def run_stage(name: str, job: Callable[[str], JobOutput]) -> JobOutput:
        path = f"{output_path}/{name}"
        return get_published_output(spark, path) or job(path)

    store_path = f"{output_path}/store"
    if not files.exists(spark, store_path):
        arrange_store(spark, inputs.store, store_path)
    records_output = run_stage(
        "records", lambda path: write_clients(records, store_path, path)
    )
    # Publish the merge before the upsert: a merge retried afterwards would find no new visits.
    hits_output = run_stage("hits", lambda path: merge_hits(hits, store_path, path))
    new_cells = histories_to_cells(
        hits_output.table("histories"), hits_output.report["version"]
    )
    upsert_cells(new_cells, store_path, write_id="hits")
    dictionary_output = run_stage(
        "dictionary", lambda path: refresh_dictionary(spark, store_path, entries, path)
    )
    dictionary_path = dictionary_output.folder(LINES)
    scores_output = run_stage(
        "scores",
        lambda path: score_store(spark, store_path, dictionary_path, path, parameters),
    )
    summary = run_stage(
        "summary",
        lambda path: _write_summary(
            records_output, hits_output, dictionary_output, scores_output, path
        ),
    )
    return NightlyRun(
        records_output, hits_output, dictionary_output, scores_output, summary.report
    )


def _write_summary(
    records_output: JobOutput,
    hits_output: JobOutput,
    dictionary_output: JobOutput,
    scores_output: JobOutput,
    path: str,
) -> JobOutput:
    added_visits = hits_output.table("histories").selectExpr(
        "coalesce(sum(added_visits), 0)"
    )
    metrics = (
        records_output.report
        | hits_output.report
        | dictionary_output.report
        | scores_output.report
    )
    with new_output(scores_output.spark, path) as output:
        output.report = {
            "written_records": records_output.report["cells_written"]
            // len(CLIENT_CELLS),
            "added_visits": added_visits.first()[0],
            "added_pages": dictionary_output.table("entries")
            .filter("origin = 'added'")
            .count(),
            "scored_clients": scores_output.report["scored_clients"],
            **{
                name: count
                for name, count in metrics.items()
                if name.startswith("quarantined_")
            },
        }
    return output

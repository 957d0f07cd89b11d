"""Command-line interface with one subcommand per job. Each prints its report as JSON."""

import importlib
import inspect
import json
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail import queries, schemas
from warmtrail.operators.dictionary import load_dictionary
from warmtrail.parameters import DEFAULT_SIZES, ScoreParameters
from warmtrail.plans import (
    compaction,
    dictionary,
    erasure,
    hits,
    nightly,
    rescoring,
    scoring,
    store,
    versions,
)
from warmtrail.plans.output import new_output
from warmtrail.session import build_session
from warmtrail.sources.tables import read_table
from warmtrail.sources.text import read_ordered_lines, read_partitioned_lines
from warmtrail.streaming.dictionary import stream_dictionary
from warmtrail.streaming.heat import stream_heat
from warmtrail.streaming.hits import stream_traffic, stream_visits
from warmtrail.streaming.runner import StreamOptions, read_stream
from warmtrail.streaming.store import read_store_stream, stream_records, stream_scores

Report = dict[str, Any]
Handler = Callable[[SparkSession, Namespace], Report]

_PATH_OPTION_HELP = {
    "store": "the client store",
    "dictionary": "a text file or folder of page;category lines",
    "dictionaries": "a folder with one dictionary=<name>/ subfolder per dictionary",
    "advertisers": "a Parquet table of advertiser settings",
    "records": "a Parquet table of typed client records",
    "partner-rows": "a Parquet table of the partner's histories",
    "hits": "a Parquet table of page hits",
    "clients": "a Parquet table with the client_id of each client to erase",
    "requests": "a Parquet table with a client_id and, optionally, a version to look before",
    "visits": "a Parquet table of recovered visits",
    "lines": "a folder of score files",
    "score-table": "the keyed table of scores to keep current",
    "data": "a folder that holds the tables as <name>.parquet",
    "output": "the folder to publish; batch jobs refuse an existing one",
}
_DATE_OPTION = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, text in _PATH_OPTION_HELP.items()
    },
    **{
        name.replace("_", "-"): {
            "type": int,
            "default": size,
            "metavar": "N",
            "help": f"({size})",
        }
        for name, size in DEFAULT_SIZES.items()
    },
    "as-of": {**_DATE_OPTION, "help": "the scoring date"},
    "before": {**_DATE_OPTION, "help": "the first day to keep"},
    "strict": {
        "action": "store_true",
        "help": "fail on a bad record instead of quarantining it",
    },
    "buckets": {
        "type": int,
        "metavar": "N",
        "help": "over how many buckets to spread the clients",
    },
    "horizon": {
        "type": int,
        "metavar": "VERSION",
        "help": "forget the past before this version",
    },
    "since": {
        "required": True,
        "type": int,
        "metavar": "VERSION",
        "help": "the last one exported",
    },
    "interval": {"help": "keep running and poll this often, such as '1 minute'"},
    "files-per-batch": {"type": int, "default": 1000, "metavar": "N", "help": "(1000)"},
    "name": {"required": True, "help": "the query to run; see the README"},
}
_SCORE_OPTIONS = (
    "as-of",
    "range-days",
    "range-weeks",
    "range-months",
    "category-count",
)
_STREAM_OPTIONS = ("output", "interval", "files-per-batch")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        report = handler(spark or build_session(f"warmtrail {args.command}"), args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"warmtrail {args.command}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report, default=str))
    return 0


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in queries and return them keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="warmtrail", description="Score clients from their browsing."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("score", "store", "dictionary", "output", *_SCORE_OPTIONS, "strict")
def _score(spark: SparkSession, args: Namespace) -> Report:
    """Score every stored client and write the score lines."""
    return scoring.score_store(
        spark,
        args.store,
        args.dictionary,
        args.output,
        _build_score_parameters(args),
        args.strict,
    ).report


@_register_command("rebuild", "store", "output", *_SCORE_OPTIONS)
def _rebuild(spark: SparkSession, args: Namespace) -> Report:
    """Derive the dictionary, score with it and read the scores back; resumable if interrupted."""
    return scoring.rebuild_and_score(
        spark, args.store, args.output, _build_score_parameters(args)
    ).report


@_register_command(
    "nightly", "store", "records", "hits", "dictionary", "output", *_SCORE_OPTIONS
)
def _nightly(spark: SparkSession, args: Namespace) -> Report:
    """Ingest records and hits, extend the dictionary and score; resumable if interrupted."""
    inputs = nightly.NightlyInputs(args.store, args.records, args.hits, args.dictionary)
    return nightly.ingest_and_score(
        spark, inputs, args.output, _build_score_parameters(args)
    ).report


@_register_command(
    "score-advertisers", "store", "advertisers", "dictionaries", "output"
)
def _score_advertisers(spark: SparkSession, args: Namespace) -> Report:
    """Score the store for every advertiser, each with its own settings."""
    advertisers = read_table(spark, args.advertisers, schemas.ADVERTISERS)
    lines = read_partitioned_lines(spark, args.dictionaries, "dictionary")
    entries = load_dictionary(lines, per=["dictionary"])
    return scoring.score_advertisers(
        spark, args.store, advertisers, entries, args.output
    ).report


@_register_command(
    "score-with-partner",
    "store",
    "partner-rows",
    "dictionary",
    "output",
    *_SCORE_OPTIONS,
    "strict",
)
def _score_with_partner(spark: SparkSession, args: Namespace) -> Report:
    """Score clients on their combined stored and partner visits."""
    partner_rows = read_table(spark, args.partner_rows, schemas.PARTNER_ROWS)
    return scoring.score_store_with_partner(
        spark,
        args.store,
        partner_rows,
        _load_dictionary_entries(spark, args),
        args.output,
        _build_score_parameters(args),
        args.strict,
    ).report


@_register_command("score-hits", "hits", "dictionary", "output", *_SCORE_OPTIONS)
def _score_hits(spark: SparkSession, args: Namespace) -> Report:
    """Score clients directly from page hits."""
    hit_log = read_table(spark, args.hits, schemas.PAGE_HITS)
    return hits.score_hit_log(
        hit_log,
        _load_dictionary_entries(spark, args),
        args.output,
        _build_score_parameters(args),
    ).report


@_register_command(
    "rescore",
    "records",
    "store",
    "dictionary",
    "score-table",
    "output",
    *_SCORE_OPTIONS,
)
def _rescore(spark: SparkSession, args: Namespace) -> Report:
    """Upsert client records and update a score table, creating it if it does not exist."""
    records = spark.read.parquet(args.records)
    entries = _load_dictionary_entries(spark, args)
    return rescoring.write_and_rescore(
        records,
        args.store,
        entries,
        args.score_table,
        args.output,
        _build_score_parameters(args),
    ).report


@_register_command("check-scores", "lines", "output", "category-count", "strict")
def _check_scores(spark: SparkSession, args: Namespace) -> Report:
    """Validate and count the lines of score files."""
    return scoring.check_score_files(
        spark, args.lines, args.output, args.category_count, args.strict
    ).report


@_register_command("build-dictionary", "store", "output", "strict")
def _build_dictionary(spark: SparkSession, args: Namespace) -> Report:
    """Derive a dictionary from the categories embedded in the stored views."""
    return dictionary.build_dictionary(
        spark, args.store, args.output, args.strict
    ).report


@_register_command("refresh-dictionary", "store", "dictionary", "output", "strict")
def _refresh_dictionary(spark: SparkSession, args: Namespace) -> Report:
    """Write a copy of a dictionary, extended with any unmapped viewed pages."""
    return dictionary.refresh_dictionary(
        spark,
        args.store,
        _load_dictionary_entries(spark, args),
        args.output,
        args.strict,
    ).report


@_register_command("snapshot", "store", "output", "buckets")
def _snapshot(spark: SparkSession, args: Namespace) -> Report:
    """Save the current version of every cell."""
    return store.snapshot_store(spark, args.store, args.output, args.buckets).report


@_register_command("compact", "store", "output", "buckets", "horizon")
def _compact(spark: SparkSession, args: Namespace) -> Report:
    """Compact the store in place, retaining every version by default."""
    return compaction.compact_store(
        spark, args.store, args.output, args.buckets, args.horizon
    ).report


@_register_command("arrange", "store", "output", "buckets")
def _arrange(spark: SparkSession, args: Namespace) -> Report:
    """Copy the store with every version, bucketed by client."""
    parts = compaction.arrange_store(spark, args.store, args.output, args.buckets)
    return compaction.get_compaction_stats(parts)


@_register_command("fetch", "requests", "store", "output")
def _fetch(spark: SparkSession, args: Namespace) -> Report:
    """Fetch current or point-in-time cells for the requested clients."""
    return versions.fetch_clients(
        spark.read.parquet(args.requests), args.store, args.output
    ).report


@_register_command("changes", "store", "since", "output")
def _changes(spark: SparkSession, args: Namespace) -> Report:
    """Export the cells that were added or changed after a version."""
    return versions.export_changes(spark, args.store, args.output, args.since).report


@_register_command("periods", "store", "output")
def _periods(spark: SparkSession, args: Namespace) -> Report:
    """Export the periods during which each client was valid or invalid."""
    return versions.export_periods(spark, args.store, args.output).report


@_register_command("recover", "store", "output")
def _recover(spark: SparkSession, args: Namespace) -> Report:
    """Export visits that exist only in older versions of the histories."""
    return versions.recover_visits(spark, args.store, args.output).report


@_register_command("restore", "visits", "store", "output", "strict")
def _restore(spark: SparkSession, args: Namespace) -> Report:
    """Merge recovered visits back into the current histories."""
    visits = spark.read.parquet(args.visits)
    return versions.restore_visits(visits, args.store, args.output, args.strict).report


@_register_command("import-clients", "store", "output", "strict")
def _import_clients(spark: SparkSession, args: Namespace) -> Report:
    """Decode the store into a typed table of clients."""
    return store.import_clients(spark, args.store, args.output, args.strict).report


@_register_command("write-clients", "records", "store", "output", "strict")
def _write_clients(spark: SparkSession, args: Namespace) -> Report:
    """Upsert typed client records into the store."""
    records = spark.read.parquet(args.records)
    return store.write_clients(records, args.store, args.output, args.strict).report


@_register_command("repair", "store", "output")
def _repair(spark: SparkSession, args: Namespace) -> Report:
    """Drop invalid visits and views from the stored histories."""
    return store.repair_store(spark, args.store, args.output).report


@_register_command("expire", "store", "before", "output")
def _expire(spark: SparkSession, args: Namespace) -> Report:
    """Drop visits before a cutoff date from the stored histories."""
    return store.expire_visits(spark, args.store, args.output, args.before).report


@_register_command("erase", "clients", "data", "output")
def _erase(spark: SparkSession, args: Namespace) -> Report:
    """Copy all tables without the listed clients, verify the copies and write erasure receipts."""
    return erasure.erase_clients(
        spark.read.parquet(args.clients), args.data, args.output
    ).report


@_register_command("append-hits", "hits", "store", "output")
def _append_hits(spark: SparkSession, args: Namespace) -> Report:
    """Merge the visits in a log of page hits into the stored histories."""
    hit_log = read_table(spark, args.hits, schemas.PAGE_HITS)
    return hits.append_hits(hit_log, args.store, args.output).report


@_register_command("stream-records", "records", "store", *_STREAM_OPTIONS)
def _stream_records(spark: SparkSession, args: Namespace) -> Report:
    """Upsert client records into the store as they arrive."""
    records = read_stream(
        spark, args.records, schemas.CLIENT_RECORDS, args.files_per_batch
    )
    return _await_stream(
        stream_records(records, args.store, args.output, StreamOptions(args.interval))
    )


@_register_command(
    "stream-scores", "store", "dictionary", *_STREAM_OPTIONS, *_SCORE_OPTIONS
)
def _stream_scores(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally update a score table from new writes to the store."""
    cells = read_store_stream(spark, args.store, args.output, args.files_per_batch)
    entries = _load_dictionary_entries(spark, args)
    options = StreamOptions(args.interval)
    return _await_stream(
        stream_scores(
            cells, entries, _build_score_parameters(args), args.output, options
        )
    )


@_register_command("stream-visits", "hits", *_STREAM_OPTIONS)
def _stream_visits(spark: SparkSession, args: Namespace) -> Report:
    """Maintain a table of visits from incoming hits."""
    options = StreamOptions(args.interval)
    return _await_stream(
        stream_visits(_read_hit_stream(spark, args), args.output, options)
    )


@_register_command("stream-heat", "hits", *_STREAM_OPTIONS)
def _stream_heat(spark: SparkSession, args: Namespace) -> Report:
    """Update each client's heat score as hits arrive."""
    options = StreamOptions(args.interval)
    return _await_stream(
        stream_heat(_read_hit_stream(spark, args), args.output, options)
    )


@_register_command("stream-traffic", "hits", "dictionary", *_STREAM_OPTIONS)
def _stream_traffic(spark: SparkSession, args: Namespace) -> Report:
    """Count incoming hits per hour and category."""
    entries = _load_dictionary_entries(spark, args)
    options = StreamOptions(args.interval)
    return _await_stream(
        stream_traffic(_read_hit_stream(spark, args), entries, args.output, options)
    )


@_register_command("stream-dictionary", "hits", *_STREAM_OPTIONS)
def _stream_dictionary(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally build a dictionary from incoming hits."""
    options = StreamOptions(args.interval)
    return _await_stream(
        stream_dictionary(_read_hit_stream(spark, args), args.output, options)
    )


@_register_command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> Report:
    """Run a built-in query or report over a folder of tables, and save its result."""
    registry = find_queries()
    if args.name not in registry:
        raise ValueError(
            f"no query is named {args.name}; choose from {', '.join(sorted(registry))}"
        )
    with new_output(spark, args.output) as output:
        result = output.write_table("result", registry[args.name](spark, args.data))
        output.report["rows"] = result.count()
    return output.report


def _build_score_parameters(args: Namespace) -> ScoreParameters:
    return ScoreParameters(
        args.as_of, **{name: getattr(args, name) for name in DEFAULT_SIZES}
    )


def _load_dictionary_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_dictionary(read_ordered_lines(spark, args.dictionary))


def _read_hit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_stream(spark, args.hits, schemas.PAGE_HITS, args.files_per_batch)


def _await_stream(query: StreamingQuery) -> Report:
    query.awaitTermination()
    progress = query.lastProgress
    return {"last_batch": progress["batchId"] if progress else None}

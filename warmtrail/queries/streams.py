"""Queries that replay a table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail import schemas
from warmtrail.operators.cells import get_latest_cells
from warmtrail.operators.dictionary import parse_lines
from warmtrail.queries.settings import PARAMETERS, Site, to_score_lines
from warmtrail.sources.store import read_store
from warmtrail.streaming import dictionary, heat, hits, store
from warmtrail.streaming.runner import replay_table

REPLAY_BATCHES = 3


def stream_write_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending records into a copy of the store in micro-batches."""
    site = Site(spark, data_dir)
    records = _replay(site, "client_records", schemas.CLIENT_RECORDS)
    target = site.working_store()
    query = store.stream_records(records, target, site.scratch("stream"))
    query.awaitTermination()
    return get_latest_cells(read_store(spark, target))


def stream_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a score table from a stream of store cells."""
    site = Site(spark, data_dir)
    cells = _replay(site, "store_cells", schemas.CELLS)
    output_path = site.scratch("stream")
    query = store.stream_scores(cells, site.dictionary(), PARAMETERS, output_path)
    query.awaitTermination()
    return to_score_lines(
        store.live_scores(spark, output_path).read(), "client_id", "status"
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of visits from the hit stream."""
    site = Site(spark, data_dir)
    output_path = site.scratch("stream")
    hits.stream_visits(_replay_hits(site), output_path).awaitTermination()
    return hits.live_visits(spark, output_path).read()


def stream_client_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's heat score as hits arrive and the as-of date advances."""
    site = Site(spark, data_dir)
    output_path = site.scratch("stream")
    heat.stream_heat(_replay_hits(site), output_path).awaitTermination()
    return heat.read_current_heat(spark, output_path)


def stream_category_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed hits per hour and category, using the main dictionary."""
    site = Site(spark, data_dir)
    output_path = site.scratch("stream")
    query = hits.stream_traffic(_replay_hits(site), site.dictionary(), output_path)
    query.awaitTermination()
    return hits.live_traffic(spark, output_path).read()


def stream_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dictionary files from the hit stream, deduplicating by page and category."""
    site = Site(spark, data_dir)
    output_path = site.scratch("stream")
    dictionary.stream_dictionary(_replay_hits(site), output_path).awaitTermination()
    return parse_lines(dictionary.read_streamed_lines(spark, output_path)).select(
        "page", "category", "line"
    )


def _replay(site: Site, table: str, schema: str) -> DataFrame:
    return replay_table(site.spark, site.path(table), schema, REPLAY_BATCHES)


def _replay_hits(site: Site) -> DataFrame:
    return _replay(site, "page_hits", schemas.PAGE_HITS)

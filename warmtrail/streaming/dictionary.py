"""Incrementally update the derived dictionary from the live hit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail.operators.dictionary import (
    page_categories,
    find_unwritable_pages,
    with_dictionary_line,
)
from warmtrail.plans.output import LINES, QUARANTINE
from warmtrail.sources import files
from warmtrail.sources.tables import KeyedTable, batch_path, publish_once
from warmtrail.sources.text import read_lines, write_lines
from warmtrail.streaming.runner import StreamOptions, start

_PAIR_KEY = ["page", "category"]
_SEEN_PAIRS_SCHEMA = "page string, category int, line string"


def stream_dictionary(
    hits: DataFrame, output_path: str, options: StreamOptions | None = None
) -> StreamingQuery:
    """Append a line to ``lines`` for each new (page, category) pair.

    Pairs whose page would corrupt a line are written once to ``quarantine`` instead. Each batch is
    deduplicated map-side and then anti-joined against the table of previously seen pairs. Stateful
    deduplication would shuffle every hit for hot keys such as the home page.
    """
    spark = hits.sparkSession
    seen_pairs = KeyedTable(
        spark, f"{output_path}/pairs", _SEEN_PAIRS_SCHEMA, _PAIR_KEY
    )
    files.make_folder(spark, f"{output_path}/{LINES}")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_pairs = page_categories(batch_df).join(
            seen_pairs.history(), _PAIR_KEY, "left_anti"
        )
        seen_pairs.upsert(with_dictionary_line(unseen_pairs), batch_id)
        new_pairs = seen_pairs.history().filter(f"batch = {batch_id}")
        publish_once(
            spark,
            batch_path(f"{output_path}/{LINES}", batch_id),
            lambda path: write_lines(new_pairs.filter("line IS NOT NULL"), path),
        )
        publish_once(
            spark,
            batch_path(f"{output_path}/{QUARANTINE}", batch_id),
            find_unwritable_pages(new_pairs).write.parquet,
        )

    categorized_hits = hits.filter("page IS NOT NULL AND category_id IS NOT NULL")
    pairs = categorized_hits.select("page", "category_id")
    return start(pairs, handle_batch, output_path, options, [seen_pairs.compact])


def read_streamed_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the dictionary lines written so far."""
    return read_lines(spark, f"{output_path}/{LINES}")

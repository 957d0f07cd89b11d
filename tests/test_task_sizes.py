"""Test that larger inputs increase the task count, not the task size, without changing results.

All clients, hits and pages here are synthetic.
"""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.builders import (
    PARAMETERS,
    YESTERDAY,
    append_parquet_file,
    client,
    dictionary,
    make_df,
    make_hit,
    rows_of,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.analytics.traffic import category_transitions, page_importance
from warmtrail.models.page_categories import predict_page_categories
from warmtrail.operators import graphs, ordering, skew
from warmtrail.operators.hits import validate_hits, moves, pack_visits
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING
from warmtrail.operators.sizing import TASK_BYTES_SETTING, sized_shuffles
from warmtrail.operators.skew import (
    HOT_ROWS_SETTING,
    aggregate_with_skew_handling,
    split_hot,
)
from warmtrail.plans.hits import append_hits, sessionize_hits
from warmtrail.plans.nightly import NightlyInputs, ingest_and_score
from warmtrail.plans.scoring import score_advertisers
from warmtrail.session import session_settings, get_shuffle_partitions
from warmtrail.sources import store as store_source
from warmtrail.sources.scratch import checkpoint

CLIENT_COUNT = 400
STORED_VISIT = visit("18/09/2013", "/a:1:1")
NEW_VISIT = visit(YESTERDAY, "/a:1:1", "/b:1:1", verified="false")

# Half of what each of the session's four default partitions would get.
MAX_CLIENTS_PER_TASK = CLIENT_COUNT // 8


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        TASK_BYTES_SETTING: "10000",
        HOT_ROWS_SETTING: "100",
        # Make Spark plan these small tables as if they were large.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def make_hit_rows(client_count: int = CLIENT_COUNT) -> list[tuple]:
    """Build hit rows for one visit per client, from ``/a`` to ``/b``."""
    return [
        make_hit(2 * i + step, f"09-19 10:0{step}", f"c{i}", page=page)
        for i in range(client_count)
        for step, page in enumerate(["/a", "/b"])
    ]


def make_hits_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.PAGE_HITS)


def create_populated_store(directory: Path) -> str:
    return store(
        directory, *(client(f"c{i}", STORED_VISIT) for i in range(CLIENT_COUNT))
    )


def largest_task(result: DataFrame) -> int:
    """Return the maximum row count per partition, or per file for a file-backed result."""
    task = input_file_name() if result.inputFiles() else spark_partition_id()
    return max(
        count
        for _, count in result.select(task.alias("t")).groupBy("t").count().collect()
    )


def test_histories_are_merged_in_small_tasks(spark, tmp_path):
    initial_partitions = get_shuffle_partitions(spark)
    output = append_hits(
        make_hits_df(spark, make_hit_rows()),
        create_populated_store(tmp_path),
        str(tmp_path / "out"),
    )
    histories = output.table("histories")
    expected = ("appended", 1, f"{STORED_VISIT}\x02{NEW_VISIT}")
    assert rows_of(histories.drop("client_id")) == [expected] * CLIENT_COUNT
    assert largest_task(histories) <= MAX_CLIENTS_PER_TASK
    assert get_shuffle_partitions(spark) == initial_partitions


def test_size_estimation_and_skew_detection_share_one_sample(
    spark, tmp_path, monkeypatch
):
    loads, original_split = [], skew._split

    def spy_split(rows, keys, load, spread_by):
        loads.append(load)
        return original_split(rows, keys, load, spread_by)

    monkeypatch.setattr(skew, "_split", spy_split)
    crawler_hits = [make_hit(-i, "09-19 10:00", "crawler") for i in range(1, 1001)]
    anonymous_hits = [
        make_hit(i, "09-19 10:00", client_id=None) for i in range(1000, 1400)
    ]
    hits = make_hits_df(spark, [*crawler_hits, *anonymous_hits, *make_hit_rows(20)])
    with session_settings(spark, {HOT_ROWS_SETTING: "400"}):
        output = append_hits(
            hits, create_populated_store(tmp_path), str(tmp_path / "out")
        )
    assert [len(load.hot_hashes) for load in loads] == [1]
    crawler = output.table("histories").filter("client_id = 'crawler'")
    assert rows_of(crawler, "history") == [
        (visit(YESTERDAY, "/a:1:1000", verified="false"),)
    ]
    assert output.report["quarantined_hits"] == len(anonymous_hits)
    assert largest_task(output.quarantined("hits")) <= MAX_CLIENTS_PER_TASK


def test_key_exceeding_task_size_is_hot_regardless_of_row_share(spark):
    df = spark.range(10_000).selectExpr("IF(id < 500, -1, id) AS key")
    non_skewed, skewed = split_hot(df, ["key"])
    assert (non_skewed.count(), skewed.count()) == (9_500, 500)


def test_nightly_batch_larger_than_store_is_scored_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_source, "BUCKET_BYTES", 1000)
    (tmp_path / "pages.txt").write_text("/a;1\n")
    cookies = (Random(seed).randbytes(32).hex() for seed in range(CLIENT_COUNT))
    hit_rows = [
        make_hit(n, "09-19 10:00", f"c{n}", cookie, "/b")
        for n, cookie in enumerate(cookies)
    ]
    inputs = NightlyInputs(
        store=store(tmp_path, client("c0", STORED_VISIT)),
        records=append_parquet_file(tmp_path / "records", [], schemas.CLIENT_RECORDS),
        hits=append_parquet_file(tmp_path / "hits", hit_rows, schemas.PAGE_HITS),
        dictionary=str(tmp_path / "pages.txt"),
    )
    run = ingest_and_score(spark, inputs, str(tmp_path / "out"), PARAMETERS)
    metrics = [
        run.report[name] for name in ("added_visits", "added_pages", "scored_clients")
    ]
    assert metrics == [CLIENT_COUNT, 1, CLIENT_COUNT]
    assert largest_task(run.hits.table("histories")) <= MAX_CLIENTS_PER_TASK
    assert largest_task(run.scores.table("scores")) <= MAX_CLIENTS_PER_TASK


@pytest.mark.parametrize("clients", [CLIENT_COUNT, 3 * CLIENT_COUNT])
def test_visits_are_packed_in_small_tasks_at_any_size(spark, clients):
    visits = pack_visits(validate_hits(make_hits_df(spark, make_hit_rows(clients))))
    assert rows_of(visits, "hit_count", "packed") == [(2, NEW_VISIT)] * clients
    assert largest_task(visits) <= MAX_CLIENTS_PER_TASK


def test_invalid_hits_are_quarantined_in_small_tasks(spark, tmp_path):
    anonymous_hits = [
        make_hit(i, "09-19 10:00", client_id=None) for i in range(CLIENT_COUNT)
    ]
    output = sessionize_hits(
        make_hits_df(spark, anonymous_hits * 2), str(tmp_path / "out")
    )
    assert output.report == {"quarantined_hits": CLIENT_COUNT, "visits": 0}
    assert largest_task(output.quarantined("hits")) <= MAX_CLIENTS_PER_TASK


def test_hot_key_is_aggregated_in_small_tasks(spark):
    df = make_df(spark, [(0, i // 2) for i in range(4000)], "key int, step int")
    deduplicated = aggregate_with_skew_handling(
        df, ["key"], lambda subset: subset.distinct()
    )
    assert rows_of(deduplicated) == [(0, step) for step in range(2000)]
    assert largest_task(deduplicated) <= 200


@pytest.mark.parametrize("count", [4, 12])
def test_task_count_scales_with_advertiser_count(spark, tmp_path, count):
    advertiser_rows = [
        (f"a{n}", "browse", "main", "20/09/2013", 4, 2, 1, 3) for n in range(count)
    ]
    pages = make_df(
        spark, [("main", "/a", 2)], "dictionary string, page string, category int"
    )
    advertisers = make_df(spark, advertiser_rows, schemas.ADVERTISERS)
    output_path = str(tmp_path / "out")
    output = score_advertisers(
        spark, create_populated_store(tmp_path), advertisers, pages, output_path
    )
    scores = output.table("scores")
    assert rows_of(scores, "status", "totals[2]") == [("scored", 1)] * (
        count * CLIENT_COUNT
    )
    assert largest_task(scores) < 0.75 * CLIENT_COUNT


def test_page_transitions_are_computed_in_small_tasks(spark):
    hits = make_hits_df(spark, make_hit_rows())
    transitions = moves(hits.selectExpr("*", "struct(page) AS stop"), "stop")
    assert (
        rows_of(transitions, "source.page", "target.page")
        == [("/a", "/b")] * CLIENT_COUNT
    )
    assert largest_task(transitions) <= MAX_CLIENTS_PER_TASK
    known_pages = dictionary(spark, {"/a": 7, "/z": 9})
    assert rows_of(predict_page_categories(hits, known_pages)) == [("/b", 7)]


@pytest.mark.parametrize(
    "pages, broadcast_limit", [(CLIENT_COUNT, "0"), (2 * CLIENT_COUNT, "9999")]
)
def test_votes_are_counted_in_small_tasks_for_any_number_of_pages(
    spark, pages, broadcast_limit
):
    rows = [
        make_hit(2 * i + step, f"09-19 10:0{step}", f"c{i}", page=page)
        for i in range(pages)
        for step, page in enumerate([f"/known-{i % 2}", f"/new?id={i:04}"])
    ]
    # The URL directory vote is split across so many categories that one transition outweighs it.
    known_pages = dictionary(
        spark, {f"/known-{category}": category for category in range(20)}
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        predicted = predict_page_categories(make_hits_df(spark, rows), known_pages)
    assert rows_of(predicted) == [(f"/new?id={i:04}", i % 2) for i in range(pages)]
    assert largest_task(predicted) <= MAX_CLIENTS_PER_TASK


@pytest.mark.parametrize(
    "follow_paths, entries, expected",
    [
        (predict_page_categories, {"/a": 7, "/z": 9}, [("/b", 7)]),
        (category_transitions, {"/a": 7, "/b": 9}, [(7, 9, 4 * CLIENT_COUNT, 1.0)]),
        (
            lambda hits, _: page_importance(hits, iterations=1).select("page"),
            {},
            [("/a",), ("/b",)],
        ),
    ],
    ids=["categories", "transitions", "importance"],
)
def test_hits_are_scanned_in_small_tasks_before_grouping_by_visit(
    spark, tmp_path, monkeypatch, follow_paths, entries, expected
):
    rows = make_hit_rows(4 * CLIENT_COUNT)
    partition_sizes = []

    def spy_split_hot(df: DataFrame, *args, **kwargs):
        partition_counts = df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(count for _, count in partition_counts.collect())
        return split_hot(df, *args, **kwargs)

    monkeypatch.setattr(ordering, "split_hot", spy_split_hot)
    for start in range(0, len(rows), 100):
        hits_path = append_parquet_file(
            tmp_path / "hits", rows[start : start + 100], schemas.PAGE_HITS
        )
    assert (
        rows_of(follow_paths(spark.read.parquet(hits_path), dictionary(spark, entries)))
        == expected
    )
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) <= len(rows) // 8


@pytest.mark.parametrize("own, within", [("2", "25"), ("99", "99")])
def test_min_scan_partitions_never_decrease_and_are_restored_on_exit(
    spark, own, within
):
    setting = "spark.sql.files.minPartitionNum"
    with session_settings(spark, {setting: own}):
        with sized_shuffles(spark, 1_000_000):
            assert spark.conf.get(setting) == within
        assert spark.conf.get(setting) == own


def test_single_large_visit_is_sorted_in_small_tasks(spark):
    rows = [
        make_hit(n, f"09-19 1{n // 1200}:{n // 20 % 60:02}", page=f"/{n:04}")
        for n in range(2000)
    ]
    transitions = moves(make_hits_df(spark, rows), "page")
    assert rows_of(transitions) == [(f"/{n:04}", f"/{n + 1:04}") for n in range(1999)]
    assert largest_task(transitions) <= 200


def test_pagerank_edges_are_counted_and_traversed_in_small_tasks(spark, monkeypatch):
    checkpoints = []

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(graphs, "checkpoint", spy_checkpoint)
    complete_graph_hits = [
        make_hit(2 * i + step, f"09-19 10:0{step}", f"c{i}", page=f"/{page}")
        for i in range(30 * 30)
        for step, page in enumerate(divmod(i, 30))
    ]
    ranks = page_importance(make_hits_df(spark, complete_graph_hits), iterations=2)
    assert [rank for _, rank in ranks.collect()] == pytest.approx([1 / 30] * 30)
    assert max(map(largest_task, checkpoints)) <= 150

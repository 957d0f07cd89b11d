"""Check that streams restart without data loss or duplicates, even after a mid-batch failure."""

import os
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    PARAMETERS,
    YESTERDAY,
    append_parquet_file,
    cells,
    client,
    dictionary,
    make_hit,
    list_scanned_dirs,
    make_record,
    rows_of,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.operators.cells import get_latest_cells
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING
from warmtrail.operators.skew import HOT_ROWS_SETTING
from warmtrail.plans.compaction import arrange_store, compact_store
from warmtrail.session import session_settings
from warmtrail.sources.store import read_latest, read_store, upsert_cells
from warmtrail.streaming import dictionary as dictionary_stream
from warmtrail.streaming import heat, hits, runner
from warmtrail.streaming import store as store_stream

OPTIONS = runner.StreamOptions(state_partitions=2, compact_every=2)


class StreamHarness:
    """Feed input files to a streaming job, restarting the job for each file."""

    def __init__(self, spark, base_dir: Path, module, schema: str, start_job):
        self.spark = spark
        self.module = module
        self.schema = schema
        self.start_job = start_job
        self.source = base_dir / "source"
        self.output = str(base_dir / "output")
        self.options = OPTIONS

    def deliver(self, *rows: tuple) -> None:
        append_parquet_file(self.source, rows, self.schema)
        self._run()

    def deliver_with_a_stop(self, *rows: tuple) -> None:
        """Fail after the batch is written but before Spark commits it, then restart the job."""

        def start_with_failure(stream_df, handle_batch, *args):
            def handle_batch_then_fail(batch_df, batch_id):
                handle_batch(batch_df, batch_id)
                raise RuntimeError("made-up stop")

            return runner.start(stream_df, handle_batch_then_fail, *args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(self.module, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                self.deliver(*rows)
        self._run()

    def _run(self) -> None:
        stream_df = runner.read_stream(
            self.spark, str(self.source), self.schema, files_per_batch=1
        )
        self.start_job(stream_df, self.output, self.options).awaitTermination()


def test_records_are_stored_or_quarantined_exactly_once(spark, tmp_path):
    path = store(tmp_path, client("old", version=5))

    def start_job(records_df, *args):
        return store_stream.stream_records(records_df, path, *args)

    harness = StreamHarness(
        spark, tmp_path, store_stream, schemas.CLIENT_RECORDS, start_job
    )
    harness.options = runner.StreamOptions()
    harness.deliver_with_a_stop(make_record(1, "new"), make_record(2, None))
    harness.deliver(make_record(3, "old", version=4))
    counts_df = read_store(spark, path).groupBy("row_key", "version").count()
    assert rows_of(counts_df) == [("new", 2, 3), ("old", 4, 3), ("old", 5, 3)]
    quarantine_df = spark.read.parquet(f"{harness.output}/quarantine")
    assert rows_of(quarantine_df, "record_id", "reason") == [(2, "null_value")]


def test_record_stream_resumes_after_compaction_and_compacts_new_writes(
    spark, tmp_path
):
    path = store(tmp_path, client("a", version=1))

    def start_job(records_df, *args):
        return store_stream.stream_records(records_df, path, *args)

    harness = StreamHarness(
        spark, tmp_path, store_stream, schemas.CLIENT_RECORDS, start_job
    )
    harness.deliver(make_record(1, "a", version=5))
    compact_store(spark, path, str(tmp_path / "compaction"))
    upsert_cells(cells(spark, client("a", version=3)), path)
    harness.deliver_with_a_stop(
        make_record(2, "a", version=4), make_record(3, "b", version=2)
    )

    latest_df = get_latest_cells(read_latest(spark, path))
    assert rows_of(latest_df, "row_key", "version") == [("a", 5)] * 3 + [("b", 2)] * 3
    versions_df = read_store(spark, path)
    assert rows_of(versions_df.groupBy("version").count()) == [
        (version, 3) for version in range(1, 6)
    ]
    assert all(
        name.startswith("compaction-") for name in list_scanned_dirs(versions_df, path)
    )


def test_store_stream_starts_from_bucketed_store_and_skips_later_compactions(
    spark, tmp_path
):
    path = str(tmp_path / "arranged")
    output_path = str(tmp_path / "output")
    arrange_store(spark, store(tmp_path, client("a"), client("b")), path)

    def run_stream() -> None:
        cells_df = store_stream.read_store_stream(
            spark, path, output_path, files_per_batch=100
        )
        dictionary_df = dictionary(spark, {"/a": 1})
        store_stream.stream_scores(
            cells_df, dictionary_df, PARAMETERS, output_path
        ).awaitTermination()

    run_stream()
    upsert_cells(cells(spark, client("b", visit(YESTERDAY), version=2)), path)
    compact_store(spark, path, str(tmp_path / "compaction"))
    run_stream()
    history_df = store_stream.live_scores(spark, output_path).history()
    assert rows_of(history_df, "batch", "client_id", "heat") == [
        (0, "a", 1),
        (0, "b", 1),
        (1, "b", 8),
    ]


def test_score_stream_handles_out_of_order_cells_and_rescores_only_updated_clients(
    spark, tmp_path
):
    def start_job(cells_df, *args):
        dictionary_df = dictionary(spark, {"/a": 1})
        return store_stream.stream_scores(cells_df, dictionary_df, PARAMETERS, *args)

    harness = StreamHarness(spark, tmp_path, store_stream, schemas.CELLS, start_job)
    table = store_stream.live_scores(spark, harness.output)
    split_cells = client("split", visit(YESTERDAY, "/a:1:2"), version=2)
    harness.deliver_with_a_stop(split_cells[2], *client("spoiled"), *client("still"))
    assert rows_of(table.read(), "status") == [
        ("scored",),
        ("scored",),
        ("unreadable",),
    ]

    harness.deliver(
        *client("split", version=1), client("spoiled", fictive="?", version=2)[0]
    )
    assert rows_of(table.read(), "client_id", "status", "heat", "totals") == [
        ("split", "scored", 8.0, {1: 2}),
        ("spoiled", "unreadable", None, None),
        ("still", "scored", 1.0, {}),
    ]
    assert rows_of(table.history().filter("batch = 1"), "client_id") == [
        ("split",),
        ("spoiled",),
    ]


def test_visit_stream_counts_late_hits_and_ignores_duplicates(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, hits, schemas.PAGE_HITS, hits.stream_visits
    )
    first_hit = make_hit(1, "01-05 10:00")
    harness.deliver_with_a_stop(
        first_hit, make_hit(2, "09-19 10:00"), make_hit(3, "09-19 10:00", cookie=None)
    )
    harness.deliver(
        first_hit, make_hit(4, "01-05 09:00"), make_hit(5, "01-05 11:00", page="/b")
    )
    assert rows_of(hits.live_visits(spark, harness.output).read()) == [
        ("c", "ck", date(2013, 1, 5), 3, 2, False),
        ("c", "ck", date(2013, 9, 19), 1, 1, False),
    ]


def test_traffic_stream_counts_late_hits_by_event_hour(spark, tmp_path):
    def start_job(hits_df, *args):
        return hits.stream_traffic(hits_df, dictionary(spark, {"/a": 7}), *args)

    harness = StreamHarness(spark, tmp_path, hits, schemas.PAGE_HITS, start_job)
    first_hit = make_hit(1, "01-05 10:00")
    harness.deliver_with_a_stop(first_hit, make_hit(2, "09-19 23:59", page=None))
    harness.deliver(first_hit, make_hit(3, "01-05 10:59", client_id=None))
    assert rows_of(hits.live_traffic(spark, harness.output).read()) == [
        (date(2013, 1, 5), 10, "7", 2, 0),
        (date(2013, 9, 19), 23, "unmapped", 1, 0),
    ]


def test_stream_resumes_after_output_compaction(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, hits, schemas.PAGE_HITS, hits.stream_visits
    )
    table = hits.live_visits(spark, harness.output)
    harness.deliver(make_hit(1, "09-19 10:00"), make_hit(2, "09-19 10:00", "other"))
    harness.deliver(make_hit(3, "09-19 10:00"))
    assert rows_of(table.history(), "client_id", "hit_count") == [
        ("c", 2),
        ("other", 1),
    ]
    harness.deliver_with_a_stop(make_hit(3, "09-19 10:00"), make_hit(4, "09-19 10:00"))
    assert rows_of(table.read(), "client_id", "hit_count") == [("c", 3), ("other", 1)]
    assert not any(re.search("batch=[01]", name) for name in table.read().inputFiles())


def test_hot_page_is_split_across_tasks_when_dictionary_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    hits_per_task = []
    original_with_category = hits.with_category

    def with_category_spy(*args):
        categorized_df = original_with_category(*args)
        hot_page_df = categorized_df.withColumn("task", spark_partition_id()).filter(
            "page = '/'"
        )
        hits_per_task.extend(
            count for _, count in hot_page_df.groupBy("task").sum("hit_count").collect()
        )
        return categorized_df

    def start_job(hits_df, *args):
        return hits.stream_traffic(hits_df, dictionary(spark, {"/": 1}), *args)

    monkeypatch.setattr(hits, "with_category", with_category_spy)
    pages = ["/" if n % 3 == 0 else f"/{n % 2}" for n in range(2100)]
    hit_rows = [
        make_hit(n, f"09-{10 + n % 7} {10 + n % 10}:00", page=page)
        for n, page in enumerate(pages)
    ]
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        HOT_ROWS_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    harness = StreamHarness(spark, tmp_path, hits, schemas.PAGE_HITS, start_job)
    harness.options = runner.StreamOptions(state_partitions=8)
    with session_settings(spark, settings):
        harness.deliver(*hit_rows)
    assert sum(hits_per_task) == 700 and max(hits_per_task) < 350


def test_heat_stream_processes_only_updated_clients_until_date_advances(
    spark, tmp_path, monkeypatch
):
    calls, original_with_heat = [], heat._with_heat

    def with_heat_spy(df, as_of):
        calls.append((bool(df.inputFiles()), df.select("client_id").distinct().count()))
        return original_with_heat(df, as_of)

    monkeypatch.setattr(heat, "_with_heat", with_heat_spy)
    harness = StreamHarness(spark, tmp_path, heat, schemas.PAGE_HITS, heat.stream_heat)
    first_batch = [
        make_hit(n, "09-19 10:00" if n < 3000 else "08-01 10:00", f"c{n}")
        for n in range(4000)
    ]
    harness.deliver(*first_batch)
    harness.deliver(
        first_batch[0], *(make_hit(-n, "09-18 10:00", f"c{n}") for n in range(1, 1001))
    )
    heat_counts_df = (
        heat.read_current_heat(spark, harness.output).groupBy("heat").count()
    )
    assert rows_of(heat_counts_df) == [(1.0, 3000), (8.0, 1000)]
    harness.deliver(make_hit(4000, "09-20 10:00", "c0"))
    assert calls == [(False, 4000), (False, 1000), (True, 3000)]


def test_very_late_hit_adds_client_without_reducing_existing_heat(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, heat, schemas.PAGE_HITS, heat.stream_heat)
    harness.deliver(
        make_hit(1, "09-18 10:00", "warm"), make_hit(2, "09-19 10:00", "warm")
    )
    harness.deliver(
        make_hit(3, "01-01 10:00", "warm"), make_hit(4, "01-01 10:00", "cold")
    )
    actual = rows_of(
        heat.read_current_heat(spark, harness.output),
        "client_id",
        "string(as_of)",
        "heat",
    )
    assert actual == [("cold", "2013-09-19", 1.0), ("warm", "2013-09-19", 8.0)]


def test_heat_includes_late_hits_and_decays_as_date_advances(spark, tmp_path):
    def collect_heat() -> list[tuple]:
        return rows_of(
            heat.read_current_heat(spark, harness.output),
            "client_id",
            "string(as_of)",
            "heat",
        )

    harness = StreamHarness(spark, tmp_path, heat, schemas.PAGE_HITS, heat.stream_heat)
    harness.deliver(make_hit(0, "12-31 10:00", page=None))
    assert collect_heat() == []
    harness.deliver_with_a_stop(
        make_hit(1, "08-01 10:00", "a"), make_hit(2, "08-02 10:00", "b")
    )
    assert collect_heat() == [("a", "2013-08-02", 8.0), ("b", "2013-08-02", 1.0)]
    harness.deliver(make_hit(3, "08-01 11:00", "a"), make_hit(4, "07-04 10:00", "a"))
    assert collect_heat() == [("a", "2013-08-02", 12.0), ("b", "2013-08-02", 1.0)]
    harness.deliver(make_hit(5, "08-31 10:00", "c"))
    assert [row[2] for row in collect_heat()] == [1.0, 2.0, 1.0]
    harness.deliver(make_hit(6, "09-01 10:00", "c"))
    assert collect_heat() == [
        (name, "2013-09-01", value) for name, value in zip("abc", [1, 1, 8])
    ]


def test_dictionary_lines_and_quarantined_pages_are_written_exactly_once(
    spark, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        dictionary_stream,
        schemas.PAGE_HITS,
        dictionary_stream.stream_dictionary,
    )
    harness.deliver_with_a_stop(
        make_hit(1, "09-19 10:00"), make_hit(2, "09-19 10:00", page="/a;b")
    )
    harness.deliver(
        *(make_hit(3, "09-19 10:00", page=page) for page in ("/a", "/a;b", "/b", None))
    )
    assert rows_of(dictionary_stream.read_streamed_lines(spark, harness.output)) == [
        ("/a;1",),
        ("/b;1",),
    ]
    assert rows_of(spark.read.parquet(f"{harness.output}/quarantine"), "page") == [
        ("/a;b",)
    ]


def test_replay_splits_single_file_into_batches_and_restores_settings(spark, tmp_path):
    source = append_parquet_file(tmp_path / "source", zip(range(10)), "id int")
    batch_sizes, conf_before = [], spark.conf.getAll
    stream_df = runner.replay_table(spark, source, "id int", batches=3)
    query = runner.start(
        stream_df, lambda df, _: batch_sizes.append(df.count()), str(tmp_path), OPTIONS
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 10)
    assert spark.conf.getAll == conf_before


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    source, processed_rows = tmp_path / "source", []

    def run_stream() -> None:
        stream_df = runner.read_stream(spark, str(source), "id int", files_per_batch=1)
        query = runner.start(
            stream_df, lambda df, _: processed_rows.extend(rows_of(df)), str(tmp_path)
        )
        query.awaitTermination()

    append_parquet_file(source, [(1,)], "id int")
    run_stream()
    append_parquet_file(source, [(2,)], "id int")
    old_timestamp = datetime(2013, 9, 20).timestamp()
    os.utime(source / "part-1.parquet", (old_timestamp, old_timestamp))
    run_stream()
    assert processed_rows == [(1,), (2,)]

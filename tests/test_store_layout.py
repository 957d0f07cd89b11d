"""Tests for the bucketed store: shuffle-free scoring and bucket pruning for client lookups."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    PARAMETERS,
    YESTERDAY,
    cells,
    client,
    make_df,
    get_query_plan,
    rows_of,
    visit,
)
from tests.compare import assert_same_rows, connect
from warmtrail import schemas
from warmtrail.operators.cells import get_latest_cells
from warmtrail.operators.clients import stored_clients
from warmtrail.operators.scoring import score_cells
from warmtrail.operators.skew import HOT_ROWS_SETTING
from warmtrail.plans.compaction import arrange_store
from warmtrail.plans.store import snapshot_store
from warmtrail.plans.versions import fetch_clients
from warmtrail.queries import histories, scoring, scoring_sql
from warmtrail.queries import store as store_queries
from warmtrail.queries.settings import Site
from warmtrail.session import session_settings
from warmtrail.sources import store as store_source
from warmtrail.sources.store import read_clients, read_latest, read_store, upsert_cells

BUCKETS = 16


def find_client_shuffles(df) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((?:row_key|client_id).*", get_query_plan(df)
    )


def get_bucket_id(file: Path) -> int:
    return int(re.search(r"_(\d+)\.c\d+", file.name)[1])


@pytest.fixture(scope="module")
def arranged_dir(spark, sample_dir, tmp_path_factory) -> Path:
    """Return a directory with the sample dictionaries and a bucketed copy of the sample store."""
    data_dir = tmp_path_factory.mktemp("arranged 100%")
    shutil.copy(f"{sample_dir}/dictionary_files.parquet", data_dir)
    source, target = (
        f"{base_dir}/store_cells.parquet" for base_dir in (sample_dir, data_dir)
    )
    arrange_store(spark, source, target, BUCKETS)
    return data_dir


@pytest.fixture
def own_copy(arranged_dir, tmp_path) -> str:
    return str(
        shutil.copytree(arranged_dir / "store_cells.parquet", tmp_path / "store")
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_lines,
        scoring.custom_scorer,
        histories.client_heat,
        store_queries.cell_scan,
        store_queries.cells_to_clients,
    ],
)
def test_queries_avoid_client_shuffle_and_skip_old_versions(spark, arranged_dir, query):
    result_df = query(spark, str(arranged_dir))
    assert find_client_shuffles(result_df) == []
    assert "Bucketed: true" in get_query_plan(result_df)
    assert not any("is_current=false" in name for name in result_df.inputFiles())


def test_scores_match_unbucketed_store(spark, sample_dir, arranged_dir):
    expected = connect(sample_dir).sql(scoring_sql.SCORE_CLIENTS).to_arrow_table()
    assert_same_rows(scoring.score_clients(spark, str(arranged_dir)), expected)
    assert spark.catalog.listTables() == []


def test_each_client_maps_to_one_bucket_and_files_are_sorted(arranged_dir):
    bucket_by_client = {}
    for file in (arranged_dir / "store_cells.parquet").rglob("part-*.parquet"):
        rows = (
            pq.ParquetFile(file)
            .read(["row_key", "family", "qualifier", "version"])
            .to_pylist()
        )
        keys = [tuple(row.values()) for row in rows]
        assert keys == sorted(set(keys))
        assert all(
            bucket_by_client.setdefault(key[0], get_bucket_id(file))
            == get_bucket_id(file)
            for key in keys
        )
    assert set(bucket_by_client.values()) == set(range(BUCKETS))


def test_only_incremental_writes_are_shuffled(spark, sample_dir, own_copy):
    existing_keys = [
        key
        for (key,) in rows_of(read_store(spark, own_copy).select("row_key").distinct())
    ]
    updates = [
        client(key, visit(YESTERDAY), version=2**60)
        for key in [*existing_keys[::20], "new"]
    ]
    upsert_cells(cells(spark, *updates, client(existing_keys[1], version=0)), own_copy)

    dictionary = Site(spark, sample_dir).dictionary()
    scores_df = score_cells(read_latest(spark, own_copy), dictionary, PARAMETERS)
    plan_above_scan = get_query_plan(scores_df).partition("Bucketed: true")[0]
    assert "Union" in plan_above_scan and "Exchange" not in plan_above_scan
    expected_df = score_cells(read_store(spark, own_copy), dictionary, PARAMETERS)
    assert rows_of(scores_df) == rows_of(expected_df)


def test_oversized_incremental_writes_are_not_repartitioned_into_buckets(
    spark, sample_dir, own_copy, monkeypatch
):
    expected = rows_of(get_latest_cells(read_latest(spark, own_copy)))
    for _ in range(3):
        upsert_cells(Site(spark, sample_dir).cells(), own_copy)
    monkeypatch.setattr(store_source, "BUCKET_BYTES", 1)
    latest_df = get_latest_cells(read_latest(spark, own_copy))
    assert (
        "REPARTITION_BY_NUM" not in get_query_plan(latest_df)
        and rows_of(latest_df) == expected
    )


def test_small_client_lookup_uses_bucket_pruning(spark, sample_dir, own_copy, tmp_path):
    unbucketed_df = Site(spark, sample_dir).cells()
    keys_df = unbucketed_df.select("row_key").distinct().orderBy("row_key").limit(2)
    keys, bucket_ids = zip(
        *rows_of(keys_df, "row_key", f"pmod(hash(row_key), {BUCKETS})")
    )
    expected_pruning = f"SelectedBucketsCount: {len(set(bucket_ids))} out of {BUCKETS}"
    assert expected_pruning in get_query_plan(
        get_latest_cells(read_clients(spark, own_copy, keys))
    )

    for file in Path(own_copy).rglob("part-*.parquet"):
        if get_bucket_id(file) not in bucket_ids:
            file.write_text("Corrupted on purpose: this file must not be opened.")
    expected = rows_of(get_latest_cells(unbucketed_df).join(keys_df, "row_key"))
    for before in (None, 2**62):
        requests_df = make_df(spark, [(key, before) for key in keys], schemas.REQUESTS)
        output = fetch_clients(
            requests_df, own_copy, str(tmp_path / f"before-{before}")
        )
        assert rows_of(output.table("cells").drop("before")) == expected


def test_bucketed_snapshot_preserves_cells_and_avoids_shuffle(
    spark, sample_dir, tmp_path
):
    site = Site(spark, sample_dir)
    output = snapshot_store(spark, site.store_path, str(tmp_path / "out"), buckets=5)
    snapshot_df = read_latest(spark, output.folder("cells"))
    assert find_client_shuffles(stored_clients(snapshot_df)) == []
    assert rows_of(snapshot_df) == rows_of(get_latest_cells(site.cells()))
    assert output.report["cells"] == snapshot_df.count()


def test_hot_key_versions_are_written_by_multiple_tasks(spark, tmp_path):
    versions_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS row_key",
        "'navi' AS family",
        "'visites' AS qualifier",
        "string(id) AS value",
        "id AS version",
    )
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    upsert_cells(versions_df, source)
    settings = {
        HOT_ROWS_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        arrange_store(spark, source, str(target), BUCKETS)
    row_counts = [
        pq.read_metadata(file).num_rows for file in target.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 9000 and max(row_counts) < 1000
    hot_key_df = get_latest_cells(read_latest(spark, str(target))).filter(
        "row_key = 'hot'"
    )
    assert rows_of(hot_key_df, "version") == [(8997,)]


@pytest.mark.parametrize("suffix", ["", "/inside"])
def test_arrange_store_rejects_target_at_or_under_source(spark, own_copy, suffix):
    with pytest.raises(FileExistsError):
        arrange_store(spark, own_copy, own_copy + suffix)

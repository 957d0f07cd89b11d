"""Compaction merges a store's writes in place, affecting read performance but not results."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from math import log2
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    append_parquet_file,
    cells,
    client,
    list_scanned_dirs,
    rows_of,
    store,
)
from warmtrail import schemas
from warmtrail.errors import SchemaError
from warmtrail.operators.cells import get_latest_cells
from warmtrail.operators.versions import get_changed_cells, build_flag_periods
from warmtrail.plans import compaction
from warmtrail.plans.compaction import (
    compact_recent_writes,
    compact_store,
    select_parts_to_merge,
)
from warmtrail.queries.store import CHANGES_SINCE
from warmtrail.sources import files
from warmtrail.sources import store as store_source
from warmtrail.sources.store import (
    StoreParts,
    copy_store,
    read_latest,
    read_store,
    read_versions,
    upsert_cells,
)


def flag(row_key: str, value: str | None, version: int) -> list[tuple]:
    return [(row_key, "navi", "isvalid", value, version)]


def read_current_rows(spark, path: str) -> list[tuple]:
    return rows_of(
        get_latest_cells(read_latest(spark, path)), "row_key", "value", "version"
    )


@pytest.fixture
def path(spark, tmp_path) -> str:
    path = store(tmp_path, flag("a", "first", 1), flag("b", "first", 1))
    upsert_cells(cells(spark, flag("a", "newest", 5)), path)
    return path


def test_reads_skip_merged_parts_and_late_writes_respect_version_order(
    spark, path, tmp_path
):
    output = compact_store(spark, path, str(tmp_path / "out"), buckets=3)
    assert output.report == {"merged_parts": 2, "buckets": 3, "cell_versions": 3}
    upsert_cells(
        cells(spark, flag("a", "late", 3), flag("b", None, 2)), path, write_id="late"
    )

    for reader in (read_store, read_latest):
        assert list_scanned_dirs(reader(spark, path), path) == [
            "compaction-000000001",
            "write-late",
        ]
    assert read_current_rows(spark, path) == [("a", "newest", 5), ("b", None, 2)]
    assert rows_of(read_versions(spark, path), "row_key", "version", "is_current") == [
        ("a", 1, False),
        ("a", 3, False),
        ("a", 5, True),
        ("b", 1, False),
        ("b", 2, True),
    ]


def test_replaced_parts_are_safe_to_delete_or_read_as_raw_parquet(
    spark, path, tmp_path
):
    before = read_current_rows(spark, path)
    output = compact_store(spark, path, str(tmp_path / "out"))
    raw_df = spark.read.parquet(path, recursiveFileLookup=True)
    assert rows_of(get_latest_cells(raw_df), "row_key", "value", "version") == before

    replaced_parts = files.read_json(spark, output.folder(compaction.REPLACED_PARTS))
    copy_path = shutil.copytree(
        path, tmp_path / "moved", ignore=lambda *_: replaced_parts
    )
    assert (
        len(replaced_parts) == 2 and read_current_rows(spark, str(copy_path)) == before
    )


def test_compaction_preserves_version_reports(spark, awkward_dir, tmp_path):
    def collect_reports(versions_df) -> list[list[tuple]]:
        report_dfs = get_latest_cells(versions_df), get_changed_cells(
            versions_df, CHANGES_SINCE
        )
        return [*map(rows_of, report_dfs), rows_of(build_flag_periods(versions_df))]

    source = f"{awkward_dir}/store_cells.parquet"
    path = str(tmp_path / "store")
    copy_store(spark, source, path)
    compact_store(spark, path, str(tmp_path / "out"))
    assert collect_reports(read_store(spark, path)) == collect_reports(
        read_store(spark, source)
    )


def test_interleaved_writes_and_compactions_preserve_versions(spark, tmp_path):
    def run_scenario(seed: int) -> None:
        rng = Random(seed)
        path = str(tmp_path / f"store-{seed}")
        max_values = {}
        session = spark.newSession()
        for step in range(4):
            values = [None, "", "z", "é", "😀", "￿"]
            batch = [
                (
                    rng.choice(["a", "A", "a ", ""]),
                    "f",
                    rng.choice("pq"),
                    value,
                    version,
                )
                for value, version in zip(rng.choices(values, k=12), [-1, 0, 7] * 4)
            ]
            upsert_cells(cells(session, batch), path)
            for *cell_key, value, version in batch:
                candidates = {value, max_values.get((*cell_key, version))} - {None}
                max_values[*cell_key, version] = max(
                    candidates, key=str.encode, default=None
                )
            if (choice := (seed + step) % 3) == 0:
                compact_store(session, path, f"{path}-report-{step}", buckets=step + 1)
            elif choice == 1:
                compact_recent_writes(session, path)
        latest_versions = {key[:3]: key[3] for key in sorted(max_values)}
        expected = [
            (*key, value, latest_versions[key[:3]] == key[3])
            for key, value in max_values.items()
        ]
        columns = "row_key", "family", "qualifier", "version", "value"
        assert rows_of(read_versions(session, path), *columns, "is_current") == sorted(
            expected
        )
        expected_latest = sorted(row[:5] for row in expected if row[5])
        assert (
            rows_of(get_latest_cells(read_latest(session, path)), *columns)
            == expected_latest
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_scenario, range(3)))


@pytest.mark.parametrize(
    "stop", [RuntimeError, KeyboardInterrupt], ids=["failed", "killed"]
)
def test_interrupted_compaction_preserves_data_and_can_be_retried(
    spark, path, tmp_path, stop
):
    def write_then_raise(*args, **kwargs):
        write_buckets(*args, **kwargs)
        raise stop

    before = rows_of(read_store(spark, path))
    write_buckets = store_source.write_buckets
    with pytest.MonkeyPatch.context() as patch, pytest.raises(stop):
        patch.setattr(store_source, "write_buckets", write_then_raise)
        compact_store(spark, path, str(tmp_path / "out"))
    assert rows_of(read_store(spark, path)) == before
    assert compact_store(spark, path, str(tmp_path / "out")).report["merged_parts"] == 2
    assert (
        compact_store(spark, path, str(tmp_path / "again")).report["merged_parts"] == 0
    )
    assert rows_of(read_store(spark, path)) == before


def test_compaction_preserves_concurrent_writes(spark, path, tmp_path, monkeypatch):
    def inject_concurrent_writes(*args, **kwargs):
        upsert_cells(cells(spark, flag("upserted", "x", 1)), path)
        append_parquet_file(Path(path), flag("copied in", "x", 1), schemas.CELLS)
        write_buckets(*args, **kwargs)

    snapshot_df = read_store(spark, path)
    write_buckets = store_source.write_buckets
    monkeypatch.setattr(store_source, "write_buckets", inject_concurrent_writes)
    compact_store(spark, path, str(tmp_path / "out"))
    assert [row[0] for row in read_current_rows(spark, path)] == [
        "a",
        "b",
        "copied in",
        "upserted",
    ]
    assert snapshot_df.count() == 3


def test_merges_recent_writes_without_rewriting_base_part(spark, tmp_path):
    path = store(tmp_path, *(client(f"{Random(n).random()}") for n in range(3000)))
    compact_store(spark, path, str(tmp_path / "out"))
    for version in (2, 3, 4):
        upsert_cells(cells(spark, flag("a", "x", version)), path)
    compact_recent_writes(spark, path)
    parts = StoreParts.of(spark, path)
    assert [parts.read([name]).count() for name in parts.live] == [9000, 3]
    assert read_latest(spark, path).count() == 9001


@pytest.mark.parametrize("growth", [0.999, 1, 1.001])
def test_part_count_and_write_amplification_grow_logarithmically(growth):
    sizes, bytes_written, bytes_rewritten = {}, 0, 0
    for step in range(2000):
        new_bytes = round(10_000 * growth**step)
        sizes[str(step)] = new_bytes + sum(
            map(sizes.pop, select_parts_to_merge(sizes, new_bytes))
        )
        bytes_written = bytes_written + new_bytes
        bytes_rewritten = bytes_rewritten + sizes[str(step)]
        assert len(sizes) <= 1 + log2(bytes_written / min(sizes.values()))
    assert sum(
        sizes.values()
    ) == bytes_written and bytes_rewritten <= bytes_written * log2(2000)


def test_empty_store_can_be_compacted_and_written_to(spark, tmp_path):
    path = store(tmp_path, [])
    assert (
        compact_store(spark, path, str(tmp_path / "out")).report["cell_versions"] == 0
    )
    assert read_current_rows(spark, path) == rows_of(read_versions(spark, path)) == []
    upsert_cells(cells(spark, flag("a", "x", 1)), path)
    assert read_current_rows(spark, path) == [("a", "x", 1)]


@pytest.mark.parametrize(
    "target, output, error",
    [
        ("missing", "out", AnalysisException),
        ("other", "out", SchemaError),
        ("store/part-0.parquet", "out", NotADirectoryError),
        ("store", "store/out", FileExistsError),
        ("store", "other", FileExistsError),
    ],
)
def test_rejects_invalid_paths_before_writing(
    spark, path, tmp_path, target, output, error
):
    append_parquet_file(tmp_path / "other", [(1,)], "id int")
    before = set(tmp_path.rglob("*"))
    with pytest.raises(error):
        compact_store(spark, str(tmp_path / target), str(tmp_path / output))
    assert set(tmp_path.rglob("*")) == before

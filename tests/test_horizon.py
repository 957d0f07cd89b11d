"""Compacting with a retention horizon drops history before that version and keeps the rest."""

from random import Random

import pytest

from tests.builders import cells, make_df, get_query_plan, rows_of, store
from warmtrail import schemas
from warmtrail.operators.cells import get_latest_cells
from warmtrail.operators.skew import HOT_ROWS_SETTING
from warmtrail.operators.versions import get_changed_cells, resolve_versions
from warmtrail.plans.compaction import (
    arrange_store,
    compact_recent_writes,
    compact_store,
)
from warmtrail.plans.versions import fetch_clients
from warmtrail.queries.store import CHANGES_SINCE
from warmtrail.session import session_settings
from warmtrail.sources.store import (
    StoreParts,
    copy_store,
    read_latest,
    read_store,
    upsert_cells,
)


def writes(row_key: str, *versions: int) -> list[tuple]:
    return [(row_key, "f", "q", f"v{version}", version) for version in versions]


def expected_rows_as_of(rows: list[tuple], as_of: int) -> set[tuple]:
    """Return the latest row for each cell with a version at or before ``as_of``."""
    sorted_rows = sorted(rows, key=lambda row: (row[4], row[3] is not None, row[3]))
    return set({row[:3]: row for row in sorted_rows if row[4] <= as_of}.values())


@pytest.mark.parametrize("hot_rows", ["1", "10000"])
@pytest.mark.parametrize("horizon", [-(2**63), 0, 2**63 - 1])
def test_retains_only_versions_visible_at_or_after_horizon(spark, horizon, hot_rows):
    rng = Random(6)
    versions = [-(2**63), *range(-6, 7), 2**63 - 1]
    keys = [*["hot"] * 8, "a", "A", "", "b", "c"]
    values = [None, "", "x", "é"]
    rows = [
        (rng.choice(keys), "f", rng.choice("pq"), rng.choice(values), version)
        for version in rng.choices(versions, k=150)
    ]
    visible = set().union(
        *(expected_rows_as_of(rows, v) for v in versions if v >= horizon)
    )
    with session_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        actual = rows_of(resolve_versions(cells(spark, rows), horizon=horizon))
    assert len(actual) == len(visible)
    assert set(actual) == {
        (*row, row in expected_rows_as_of(rows, versions[-1])) for row in visible
    }


def test_compaction_preserves_latest_cells_and_changes_after_horizon(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/store_cells.parquet"
    path = str(tmp_path / "store")
    copy_store(spark, source, path)
    compact_store(spark, path, str(tmp_path / "out"), horizon=CHANGES_SINCE)
    before = read_store(spark, source)
    after = read_store(spark, path)
    assert after.count() < resolve_versions(before).count()
    assert rows_of(get_latest_cells(read_latest(spark, path))) == rows_of(
        get_latest_cells(before)
    )
    assert rows_of(get_changed_cells(after, CHANGES_SINCE)) == rows_of(
        get_changed_cells(before, CHANGES_SINCE)
    )


def test_rolling_horizon_keeps_store_size_constant(spark, tmp_path):
    path, sizes = str(tmp_path / "store"), []
    for now in (10, 20, 30):
        upsert_cells(cells(spark, writes("a", *range(now - 10, now))), path)
        output = compact_store(
            spark, path, str(tmp_path / f"out-{now}"), horizon=now - 3
        )
        sizes.append(output.report["cell_versions"])
    assert sizes == [3, 3, 3]


def test_horizon_is_monotonic_and_persists_after_compact_and_arrange(spark, tmp_path):
    def run_compaction(name: str, horizon: int | None) -> int:
        output = compact_store(spark, path, str(tmp_path / name), horizon=horizon)
        return output.report["merged_parts"]

    path = store(tmp_path, writes("a", -3, -1, 9))
    assert (
        run_compaction("whole", None) == 1
        and StoreParts.of(spark, path).horizon is None
    )
    assert [
        run_compaction(f"out-{n}", horizon) for n, horizon in enumerate([0, 0, -2])
    ] == [1, 0, 0]
    upsert_cells(cells(spark, writes("a", -2), writes("b", -5)), path)
    compact_recent_writes(spark, path)
    arranged = arrange_store(spark, path, str(tmp_path / "arranged"))
    assert StoreParts.of(spark, path).horizon == arranged.horizon == 0
    retained = rows_of(read_store(spark, arranged.path), "row_key", "version")
    assert retained == [("a", -1), ("a", 9), ("b", -5)]


def test_requests_before_horizon_are_quarantined(spark, tmp_path):
    path = store(tmp_path, writes("a", 1, 3, 5, 8))
    compact_store(spark, path, str(tmp_path / "compaction"), horizon=5)
    requests = [("a", 2), ("a", 5), ("a", 6), ("a", None), ("absent", 6)]
    output = fetch_clients(
        make_df(spark, requests, schemas.REQUESTS), path, str(tmp_path / "out")
    )
    assert rows_of(output.table("cells"), "before", "value") == [
        (None, "v8"),
        (6, "v5"),
    ]
    quarantined = rows_of(output.quarantined("requests"), "before", "reason")
    assert quarantined == [(2, "before_horizon"), (5, "before_horizon")]
    assert output.report == {
        "cells": 2,
        "unanswered_requests": 1,
        "quarantined_requests": 2,
    }


def test_horizon_adds_no_extra_shuffle(spark, sample_dir):
    cells_df = read_store(spark, f"{sample_dir}/store_cells.parquet")
    assert (
        get_query_plan(resolve_versions(cells_df, 4, CHANGES_SINCE)).count("Exchange")
        == 1
    )

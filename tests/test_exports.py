"""Change and period exports scale with the data written and never infer expired history."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import cells, rows_of, store
from tests.test_horizon import expected_rows_as_of, writes
from warmtrail.errors import HorizonError
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING, FEW_KEYS_SETTING
from warmtrail.operators.versions import build_flag_periods
from warmtrail.plans.compaction import arrange_store, compact_store
from warmtrail.plans.versions import export_changes, export_periods
from warmtrail.session import session_settings
from warmtrail.sources.store import upsert_cells


def flags(row_key: str, values_by_version: dict[int, str | None]) -> list[tuple]:
    return [
        (row_key, "navi", "isvalid", value, version)
        for version, value in values_by_version.items()
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {FEW_KEYS_SETTING: "0"},
        {FEW_KEYS_SETTING: "0", BROADCAST_LIMIT_SETTING: "64"},
    ],
    ids=["filter", "broadcast", "sieve"],
)
def test_incremental_exports_keep_replica_in_sync(spark, tmp_path, settings):
    rng, path, rows, replica, since = Random(4), str(tmp_path / "store"), [], {}, -1
    keys = [*["hot"] * 4, "a", "A", "", "b", "c", "d"]
    values = [None, "", "x"]
    for night in range(3):
        batch = [
            (rng.choice(keys), "f", rng.choice("pq"), rng.choice(values), version)
            for version in rng.choices(range(5 * night, 5 * night + 5), k=15)
        ]
        rows += batch
        upsert_cells(cells(spark, batch * 2), path)
        if night == 1:
            compact_store(spark, path, str(tmp_path / "compaction"), horizon=since)
        with session_settings(spark, settings):
            output = export_changes(
                spark, path, str(tmp_path / f"night-{night}"), since
            )
        for row in output.table("changes").collect():
            assert row.change == ("updated" if row[:3] in replica else "inserted")
            assert row.old_value == replica.get(row[:3])
            replica[row[:3]] = row.new_value
        since = output.report["until"]
        assert since == max(row[4] for row in rows)
        assert replica == {row[:3]: row[3] for row in expected_rows_as_of(rows, since)}


def test_small_change_set_prunes_unrelated_history_buckets(spark, tmp_path):
    source_path = store(
        tmp_path, writes("late", 1, 2, 7), *(writes(f"c{n}", 1, 2) for n in range(40))
    )
    path = arrange_store(spark, source_path, str(tmp_path / "arranged"), buckets=8).path
    history_files = list(Path(path).glob("*/is_current=false/*.parquet"))
    assert len(history_files) > 4
    for file in history_files:
        if "late" not in pq.read_table(file)["row_key"].to_pylist():
            # Corrupt the file so that the export fails if it is read.
            file.write_bytes(b"not a Parquet file")
    output = export_changes(spark, path, str(tmp_path / "out"), since=5)
    assert rows_of(output.table("changes")) == [
        ("late", "f", "q", "updated", "v2", "v7", 7)
    ]


def test_export_without_new_writes_is_empty_and_keeps_high_water_mark(spark, tmp_path):
    output = export_changes(
        spark, store(tmp_path, writes("a", 1)), str(tmp_path / "out"), since=5
    )
    assert output.report == {"inserted_cells": 0, "updated_cells": 0, "until": 5}


def test_rejects_change_export_from_before_horizon(spark, tmp_path):
    path = store(tmp_path, writes("a", 1, 5, 8))
    compact_store(spark, path, str(tmp_path / "compaction"), horizon=5)
    with pytest.raises(HorizonError, match="horizon, 5"):
        export_changes(spark, path, str(tmp_path / "out"), since=4)
    assert not (tmp_path / "out").exists()


def test_period_start_is_null_when_it_may_precede_horizon(spark, tmp_path):
    path = store(
        tmp_path,
        flags("old", {1: "false", 2: "true", 4: "true", 8: "false"}),
        flags("new", {6: "true"}),
        flags("spoilt", {1: "true", 4: "maybe", 8: "true"}),
    )
    compact_store(spark, path, str(tmp_path / "compaction"), horizon=5)
    upsert_cells(cells(spark, flags("old", {0: "false"})), path)
    output = export_periods(spark, path, str(tmp_path / "out"))
    assert rows_of(output.table("periods")) == [
        ("new", 6, None, True),
        ("old", None, 8, True),
        ("old", 8, None, False),
        ("spoilt", None, None, True),
    ]
    assert output.report == {"periods": 4, "unknown_starts": 2}


def test_periods_from_horizon_onward_match_full_history(spark, tmp_path):
    rng = Random(2)
    values = ["true", "TRUE", "false", "maybe", None]
    rows = [
        (
            f"c{rng.randrange(60)}",
            "navi",
            "isvalid",
            rng.choice(values),
            rng.randrange(12),
        )
        for _ in range(300)
    ]
    path = store(tmp_path, rows)
    all_periods = rows_of(build_flag_periods(cells(spark, rows)))
    compact_store(spark, path, str(tmp_path / "compaction"), horizon=5)
    exported_periods = rows_of(
        export_periods(spark, path, str(tmp_path / "out")).table("periods")
    )
    expected_starts, actual_starts = (
        {(key, end, flag): start for key, start, end, flag in periods}
        for periods in (all_periods, exported_periods)
    )
    assert len(actual_starts) == len(exported_periods) and any(actual_starts.values())
    assert all(
        start in (None, expected_starts[period])
        for period, start in actual_starts.items()
    )
    assert {period for period, start in expected_starts.items() if start > 5} <= set(
        actual_starts
    )

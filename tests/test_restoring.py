"""Tests for restoring recovered visits: idempotency, cell size limits and unknown clients."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    PARAMETERS,
    cells,
    client,
    dictionary,
    make_df,
    rows_of,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.errors import BadRecordError, SchemaError
from warmtrail.operators.recovery import find_lost_visits
from warmtrail.operators.restoring import restore_histories
from warmtrail.operators.scoring import score_cells
from warmtrail.plans.compaction import compact_store
from warmtrail.plans.versions import recover_visits, restore_visits
from warmtrail.sources.store import copy_store, read_latest, read_store


def make_recovered_row(
    client_id: str | None, day: int, *visits: str, cookie="ck", version=1
) -> tuple:
    """Build a row of recovered visits for one client on the given day of September 2013."""
    return client_id, cookie, date(2013, 9, day), version, "\x02".join(visits)


def make_recovered_df(spark, *rows: tuple):
    return make_df(spark, rows, schemas.RECOVERED_VISITS)


def test_restore_extends_valid_histories_and_rebuilds_corrupt_ones(spark):
    first, second, third = (visit(f"{day}/9/2013", "/a:1:25") for day in (1, 2, 3))
    no_cookie = visit("2/9/2013", cookie="")
    undated = visit("no date")
    # Deliberately truncated. The first visit is still well-formed but has the wrong frequency.
    truncated, malformed = first[:-1], second[:-3]
    stored_df = cells(
        spark,
        client("sound", third, undated, third, ""),
        client("cut", truncated, "", third, malformed),
        client("complete", first),
        client("empty"),
        client("not offered", first),
        [("null", "navi", "visites", None, 1)],
    )
    recovered_df = make_recovered_df(
        spark,
        *[make_recovered_row("sound", 2, second, second, version=2)] * 2,
        make_recovered_row("sound", 2, visit("2/9/2013", "/older:1:1")),
        make_recovered_row("sound", 2, no_cookie, cookie=""),
        make_recovered_row("sound", 3, visit("03/09/2013", "/older:1:1")),
        *(
            make_recovered_row(name, 1, first)
            for name in ("sound", "cut", "complete", "empty", "null")
        ),
        make_recovered_row("erased", 1, first),
    )
    merged_visits = [third, undated, third, first, no_cookie, second, second]
    assert rows_of(restore_histories(stored_df, recovered_df)) == [
        ("complete", "unchanged", 0, None),
        ("cut", "rebuilt", 1, f"{third}\x02{first}"),
        ("empty", "restored", 1, first),
        ("erased", "unknown", 0, None),
        ("null", "rebuilt", 1, first),
        ("sound", "restored", 4, "\x02".join(merged_visits)),
    ]


def test_cell_limit_is_inclusive_and_measured_in_bytes(spark):
    existing = visit("2/9/2013")
    at_limit = visit("1/9/2013", "/e:1:1")
    over_limit = visit("1/9/2013", "/é:1:1")
    stored_df = cells(spark, client("a", existing), client("b", existing))
    full_history = f"{existing}\x02{at_limit}"
    recovered_df = make_recovered_df(
        spark,
        make_recovered_row("a", 1, at_limit),
        make_recovered_row("b", 1, over_limit),
    )
    assert rows_of(
        restore_histories(stored_df, recovered_df, cell_limit=len(full_history))
    ) == [
        ("a", "restored", 1, full_history),
        ("b", "too_long", 0, None),
    ]


def test_restore_reproduces_full_history_scores_and_is_idempotent(spark, tmp_path):
    def collect_scores(cells_df) -> list[tuple]:
        return rows_of(
            score_cells(cells_df, dictionary(spark, {"/a": 1, "/b": 2}), PARAMETERS)
        )

    old_visit = visit("18/9/2013", "/a:1:2")
    new_visit = visit("19/9/2013", "/b:2:3")
    path = store(
        tmp_path,
        *(client(name, old_visit) for name in ("stale", "cut")),
        client("stale", new_visit, version=2),
        # This history is deliberately corrupted.
        client("cut", new_visit, old_visit[:5], version=2),
    )
    compact_store(spark, path, str(tmp_path / "compaction"))
    recovered_df = recover_visits(spark, path, str(tmp_path / "lost")).table("visits")
    report = restore_visits(recovered_df, path, str(tmp_path / "out")).report
    assert (
        report.items()
        >= {"restored_clients": 1, "rebuilt_clients": 1, "version": 3}.items()
    )
    complete_df = cells(
        spark,
        client("stale", old_visit, new_visit),
        client("cut", old_visit, new_visit),
    )
    assert collect_scores(read_latest(spark, path)) == collect_scores(complete_df)

    files_before = sorted(Path(path).rglob("*"))
    assert (
        restore_visits(recovered_df, path, str(tmp_path / "again")).report[
            "unchanged_clients"
        ]
        == 2
    )
    assert sorted(Path(path).rglob("*")) == files_before


def test_only_oversized_histories_have_missing_visits_after_restore(
    spark, sample_dir, tmp_path
):
    path = str(tmp_path / "store")
    copy_store(spark, f"{sample_dir}/store_cells.parquet", path)
    recovered_df = recover_visits(spark, path, str(tmp_path / "lost")).table("visits")
    output = restore_visits(recovered_df, path, str(tmp_path / "out"), strict=True)
    unrestored_df = (
        find_lost_visits(read_store(spark, path)).select("client_id").distinct()
    )
    oversized_df = output.table("histories").filter("status = 'too_long'")
    assert output.report["restored_visits"] > 0
    assert rows_of(unrestored_df) == rows_of(oversized_df, "client_id")


def test_invalid_recovered_rows_are_quarantined(spark, tmp_path):
    path = store(tmp_path, client("a"))
    valid_visit = visit("1/9/2013", "/a:1:1")
    # Every row is deliberately invalid.
    invalid_df = make_recovered_df(
        spark,
        make_recovered_row(None, 1, valid_visit, version=1),
        make_recovered_row("a", 1, valid_visit[:-2], version=2),
        make_recovered_row("a", 1, version=3),
        make_recovered_row("a", 1, valid_visit, "", version=4),
        make_recovered_row("a", 2, valid_visit, version=5),
        make_recovered_row("a", 1, valid_visit, visit("no date"), version=6),
        make_recovered_row("a", 1, valid_visit, cookie="other", version=7),
    )
    files_before = sorted(Path(path).rglob("*"))
    with pytest.raises(BadRecordError, match="7 rejected visits"):
        restore_visits(invalid_df, path, str(tmp_path / "out"), strict=True)
    output = restore_visits(invalid_df, path, str(tmp_path / "out"))
    reasons = [
        row[1]
        for row in rows_of(output.quarantined("visits"), "last_version", "reason")
    ]
    assert reasons == ["null_value", *["bad_history"] * 3, *["other_visit"] * 3]
    assert (
        output.table("histories").isEmpty()
        and sorted(Path(path).rglob("*")) == files_before
    )
    with pytest.raises(SchemaError, match="packed is missing"):
        restore_visits(invalid_df.drop("packed"), path, str(tmp_path / "other"))

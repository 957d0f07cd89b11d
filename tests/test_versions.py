"""Test point-in-time client lookups and recovery of visits lost to later writes."""

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest

from tests.builders import cells, client, make_df, get_query_plan, rows_of, store, visit
from warmtrail import schemas
from warmtrail.errors import SchemaError
from warmtrail.operators.fetching import fetch_cells
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING, FEW_KEYS_SETTING
from warmtrail.operators.recovery import find_lost_visits
from warmtrail.operators.skew import HOT_ROWS_SETTING
from warmtrail.plans.compaction import compact_store
from warmtrail.plans.versions import fetch_clients, recover_visits
from warmtrail.session import session_settings
from warmtrail.sources.store import upsert_cells

BOUNDARY_VERSIONS = [-(2**63), 2**63 - 1]


def reference_version_lookup(
    stored_cells: list[tuple], client_id: str | None, before: int | None
) -> list[tuple]:
    latest = {}
    for row_key, family, qualifier, value, version in stored_cells:
        if row_key == client_id and (before is None or version < before):
            sort_key = version, value is not None, value
            latest[family, qualifier] = max(
                latest.get((family, qualifier), sort_key), sort_key
            )
    return [
        (client_id, before, *cell, sort_key[2], sort_key[0])
        for cell, sort_key in latest.items()
    ]


def history(client_id: str, version: int, *visits: str | None) -> list[tuple]:
    value = None if visits == (None,) else "\x02".join(visits)
    return [(client_id, "navi", "visites", value, version)]


@pytest.mark.parametrize("slice_versions", [1, 7, 1000])
def test_fetch_cells_matches_reference_lookup(spark, slice_versions):
    rng, ids = Random(4), ["a", "A", "a ", ""]
    versions = [*range(-20, 21), *BOUNDARY_VERSIONS]
    stored_cells = [
        (
            rng.choice(ids),
            rng.choice("fg"),
            "q",
            rng.choice([None, "", "x", "é"]),
            version,
        )
        for version in rng.choices(versions, k=120)
    ]
    request_rows = [
        (client_id, version)
        for client_id in [*ids, "absent", None]
        for version in [*versions, None, None]
    ]
    result = fetch_cells(
        cells(spark, stored_cells),
        make_df(spark, request_rows, schemas.REQUESTS),
        slice_versions,
    )
    expected = Counter(
        row
        for request in request_rows
        for row in reference_version_lookup(stored_cells, *request)
    )
    assert Counter(rows_of(result.cells)) == expected
    unmatched = Counter(
        request
        for request in request_rows
        if not reference_version_lookup(stored_cells, *request)
    )
    assert Counter(rows_of(result.unanswered)) == unmatched


def test_hot_key_requests_are_not_cross_joined_with_versions(spark):
    requests = spark.range(200_000).selectExpr(
        "'hot' AS client_id", "id * 60000 AS before"
    )
    stored_cells = requests.selectExpr(
        "client_id AS row_key",
        "'f' AS family",
        "'q' AS qualifier",
        "string(before) AS value",
        "before AS version",
    )
    fetched = fetch_cells(stored_cells, requests).cells
    is_previous_version = "version = before - 60000 AND value = string(version)"
    assert rows_of(fetched, "count(*)", f"count_if({is_previous_version})") == [
        (199_999, 199_999)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {FEW_KEYS_SETTING: "0"},
        {FEW_KEYS_SETTING: "0", BROADCAST_LIMIT_SETTING: "0"},
    ],
    ids=["few", "many", "too_many_to_broadcast"],
)
def test_fetch_reads_compacted_cells_and_later_upserts(spark, tmp_path, settings):
    path = store(
        tmp_path, history("it's", 1, "old"), history("it's", 5, "new"), client("other")
    )
    compact_store(spark, path, str(tmp_path / "compaction"))
    upsert_cells(cells(spark, history("it's", 3, "late")), path)
    request_rows = [
        (1, "it's", 1),
        (2, "it's", 3),
        (3, "it's", 4),
        (4, "it's", None),
        (5, None, None),
    ]
    with session_settings(spark, settings):
        requests = make_df(spark, request_rows, f"number int, {schemas.REQUESTS}")
        output = fetch_clients(requests, path, str(tmp_path / "out"))
    fetched = rows_of(output.table("cells"), "number", "value")
    assert fetched == [(2, "old"), (3, "late"), (4, "new")]
    assert rows_of(output.table("unanswered"), "number") == [(1,), (5,)]
    assert output.report == {"cells": 3, "unanswered_requests": 2}


def test_fetch_accepts_empty_requests_but_requires_client_id_column(spark, tmp_path):
    path = store(tmp_path, client("a"))
    output_path = str(tmp_path / "out")
    with pytest.raises(SchemaError, match="client_id is missing"):
        fetch_clients(make_df(spark, [("a",)], "id string"), path, output_path)
    output = fetch_clients(make_df(spark, [], "client_id string"), path, output_path)
    assert output.report == {"cells": 0, "unanswered_requests": 0}


@pytest.mark.parametrize("hot_rows", ["1", "10000"])
def test_lost_visits_are_recovered_from_latest_version_containing_them(
    spark, tmp_path, hot_rows
):
    base_visit = visit("1/9/2013")
    morning = visit("2/9/2013", "/b:1:1")
    evening = visit("02/09/2013")
    no_cookie = visit("3/9/2013", cookie="")
    tied_visit = visit("4/9/2013", cookie="a")
    # Truncate the visit on purpose to corrupt the histories that contain it.
    truncated_visit = visit("5/9/2013", "/a:1:1")[:-2]
    path = store(
        tmp_path,
        history(
            "stale", 1, visit("2/9/2013", "/older:1:1"), no_cookie, visit("no date")
        )
        * 2,
        history(
            "stale", 2, morning, visit("01/09/2013", "/a:1:1"), evening, morning, ""
        ),
        history("stale", 3, visit("6/9/2013"), truncated_visit),
        history("stale", 4, base_visit),
        history("stale", 4, tied_visit),
        history("cut", 1, base_visit),
        history("cut", 2, base_visit, truncated_visit),
        history("nulled", 1, base_visit),
        history("nulled", 2, None),
        history("emptied", 1, base_visit),
        history("emptied", 2),
        [
            ("sound", "crm", "visites", morning, 1),
            *client("sound", base_visit, version=2) * 2,
        ],
    )
    files_before = sorted(Path(path).rglob("*"))
    with session_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        output = recover_visits(spark, path, str(tmp_path / "out"))
    assert rows_of(output.table("visits")) == [
        ("cut", "ck", date(2013, 9, 1), 1, "damaged", base_visit),
        ("emptied", "ck", date(2013, 9, 1), 1, "overwritten", base_visit),
        ("nulled", "ck", date(2013, 9, 1), 1, "damaged", base_visit),
        ("stale", "", date(2013, 9, 3), 1, "overwritten", no_cookie),
        ("stale", "a", date(2013, 9, 4), 4, "overwritten", tied_visit),
        (
            "stale",
            "ck",
            date(2013, 9, 2),
            2,
            "overwritten",
            f"{morning}\x02{evening}\x02{morning}",
        ),
    ]
    assert output.report == {"overwritten_visits": 4, "damaged_visits": 2}
    assert sorted(Path(path).rglob("*")) == files_before


def test_recovery_shuffles_non_skewed_clients_once(spark, sample_dir):
    lost_visits = find_lost_visits(
        spark.read.parquet(f"{sample_dir}/store_cells.parquet")
    )
    lost_visits.collect()
    plan = get_query_plan(lost_visits).partition("Initial Plan")[0]
    assert plan.count("- Exchange") == plan.count("FileScan") == 1

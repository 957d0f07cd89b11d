"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests.builders import (
    YESTERDAY,
    append_parquet_file,
    client,
    make_hit,
    rows_of,
    visit,
)
from warmtrail import schemas
from warmtrail.queries import (
    archive,
    audiences,
    dictionaries,
    histories,
    hits,
    scoring,
    store,
    streams,
    traffic,
)
from warmtrail.session import session_settings

SCHEMAS = {
    "store_cells": schemas.CELLS,
    "page_hits": schemas.PAGE_HITS,
    "client_records": schemas.CLIENT_RECORDS,
    "dictionary_files": schemas.DICTIONARY_FILES,
    "score_archive": schemas.SCORE_ARCHIVE,
    "campaign_responses": schemas.CAMPAIGN_RESPONSES,
    "events": schemas.EVENTS,
}
MAIN_DICTIONARY_LINES = ["/a;1", "/b;2", "/c;3", "/d;4", "/far;101"]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Visit ages of -1, 0, 1, 3, 4, 13, 14, 29 and 30 days.
BOUNDARY_DAYS = ["21/9", "20/9", "19/9", "17/9", "16/9", "7/9", "6/9", "22/8", "21/8"]
BOUNDARY_CLIENT = client("edges", *(visit(f"{day}/2013") for day in BOUNDARY_DAYS))
DUPLICATE_VISIT_CLIENT = client(
    "twice", *[visit(YESTERDAY, "/a:1:1", "/unlisted:1:1")] * 2
)
INVALID_DATE_CLIENT = client("undated", visit("31/9/2013"), visit(YESTERDAY))
NO_VISITS_CLIENT = client("idle")
MALFORMED_CLIENT = client("broken", visit(YESTERDAY, "/broken:1:1"), fictive="maybe")


def make_dictionary_rows(**lines_by_name: list[str]) -> list[tuple]:
    rows = [
        (name, "part", line) for name, lines in lines_by_name.items() for line in lines
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def make_client_with_views(client_id: str, *views: str, **flags: str) -> list[tuple]:
    return client(client_id, visit(YESTERDAY, *views), **flags)


def line(client_id: str, *features: float) -> str:
    return ";".join(
        [client_id, *map(str, map(float, features)), *["0.0"] * (101 - len(features))]
    )


def september(day: int) -> date:
    return date(2013, 9, day)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes the input tables on first use and returns a query's rows."""

    def run_query(query, *clients: list[tuple], **tables: list[tuple]) -> list[tuple]:
        defaults = {
            "store_cells": sum(clients, []),
            "dictionary_files": make_dictionary_rows(main=MAIN_DICTIONARY_LINES),
        }
        for name, rows in (defaults | tables).items():
            if not (tmp_path / f"{name}.parquet").exists():
                append_parquet_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return rows_of(query(spark, str(tmp_path)))

    return run_query


def test_flattening_skips_null_elements_and_preserves_positions(run):
    views = [None, ("/a", None, -1), ("/a", None, -1)]
    visits = [
        None,
        ("k", "d", True, None),
        ("k", "d", True, []),
        (None, "?", None, views),
    ]
    records = [(1, None, True, True, visits, 1), (2, "c", True, True, None, 1)]
    assert run(histories.flatten_views, client_records=records) == [
        (1, 3, 1, None, None, "?", None, "/a", None, -1),
        (1, 3, 2, None, None, "?", None, "/a", None, -1),
    ]


def test_age_is_negative_for_future_visits_and_null_for_invalid_dates(run):
    ages = [
        age
        for *_, age in run(
            histories.visit_age, BOUNDARY_CLIENT, INVALID_DATE_CLIENT, MALFORMED_CLIENT
        )
    ]
    assert ages == [-1, 0, 1, 3, 4, 13, 14, 29, 30, None, 1]


def test_recent_visits_exclude_both_window_boundaries(run):
    rows = run(
        histories.recent_visits,
        BOUNDARY_CLIENT,
        DUPLICATE_VISIT_CLIENT,
        INVALID_DATE_CLIENT,
        MALFORMED_CLIENT,
    )
    assert [(row[1], row[5]) for row in rows[:6]] == list(
        enumerate([1, 3, 4, 13, 14, 29], 2)
    )
    assert rows[6:] == [
        ("twice", 0, "ck", september(19), True, 1, 2),
        ("twice", 1, "ck", september(19), True, 1, 2),
        ("undated", 1, "ck", september(19), True, 1, 0),
    ]


def test_heat_multiplies_visit_counts_from_three_open_intervals(run):
    expected = [
        ("edges", 2, 4, 6, 105.0),
        ("idle", 0, 0, 0, 1.0),
        ("twice", 2, 2, 2, 27.0),
    ]
    assert (
        run(
            histories.client_heat,
            BOUNDARY_CLIENT,
            DUPLICATE_VISIT_CLIENT,
            INVALID_DATE_CLIENT,
            NO_VISITS_CLIENT,
            MALFORMED_CLIENT,
        )
        == expected
    )
    assert run(histories.recency_counts) == [row[:4] for row in expected]


def test_backtest_increases_heat_only_on_days_after_a_visit(run):
    old_client = client(
        "old", visit("24/7/2013"), visit("23/7/2013"), visit("20/9/2013")
    )
    assert run(
        histories.heat_backtest,
        old_client,
        client("new", visit("16/9/2013")),
        INVALID_DATE_CLIENT,
        NO_VISITS_CLIENT,
    ) == [
        ("new", september(17), 8.0),
        ("new", september(18), 8.0),
        ("new", september(19), 8.0),
        ("new", september(20), 4.0),
        ("old", date(2013, 8, 22), 2.0),
    ]


def test_each_history_error_type_is_reported_with_its_position(run):
    malformed_visit = visit(
        "?", "/a:1", "/a:x:1", "/a:1:2147483648", "/a:1:1", verified="yes"
    )
    malformed_client = client("c", "cut", malformed_visit, "", visit(YESTERDAY))
    assert run(histories.history_faults, malformed_client, DUPLICATE_VISIT_CLIENT) == [
        ("c", 0, -1, "visit_fields"),
        ("c", 1, -1, "bad_date"),
        ("c", 1, -1, "bad_flag"),
        ("c", 1, 0, "view_fields"),
        ("c", 1, 1, "bad_category"),
        ("c", 1, 2, "bad_freq"),
        ("c", 2, -1, "visit_fields"),
    ]


def test_store_changes_compare_cutoff_and_current_values(run):
    versions = {
        "at_cutoff": {-1: "a", 0: "b"},
        "changed_back": {0: "a", 1: "b", 2: "a"},
        "new": {1: None},
        "nulled": {0: "a", 1: None},
        "still_null": {0: None, 1: None},
    }
    cutoff = 1_377_993_600_000
    cells = [
        (key, "f", "q", values[n], cutoff + n)
        for key, values in versions.items()
        for n in values
    ]
    assert run(store.store_changes, cells, cells) == [
        ("new", "f", "q", "inserted", None, None, cutoff + 1),
        ("nulled", "f", "q", "updated", "a", None, cutoff + 1),
    ]


def test_page_categories_are_numbered_by_first_appearance(run):
    client_cells = client(
        "c", visit("?", "/b:02:0", "/a:1:1"), visit("?", "/b:2:1", "/a:3:1")
    )
    assert run(
        dictionaries.client_page_categories,
        client_cells,
        NO_VISITS_CLIENT,
        MALFORMED_CLIENT,
    ) == [
        ("c", "/a", 1, 1),
        ("c", "/a", 3, 2),
        ("c", "/b", 2, 0),
    ]


def test_unknown_pages_count_clients_with_no_other_unknown_page(run):
    one_unknown = make_client_with_views("one", "/A:1:0", "/A:1:9", "/far:1:1")
    two_unknown = make_client_with_views("two", "/A:1:1", ":1:1")
    assert run(
        dictionaries.unknown_pages, one_unknown, two_unknown, MALFORMED_CLIENT
    ) == [("", 1, 1, 0), ("/A", 3, 2, 1)]


def test_dictionary_conflicts_break_ties_by_highest_category(run):
    views = "/a:1:1", "/b:7:1", "/x:9:50", "/x:10:1", "/y:1:1", "/y:01:1"
    assert run(
        dictionaries.dictionary_conflicts, make_client_with_views("c", *views)
    ) == [
        ("/b", 1, 1, 7, 1, 2),
        ("/x", 2, 2, 10, 1, None),
    ]


def test_dictionary_impact_reports_only_clients_with_changed_status_or_features(run):
    clients = [
        make_client_with_views("gained", "/new:1:1"),
        make_client_with_views("moved", "/a:1:5"),
        make_client_with_views("swapped", "/a:1:2", "/b:1:2"),
    ]
    dictionary_rows = make_dictionary_rows(
        main=MAIN_DICTIONARY_LINES, revised=["/a;2", "/b;1", "/new;1"]
    )
    assert run(
        dictionaries.dictionary_impact,
        *clients,
        MALFORMED_CLIENT,
        dictionary_files=dictionary_rows,
    ) == [
        ("gained", "unknown_page", "scored", None, None),
        ("moved", "scored", "scored", 2, 10),
    ]


def test_top_categories_break_ties_by_id_and_report_share_of_positive_total(run):
    multi_category_client = make_client_with_views(
        "wide", "/d:1:4", "/c:1:2", "/b:1:2", "/a:1:2", "/far:1:99"
    )
    assert run(
        audiences.top_categories_per_client,
        multi_category_client,
        make_client_with_views("one", "/a:1:-5", "/b:1:1"),
    ) == [
        ("one", 1, 2, 1, 1.0),
        ("wide", 1, 4, 4, 0.4),
        ("wide", 2, 1, 2, 0.2),
        ("wide", 3, 2, 2, 0.2),
    ]


def test_heat_deciles_break_ties_by_client_id(run):
    assert run(
        audiences.heat_deciles,
        BOUNDARY_CLIENT,
        DUPLICATE_VISIT_CLIENT,
        NO_VISITS_CLIENT,
        client("Idle"),
        INVALID_DATE_CLIENT,
    ) == [
        ("Idle", 1.0, 3, 6),
        ("edges", 105.0, 1, 1),
        ("idle", 1.0, 4, 8),
        ("twice", 27.0, 2, 3),
    ]


def test_lookalikes_are_top_decile_by_similarity_to_seed_centroid(run):
    seeds = [
        make_client_with_views("s1", "/a:1:100"),
        make_client_with_views("s2", "/b:1:1"),
    ]
    candidates = [
        make_client_with_views(client_id, "/a:1:3", "/b:1:4", "/c:1:-9")
        for client_id in ("x", "y")
    ]
    responses = [("s1", True), ("s1", True), ("s2", True), ("x", None), ("y", False)]
    contacts = [
        (n, client_id, "renewal", september(1), responded)
        for n, (client_id, responded) in enumerate(responses)
    ]
    rows = run(
        audiences.lookalike_audience,
        *seeds,
        *candidates,
        NO_VISITS_CLIENT,
        campaign_responses=contacts,
    )
    assert rows == [("x", pytest.approx(7 / 5 / sqrt(2)))]


def test_reach_counts_distinct_clients_in_every_subtotal(run):
    clients = make_client_with_views(
        "real", "/a:1:2", "/a:1:-1", "/x:1:0"
    ), make_client_with_views("f", "/a:1:5", fictive="TRUE")
    rows = run(audiences.category_reach, *clients, NO_VISITS_CLIENT)
    assert [(*row[:2], *row[3:]) for row in rows if row[2] == "all"] == [
        ("1", "all", 2, 3, 6),
        ("1", "false", 1, 2, 1),
        ("1", "true", 1, 1, 5),
        ("all", "all", 2, 4, 6),
        ("all", "false", 1, 3, 1),
        ("all", "true", 1, 1, 5),
        ("unmapped", "all", 1, 1, 0),
        ("unmapped", "false", 1, 1, 0),
    ]
    assert len(rows) == 16


def test_affinity_population_includes_clients_without_visits(run):
    clients = make_client_with_views(
        "both", "/a:1:9", "/b:1:1"
    ), make_client_with_views("one", "/a:1:1", "/c:1:0")
    assert run(
        audiences.category_affinity, *clients, NO_VISITS_CLIENT, MALFORMED_CLIENT
    ) == [(1, 2, 2, 1, 1, 1.5)]


def test_lift_groups_contacts_by_heat_band_on_send_date(run):
    responses = [
        ("c", "renewal", 19, False),
        ("c", "renewal", 20, True),
        ("c", "renewal", 22, False),
        ("c", "renewal", 22, None),
        ("thrice", "renewal", 20, True),
        ("undated", "renewal", 20, True),
        ("c", "upgrade", 23, False),
        ("idle", "upgrade", 23, False),
    ]
    contacts = [
        (n, *row[:2], september(row[2]), row[3]) for n, row in enumerate(responses)
    ]
    clients = (
        make_client_with_views("c"),
        client("thrice", *[visit(YESTERDAY)] * 3),
        INVALID_DATE_CLIENT,
        NO_VISITS_CLIENT,
    )
    assert run(audiences.campaign_lift, *clients, campaign_responses=contacts) == [
        ("renewal", "cold", 1, 0, 0.0, 0.0),
        ("renewal", "hot", 1, 1, 1.0, 2.0),
        ("renewal", "warm", 2, 1, 0.5, 1.0),
        ("upgrade", "cold", 1, 0, 0.0, None),
        ("upgrade", "mild", 1, 0, 0.0, None),
    ]


def test_drift_uses_last_valid_archive_line(run):
    lines = [line("c", 9, 9), line("c", 2, 1, 3), "c;cut", line("broken", 4)]
    archive_rows = [(i, "part", text) for i, text in enumerate(lines)]
    assert run(
        archive.score_drift,
        make_client_with_views("c", "/a:1:5"),
        NO_VISITS_CLIENT,
        MALFORMED_CLIENT,
        score_archive=archive_rows,
    ) == [
        ("broken", "gone", 4.0, None, None),
        ("c", "both", 2.0, 8.0, 7.0),
        ("idle", "new", None, 1.0, None),
    ]


def test_weekly_audience_includes_six_preceding_days(run):
    hit_rows = [
        make_hit(1, "09-01 23:59", "a"),
        make_hit(2, "09-07 00:00", "b"),
        make_hit(3, "09-08 00:00", "b"),
    ]
    hit_rows += [
        hit_rows[0],
        make_hit(4, "09-08 01:00", "b"),
        make_hit(5, "09-08 01:00", None),
    ]
    assert run(
        traffic.category_trend,
        page_hits=[*hit_rows, make_hit(6, "09-08 01:00", page="/far")],
    ) == [
        (1, september(1), 1, 1, 1),
        (1, september(7), 1, 1, 2),
        (1, september(8), 2, 1, 1),
    ]


def test_retention_weeks_start_on_monday(run):
    returning_client = client(
        "back", visit("9/9/2013"), visit("8/9/2013"), visit("15/9/2013"), visit("?")
    )
    assert run(
        traffic.visit_retention,
        returning_client,
        client("once", visit("2/9/2013")),
        MALFORMED_CLIENT,
    ) == [
        (september(2), 0, 2, 1.0),
        (september(2), 1, 1, 0.5),
    ]


def test_anonymous_hit_is_attributed_to_last_identified_hit_with_same_cookie(run):
    hit_rows = [
        make_hit(1, "09-01 09:59", None),
        make_hit(2, "09-01 10:00", "0000000000"),
        make_hit(3, "09-01 10:00", "a"),
        make_hit(4, "09-01 10:00", "b"),
        make_hit(5, "09-20 10:00", None),
        make_hit(6, "09-01 10:00", "a", cookie=""),
        make_hit(7, "09-20 10:00", None, cookie=""),
    ]
    assert run(hits.attribute_anonymous_hits, page_hits=hit_rows * 2) == [
        (1, None, None),
        (2, 4, "b"),
        (5, 4, "b"),
        (7, None, None),
    ]


def test_events_are_grouped_into_visits_by_day_and_id_parity(run):
    noon = datetime(2024, 1, 30, 12)
    events = [(2, noon, 7, "k 0"), (4, noon, 7, "k 00 9"), (5, noon, 7, "k 100")]
    events += [(6, noon, 8, "no digits"), (7, None, 8, "1"), (8, noon, None, "1")]
    assert run(scoring.score_events, events=events) == [("7", 27.0, line("7", 27, 2))]


@pytest.mark.parametrize("one_file", ["true", "false"])
def test_text_round_trip_preserves_leading_bom_characters(spark, run, one_file):
    names = [f"{BOM}{letter}" for letter in "abc"] + [f"{BOM}{BOM}d"]
    entries = [f"{name};1" for name in names]
    scores = [line(name, 8, 1) for name in names]
    tables = {
        "dictionary_files": make_dictionary_rows(main=entries, other=["/plain;1"]),
        "score_archive": [(i, "part", text) for i, text in enumerate(scores)],
        "page_hits": [
            make_hit(i, "09-19 10:00", page=name) for i, name in enumerate(names)
        ],
    }
    clients = [make_client_with_views(name, f"{name}:1:1") for name in names]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": one_file}
    ):
        assert [
            row[-1] for row in run(scoring.score_clients, *clients, **tables)
        ] == scores
        assert [row[-1] for row in run(scoring.rebuild_and_score)] == scores
        assert [row[-1] for row in run(dictionaries.text_sink)] == entries
        assert [row[-1] for row in run(dictionaries.text_scan)] == [
            *entries,
            "/plain;1",
        ]
        for query in (
            dictionaries.build_dictionary,
            dictionaries.dictionary_load,
            streams.stream_dictionary,
            archive.read_scores,
        ):
            assert [
                value for row in run(query) for value in row if value in names
            ] == names

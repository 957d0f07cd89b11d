"""Check each exact query against its reference SQL on the sample and edge-case datasets."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.compare import assert_same_rows, connect
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING, FEW_KEYS_SETTING
from warmtrail.operators.skew import HOT_ROWS_SETTING
from warmtrail.queries import (
    archive,
    archive_sql,
    audiences,
    audiences_sql,
    dictionaries,
    dictionaries_sql,
    histories,
    histories_sql,
    hits,
    hits_sql,
    scoring,
    scoring_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)
from warmtrail.session import session_settings

REFERENCE_SQL = {
    scoring.score_clients: scoring_sql.SCORE_CLIENTS,
    scoring.rebuild_and_score: scoring_sql.REBUILD_AND_SCORE,
    scoring.ingest_and_score: scoring_sql.INGEST_AND_SCORE,
    scoring.score_advertisers: scoring_sql.SCORE_ADVERTISERS,
    scoring.score_with_partner: scoring_sql.SCORE_WITH_PARTNER,
    scoring.rescore_changed: scoring_sql.RESCORE_CHANGED,
    scoring.score_vectors: scoring_sql.SCORE_VECTORS,
    scoring.score_hits: scoring_sql.SCORE_HITS,
    scoring.score_events: scoring_sql.SCORE_EVENTS,
    scoring.custom_scorer: scoring_sql.FADING_SCORES,
    scoring.score_any_source: scoring_sql.FADING_SCORES_BY_SOURCE,
    scoring.contact_features: scoring_sql.CONTACT_FEATURES,
    scoring.category_frequency: scoring_sql.CATEGORY_FREQUENCY,
    scoring.dense_categories: scoring_sql.DENSE_CATEGORIES,
    scoring.score_vector: scoring_sql.SCORE_VECTOR,
    scoring.score_lines: scoring_sql.SCORE_LINES,
    scoring.score_count: scoring_sql.SCORE_COUNT,
    histories.decode_visits: histories_sql.DECODE_VISITS,
    histories.decode_views: histories_sql.DECODE_VIEWS,
    histories.encode_views: histories_sql.ENCODE_VIEWS,
    histories.encode_visits: histories_sql.ENCODE_VISITS,
    histories.custom_layout_decode: histories_sql.PARTNER_VIEWS,
    histories.custom_layout_encode: histories_sql.PARTNER_HISTORIES,
    histories.flatten_views: histories_sql.FLATTEN_VIEWS,
    histories.history_faults: histories_sql.HISTORY_FAULTS,
    histories.visit_age: histories_sql.VISIT_AGE,
    histories.recent_visits: histories_sql.RECENT_VISITS,
    histories.recency_counts: histories_sql.RECENCY_COUNTS,
    histories.client_heat: histories_sql.CLIENT_HEAT,
    histories.heat_backtest: histories_sql.HEAT_BACKTEST,
    store.cell_scan: store_sql.CURRENT_CELLS,
    store.cell_snapshot: store_sql.CURRENT_CELLS,
    store.cells_to_clients: store_sql.CELLS_TO_CLIENTS,
    store.clients_to_cells: store_sql.CLIENTS_TO_CELLS,
    store.cell_upsert: store_sql.UPSERTED_CELLS,
    store.write_clients: store_sql.UPSERTED_CELLS,
    store.compact_store: store_sql.COMPACTED_CELLS,
    store.trim_store: store_sql.TRIMMED_CELLS,
    store.fetch_clients: store_sql.CELLS_BEFORE_CONTACT,
    store.recover_visits: store_sql.LOST_VISITS,
    store.restore_visits: store_sql.RESTORED_HISTORIES,
    store.import_clients: store_sql.IMPORT_CLIENTS,
    store.custom_bindings: store_sql.CONTACT_CELLS,
    store.repair_histories: store_sql.REPAIR_HISTORIES,
    store.expire_visits: store_sql.EXPIRE_VISITS,
    store.erase_clients: store_sql.ERASURE_RECEIPTS,
    store.store_changes: store_sql.STORE_CHANGES,
    store.validity_periods: store_sql.VALIDITY_PERIODS,
    dictionaries.build_dictionary: dictionaries_sql.BUILD_DICTIONARY,
    dictionaries.dictionary_load: dictionaries_sql.DICTIONARY_LOAD,
    dictionaries.dictionary_refresh: dictionaries_sql.DICTIONARY_REFRESH,
    dictionaries.page_categories: dictionaries_sql.PAGE_CATEGORIES,
    dictionaries.dictionary_lines: dictionaries_sql.DICTIONARY_LINES,
    dictionaries.text_sink: dictionaries_sql.DICTIONARY_LINES,
    dictionaries.text_scan: dictionaries_sql.PREDEFINED_LINES,
    dictionaries.client_page_categories: dictionaries_sql.CLIENT_PAGE_CATEGORIES,
    dictionaries.category_lookup: dictionaries_sql.CATEGORY_LOOKUP,
    dictionaries.unknown_pages: dictionaries_sql.UNKNOWN_PAGES,
    dictionaries.dictionary_conflicts: dictionaries_sql.DICTIONARY_CONFLICTS,
    dictionaries.dictionary_impact: dictionaries_sql.DICTIONARY_IMPACT,
    hits.visits_from_hits: hits_sql.VISITS_FROM_HITS,
    hits.append_hits: hits_sql.APPEND_HITS,
    hits.attribute_anonymous_hits: hits_sql.ATTRIBUTE_ANONYMOUS_HITS,
    hits.custom_layout_exchange: hits_sql.EXCHANGED_VISIT_LINES,
    audiences.top_clients_per_category: audiences_sql.TOP_CLIENTS_PER_CATEGORY,
    audiences.top_categories_per_client: audiences_sql.TOP_CATEGORIES_PER_CLIENT,
    audiences.heat_deciles: audiences_sql.HEAT_DECILES,
    audiences.lookalike_audience: audiences_sql.LOOKALIKE_AUDIENCE,
    audiences.category_reach: audiences_sql.CATEGORY_REACH,
    audiences.category_affinity: audiences_sql.CATEGORY_AFFINITY,
    audiences.campaign_lift: audiences_sql.CAMPAIGN_LIFT,
    audiences.campaign_attribution: audiences_sql.CAMPAIGN_ATTRIBUTION,
    audiences.cookie_households: audiences_sql.COOKIE_HOUSEHOLDS,
    traffic.category_trend: traffic_sql.CATEGORY_TREND,
    traffic.visit_retention: traffic_sql.VISIT_RETENTION,
    traffic.category_transitions: traffic_sql.CATEGORY_TRANSITIONS,
    traffic.page_importance: traffic_sql.PAGE_IMPORTANCE,
    archive.read_scores: archive_sql.READ_SCORES,
    archive.score_read: archive_sql.ARCHIVED_VECTORS,
    archive.slot_statistics: archive_sql.SLOT_STATISTICS,
    archive.slot_correlation: archive_sql.SLOT_CORRELATION,
    archive.score_drift: archive_sql.SCORE_DRIFT,
    archive.category_bundles: archive_sql.CATEGORY_BUNDLES,
    streams.stream_write_clients: store_sql.UPSERTED_CELLS,
    streams.stream_client_scores: scoring_sql.SCORE_CLIENTS,
    streams.stream_visits: streams_sql.LIVE_VISITS,
    streams.stream_client_heat: streams_sql.LIVE_HEAT,
    streams.stream_category_traffic: streams_sql.LIVE_TRAFFIC,
    streams.stream_dictionary: streams_sql.LIVE_DICTIONARY,
}

# Force small inputs through the code paths for large lookup tables and hot keys.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    FEW_KEYS_SETTING: "0",
    HOT_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SIZE_DEPENDENT_QUERIES = [
    scoring.score_advertisers,
    scoring.score_hits,
    scoring.contact_features,
    scoring.rescore_changed,
    scoring.score_any_source,
    store.compact_store,
    store.trim_store,
    store.fetch_clients,
    store.recover_visits,
    store.restore_visits,
    store.erase_clients,
    hits.visits_from_hits,
    hits.append_hits,
    hits.attribute_anonymous_hits,
    audiences.campaign_attribution,
    audiences.cookie_households,
    traffic.category_trend,
    traffic.category_transitions,
    traffic.page_importance,
    streams.stream_client_heat,
    streams.stream_category_traffic,
    streams.stream_client_scores,
]


class Case(NamedTuple):
    query: Callable
    tables: str
    as_if_huge: bool = False

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.tables}{'-as_if_huge' * self.as_if_huge}"


CASES = [
    Case(query, tables)
    for query in REFERENCE_SQL
    for tables in ("sample_dir", "awkward_dir")
]
CASES += [
    Case(query, "awkward_dir", as_if_huge=True) for query in SIZE_DEPENDENT_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a serial run leaves most cores idle."""

    def run_comparison(case: Case, data_dir: str) -> None:
        expected = connect(data_dir).sql(REFERENCE_SQL[case.query]).to_arrow_table()
        assert expected.num_rows > 0
        session = spark.newSession()
        with session_settings(session, LARGE_INPUT_CONF if case.as_if_huge else {}):
            assert_same_rows(case.query(session, data_dir), expected)

    selected_items = [
        item for item in request.session.items if item.path == request.path
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_comparison, case, request.getfixturevalue(case.tables))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()

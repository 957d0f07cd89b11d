"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.builders import get_query_plan
from warmtrail.analytics import traffic as traffic_analytics
from warmtrail.operators import appending
from warmtrail.operators.clients import stored_clients
from warmtrail.operators.hits import (
    validate_hits,
    moves,
    pack_visits,
    score_hits_with_unused_counts,
)
from warmtrail.operators.joins import FEW_KEYS_SETTING
from warmtrail.plans import rescoring
from warmtrail.queries import (
    archive,
    audiences,
    dictionaries,
    histories,
    hits,
    scoring,
    store,
    traffic,
)
from warmtrail.queries.settings import PARAMETERS, Site
from warmtrail.session import session_settings

# Prefix of the regex that validates a full history.
HISTORY_REGEX_PREFIX = r"\A(?:(?:[^"

SINGLE_SHUFFLE_QUERIES = [
    scoring.score_lines,
    scoring.score_vector,
    scoring.custom_scorer,
    histories.client_heat,
    histories.heat_backtest,
    histories.recent_visits,
    dictionaries.category_lookup,
    dictionaries.client_page_categories,
    dictionaries.dictionary_impact,
    audiences.top_categories_per_client,
    store.cells_to_clients,
]
OTHER_QUERIES = [
    scoring.contact_features,
    audiences.campaign_lift,
    audiences.category_reach,
    audiences.category_affinity,
    audiences.top_clients_per_category,
    dictionaries.unknown_pages,
    archive.score_drift,
    archive.slot_correlation,
    hits.attribute_anonymous_hits,
    store.validity_periods,
    traffic.category_trend,
    traffic.category_transitions,
    traffic.visit_retention,
]


@pytest.mark.parametrize("query", SINGLE_SHUFFLE_QUERIES)
def test_store_is_scanned_shuffled_and_validated_once(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert [key for key in shuffle_keys if key != "page"] == ["row_key"]
    assert shuffle_keys.count("page") == plan.count("BroadcastExchange")
    assert plan.count("FileScan parquet [row_key") == 1
    assert plan.count(HISTORY_REGEX_PREFIX) == 1


@pytest.mark.parametrize("query", SINGLE_SHUFFLE_QUERIES + OTHER_QUERIES)
def test_no_cross_join_single_partition_or_row_wise_udf(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    assert plan.count(HISTORY_REGEX_PREFIX) <= 1


def test_transition_counts_use_no_cross_join_single_partition_or_row_wise_udf(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(traffic_analytics, "as_table", lambda counts, _: counts)
    plan = get_query_plan(traffic.category_transitions(spark, sample_dir))
    assert "FileScan parquet [hit_id" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_client_heat_does_not_explode_views(spark, sample_dir):
    assert (
        get_query_plan(histories.client_heat(spark, sample_dir)).count("Generate") == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(family,navi)" in get_query_plan(
        store.validity_periods(spark, sample_dir)
    )
    assert "EqualTo(dictionary,main)" in get_query_plan(
        scoring.score_lines(spark, sample_dir)
    )
    assert "cookie" not in get_query_plan(traffic.category_trend(spark, sample_dir))


def test_non_skewed_hits_are_shuffled_once(spark, sample_dir):
    hits_df = Site(spark, sample_dir).hits()
    for result_df in (pack_visits(validate_hits(hits_df)), moves(hits_df, "page")):
        assert get_query_plan(result_df).count("Exchange") == 1


def test_hits_are_scored_and_reported_from_one_scan(spark, sample_dir):
    site = Site(spark, sample_dir)
    plan = get_query_plan(
        score_hits_with_unused_counts(site.hits(), site.dictionary(), PARAMETERS)
    )
    assert plan.count("FileScan parquet [hit_id") == 1
    assert plan.count("Exchange hashpartitioning(client_id") == 1


def test_typed_records_are_shuffled_once(spark, sample_dir):
    plan = get_query_plan(scoring.score_vectors(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(record_id") == 1


@pytest.mark.parametrize("query", [scoring.contact_features, audiences.campaign_lift])
def test_history_is_exploded_before_joining_send_dates(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    explode_nodes = [
        node for node in plan.splitlines() if "Generate posexplode" in node
    ]
    assert explode_nodes and not any("sent_on" in node for node in explode_nodes)
    assert plan.count("Exchange hashpartitioning(row_key") == 1


@pytest.mark.parametrize(
    "few_keys_limit, step", [("0", "LeftSemi"), ("1000000", "INSET")]
)
@pytest.mark.parametrize(
    "module, query",
    [(rescoring, scoring.rescore_changed), (appending, hits.append_hits)],
)
def test_unaffected_cells_are_filtered_before_shuffle(
    spark, sample_dir, monkeypatch, module, query, few_keys_limit, step
):
    def raise_with_plan(cells):
        raise InterruptedError(get_query_plan(stored_clients(cells)))

    monkeypatch.setattr(module, "stored_clients", raise_with_plan)
    settings = session_settings(spark, {FEW_KEYS_SETTING: few_keys_limit})
    with settings, pytest.raises(InterruptedError) as exc_info:
        query(spark, sample_dir)
    plan = str(exc_info.value)
    assert plan.index("Exchange hashpartitioning(row_key") < plan.index(step)

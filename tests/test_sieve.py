"""Tests for Bloom prefiltering: no false negatives, few false positives and exact join results."""

import pytest

from tests.builders import (
    cells,
    client,
    make_df,
    make_hit,
    get_query_plan,
    rows_of,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.operators.appending import merge_visits
from warmtrail.operators.clients import stored_clients
from warmtrail.operators.hits import validate_hits, aggregate_visit_views
from warmtrail.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    FEW_KEYS_SETTING,
    prefiltered_lookup_join,
    prefilter_by_keys,
)
from warmtrail.operators.sieve import split_by_bloom_filter
from warmtrail.plans.compaction import arrange_store
from warmtrail.session import session_settings
from warmtrail.sources.store import read_latest

# The limit fits a Bloom filter of 1,000 keys but is too small to broadcast 50 keys.
FORCE_PREFILTER_CONF = {BROADCAST_LIMIT_SETTING: "1024", FEW_KEYS_SETTING: "0"}


@pytest.mark.parametrize("max_bytes, most_strays", [(2**20, 0.003), (10_240, 0.35)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, most_strays
):
    facts_df = spark.range(100_000).selectExpr("id AS key", "id % 10 = 0 AS is_listed")
    keys_df = facts_df.filter("is_listed").selectExpr("int(key) AS key")
    candidates_df, excluded_df = split_by_bloom_filter(facts_df, keys_df, max_bytes)
    ((true_positives, candidate_count),) = rows_of(
        candidates_df, "count_if(is_listed)", "count(*)"
    )
    assert (
        true_positives == 10_000
        and candidate_count - true_positives < most_strays * 90_000
    )
    assert candidate_count + excluded_df.count() == 100_000
    for df in (candidates_df, excluded_df):
        assert (
            df.columns == facts_df.columns
            and "hashpartitioning" not in get_query_plan(df)
        )


def test_bloom_filter_excludes_all_rows_when_empty_and_is_skipped_when_too_large(spark):
    facts_df = spark.range(1000)
    assert (
        split_by_bloom_filter(
            facts_df, facts_df.limit(0), max_bytes=128
        ).ruled_out.count()
        == 1000
    )
    assert split_by_bloom_filter(facts_df, facts_df, max_bytes=1023) is None
    assert split_by_bloom_filter(facts_df, facts_df.limit(0), max_bytes=0) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_false_positives_do_not_affect_join_results(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 ELSE nullif(id DIV 2, 5) END"
    facts_df = spark.range(9000).selectExpr(
        "id", f"unhex(md5(string({key_expr}))) AS key"
    )
    lookup_df = spark.range(1000).selectExpr(
        "unhex(md5(string(nullif(id, 9)))) AS key", "id AS value"
    )
    with session_settings(spark, FORCE_PREFILTER_CONF):
        joined_df = prefiltered_lookup_join(facts_df, lookup_df, ["key"], how)
    assert "bit_get" in get_query_plan(joined_df)
    assert rows_of(joined_df) == rows_of(facts_df.join(lookup_df, "key", how))


def test_prefilter_with_many_keys_filters_store_and_preserves_bucketing(
    spark, tmp_path
):
    path = store(tmp_path, *(client(str(n)) for n in range(2000)))
    stored_df = read_latest(
        spark, arrange_store(spark, path, str(tmp_path / "arranged")).path
    )
    with session_settings(spark, FORCE_PREFILTER_CONF):
        keys_df = spark.range(200).selectExpr("string(id) AS row_key")
        clients_df = stored_clients(prefilter_by_keys(stored_df, keys_df))
    assert "hashpartitioning" not in get_query_plan(clients_df)
    status_by_id = dict(rows_of(clients_df, "int(client_id)", "status"))
    assert (
        set(status_by_id.values()) == {"ok"}
        and set(range(200)) <= set(status_by_id)
        and len(status_by_id) < 220
    )


def test_bloom_prefilter_does_not_change_merged_histories(spark):
    stored_df = cells(spark, *(client(str(n), visit("1/9/2013")) for n in range(2000)))
    hits = [make_hit(n, "09-19 10:00", str(n)) for n in range(1500, 2500)]
    views_df = aggregate_visit_views(
        validate_hits(make_df(spark, hits, schemas.PAGE_HITS))
    )
    with session_settings(spark, FORCE_PREFILTER_CONF):
        prefiltered_rows = rows_of(merge_visits(stored_df, views_df).histories)
    assert len(prefiltered_rows) == 1000 and prefiltered_rows == rows_of(
        merge_visits(stored_df, views_df).histories
    )

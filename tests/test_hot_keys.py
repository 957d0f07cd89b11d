"""Skew-aware operators return the same rows as processing each key in a single task."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.builders import (
    PARAMETERS,
    client,
    dictionary,
    make_df,
    get_query_plan,
    rows_of,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.operators import skew
from warmtrail.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    FEW_KEYS_SETTING,
    prefiltered_join,
    join_one,
    lookup_join,
    estimate_broadcast_bytes,
    prefilter_by_keys,
    prepare_lookup_join,
)
from warmtrail.operators.ordering import (
    adjacent_pairs,
    top_per_group,
    with_global_row_number,
)
from warmtrail.operators.scoring import score_cells
from warmtrail.operators.skew import HOT_ROWS_SETTING, hottest_keys, split_hot
from warmtrail.operators.versions import build_flag_periods
from warmtrail.session import session_settings
from warmtrail.sources.store import read_store

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return ``key, step, value`` rows with about half on one key and many duplicate values."""
    rng = Random(3)
    return [
        (
            rng.choice(["hot", str(rng.randrange(40))]),
            step,
            rng.choice([1, 1, 2, 3, None]),
        )
        for step in rng.sample(range(-500, 500), 400)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, rows, "key string, step int, value int")


def test_split_hot_isolates_hot_keys_and_preserves_all_rows(spark):
    df = spark.range(90_000).selectExpr(
        "element_at(array(NULL, 0, id), int(id % 3 + 1)) AS key"
    )
    regular_df, hot_df = split_hot(df, ["key"])
    assert rows_of(hot_df.groupBy("key").count()) == [(None, 30_000), (0, 30_000)]
    assert regular_df.count() == 30_000


@pytest.mark.parametrize(
    "partitions, portions", [(2, [3]), (20, [27]), (400, [534] + [11] * 100)]
)
def test_hot_key_threshold_depends_on_rows_per_partition(spark, partitions, portions):
    df = spark.range(3000).selectExpr("IF(id < 1000, -1, id % 100) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        hot_keys = hottest_keys(df, ["key"], above=1).collect()
    assert sorted((count for _, count in hot_keys), reverse=True) == portions


@pytest.mark.parametrize(
    "few, broadcast", [("9999", "9999"), ("0", "9999"), ("0", "0")]
)
def test_prefiltered_join_matches_left_join_for_every_strategy(
    spark, table, few, broadcast
):
    facts_df = table.withColumn("key", expr("binary(key)"))
    lookup_df = make_df(
        spark, [(b"hot", 1), (b"7", 2), (b"it's", 3)], "key binary, partner int"
    )
    with session_settings(
        spark, {FEW_KEYS_SETTING: few, BROADCAST_LIMIT_SETTING: broadcast}
    ):
        filtered_df = prefilter_by_keys(facts_df, lookup_df.select("key"))
        joined_df = prefiltered_join(facts_df, lookup_df, ["key"])
    assert rows_of(joined_df) == rows_of(facts_df.join(lookup_df, "key", "left"))
    expected_df = (
        facts_df if broadcast == "0" else facts_df.join(lookup_df, "key", "semi")
    )
    assert rows_of(filtered_df) == rows_of(expected_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark, rows, table):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df, count = with_global_row_number(table, "key", desc("step"))
    expected = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert count == len(rows)
    assert rows_of(numbered_df, "place", "step") == [
        (n, row[1]) for n, row in enumerate(expected, 1)
    ]
    assert (
        numbered_df.filter("key = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_global_row_number_handles_empty_input(table):
    numbered_df, count = with_global_row_number(table.limit(0), "step")
    assert (numbered_df.collect(), count) == ([], 0)


def test_top_per_group_returns_first_n_rows_per_key(rows, table):
    expected = [
        (key, rank, row[1])
        for key, group in groupby(sorted(rows), key=lambda row: row[0])
        for rank, row in zip(range(1, 6), group)
    ]
    top_df = top_per_group(table, "key", "step", "step", 5)
    assert rows_of(top_df, "key", "place", "step") == expected


@pytest.mark.parametrize("width", [1, 9, 10_000])
def test_adjacent_rows_are_paired_across_slices_of_any_width(spark, rows, table, width):
    expected = Counter((a[2], b[2]) for a, b in pairwise(sorted(rows)) if a[0] == b[0])
    with session_settings(spark, {HOT_ROWS_SETTING: "100"}):
        pairs_df = adjacent_pairs(
            table.union(table), ["key"], ["step"], f"step DIV {width}", "value"
        )
    assert Counter(rows_of(pairs_df)) == expected


@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_flag_periods_are_merged_across_slices_of_any_width(spark, rows, width):
    flag_texts = {1: "true", 2: "FALSE", 3: "false", None: "unsure"}
    cells = [
        (key, "navi", "isvalid", flag_texts[value], step) for key, step, value in rows
    ]
    flags = sorted((key, step, value == 1) for key, step, value in rows if value)
    period_starts = [
        next(run) for _, run in groupby(flags, key=lambda row: (row[0], row[2]))
    ]
    expected = [
        (key, step, next_start[1] if next_start[0] == key else None, flag)
        for (key, step, flag), next_start in pairwise([*period_starts, (None,)])
    ]
    periods_df = build_flag_periods(
        make_df(spark, cells, schemas.CELLS), slice_versions=width
    )
    assert rows_of(periods_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 1000 END"
    )
    facts_df = spark.range(400_000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS value")
    settings = {
        **MANY_PARTITIONS_CONF,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        joined_df = join_one(facts_df, lookup_df, ["key"], how)
        digest = "count(*)", "bit_xor(xxhash64(*))"
        assert rows_of(joined_df, *digest) == rows_of(
            facts_df.join(lookup_df, "key", how), *digest
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert max(count for _, count in partition_counts_df.collect()) < 50_000


def test_lookup_table_is_broadcast_only_within_size_limit(spark, table):
    lookup_df = table.groupBy("key").count()
    results = []
    plans = []
    size_bytes = estimate_broadcast_bytes(lookup_df)
    for limit in (size_bytes, size_bytes - 1):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_SETTING: limit,
        }
        with session_settings(spark, settings):
            joined_df = lookup_join(table, lookup_df, ["key"])
            plans.append(get_query_plan(joined_df))
            results.append(rows_of(joined_df))
    assert results[0] == results[1] and len(results[0]) == 400
    assert "BroadcastHashJoin [key" in plans[0]
    assert "SortMergeJoin [key" in plans[1]


def test_prepared_lookup_join_shuffles_only_lookup_table(spark, table):
    lookup_df = make_df(spark, [("hot", 1), ("3", 2)], "key string, label int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_ROWS_SETTING: "10"}
    with session_settings(spark, settings):
        joined_df = prepare_lookup_join(table, ["key"], "inner", table_bytes=2**40)(
            lookup_df
        )
        assert get_query_plan(joined_df).count("Exchange hashpartitioning") == 1
        assert rows_of(joined_df) == rows_of(table.join(lookup_df, "key"))


def test_hot_pages_are_detected_before_store_shuffle(spark, tmp_path, monkeypatch):
    def spy_hottest_keys(sample_df, *args):
        calls.append((sample_df, hottest_keys(sample_df, *args)))
        return calls[-1][1]

    clients = [
        client(str(n), visit("19/9/2013", "/:1:1", f"/{n}:2:1")) for n in range(3000)
    ]
    cells_df = read_store(spark, store(tmp_path, *clients))
    calls = []
    pages = dictionary(spark, {"/": 1, **{f"/{n}": 2 for n in range(2000)}})
    monkeypatch.setattr(skew, "hottest_keys", spy_hottest_keys)
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0", HOT_ROWS_SETTING: "1000"}
    ):
        scores_df = score_cells(cells_df, pages, PARAMETERS)
    ((sample_df, hot_keys_df),) = calls
    assert hot_keys_df.count() == 1 and 400 < sample_df.count() < 800
    assert (
        "pmod(xxhash64(row_key" in get_query_plan(sample_df).rpartition("Exchange")[2]
    )
    assert rows_of(scores_df) == rows_of(score_cells(cells_df, pages, PARAMETERS))

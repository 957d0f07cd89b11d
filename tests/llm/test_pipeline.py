"""Tests that pipeline stages chain correctly and handle edge-case rows and empty tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import append_parquet_file, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from warmtrail.llm import queries, settings
from warmtrail.operators import joins
from warmtrail.session import session_settings
from warmtrail.sources.scratch import as_table

QUERIES = [
    queries.toxicity_scores,
    queries.packed_layout,
    queries.repeated_substrings,
    queries.url_verdicts,
    queries.exact_copies,
    queries.source_mix,
    queries.near_copies,
    queries.quality_verdicts,
    queries.personal_data,
    queries.document_languages,
    queries.embedding_clusters,
    queries.whitened_embeddings,
    queries.similar_documents,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    # The toxic terms are nonsense words made up for this test.
    toxic_rows = [(n, f"{generate_text(n, 40)} grobnik snarf") for n in range(30)]
    clean_rows = [(n, generate_text(n, 20 + n % 50)) for n in range(30, 300)]
    long_text = generate_text("near copy", 20_000)
    duplicate_rows = [
        (300, clean_rows[0][1].replace(" ", "")),
        (301, long_text),
        (302, f"{long_text} more"),
    ]
    rows = toxic_rows + clean_rows + duplicate_rows + EDGE_CASE_ROWS
    rows = [(*row, ["a", "b", None][n % 3]) for n, row in enumerate(rows)]
    labels = [(n, 1, int(n < 30)) for n in range(10, 200)] + [(None, None, None)]
    append_parquet_file(
        tmp_path / "labels.parquet", labels, "doc_id bigint, quality int, toxic int"
    )

    stage_dfs = [documents(spark, rows, "source")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(as_table(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    raw, non_toxic, exact_deduped, near_deduped, mixed, _ = (
        collect_row_counts(df, "doc_id") for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert raw - non_toxic == Counter((n,) for n in range(30))
    assert non_toxic - exact_deduped == Counter(
        [(300,), (9001,), (9002,), (None,), (9004,)]
    )
    assert exact_deduped - near_deduped == Counter([(302,)])
    assert (
        near_deduped <= exact_deduped <= non_toxic <= raw
        and near_deduped != mixed <= near_deduped + near_deduped
    )
    assert collect_row_counts(stage_dfs[-1].filter("piece = 0"), "doc_id") == mixed


@pytest.mark.parametrize("stage", ["exact_dedup", "simhash_near_dedup"])
def test_shuffles_only_duplicates_above_broadcast_limit(spark, monkeypatch, stage):
    def join_spy(fact_df, *args):
        if "document" in fact_df.columns:
            shuffled_counts.append(fact_df.count())
        return original_join(fact_df, *args)

    shuffled_counts = []
    original_join = joins.join_one
    deduplicate = dict(corpus_pipeline.STAGES)[stage]
    df = documents(
        spark, [*((n, generate_text(n % 500, 40)) for n in range(550)), *EDGE_CASE_ROWS]
    )
    monkeypatch.setattr(joins, "join_one", join_spy)
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "512"}):
        deduped_df = deduplicate(spark, df, "")
    assert collect_row_counts(deduped_df, "doc_id", "text") == collect_row_counts(
        deduplicate(spark, df, ""), "doc_id", "text"
    )
    assert 50 <= sum(shuffled_counts) < 65


def test_sample_is_cleaned_and_packed_without_shuffling_text(
    spark, large_sample_dir, monkeypatch
):
    def as_table_spy(df, name):
        plans[name] = get_query_plan(df)
        return as_table(df, name)

    plans = {}
    monkeypatch.setattr(corpus_pipeline, "as_table", as_table_spy)
    pieces_df = corpus_pipeline.run(spark, large_sample_dir)
    assert len(plans) == 5 and not re.search(r"\bExchange", "".join(plans.values()))

    copy_counts = dict(
        pieces_df.filter("piece = 0").groupBy("doc_id").count().collect()
    )
    texts = dict(read_sample_rows(large_sample_dir, "documents", "doc_id", "text"))
    toxic_ids = {
        doc_id
        for doc_id, label in read_sample_rows(
            large_sample_dir, "labels", "doc_id", "toxic"
        )
        if label
    }
    assert (
        len({"".join(split_words(texts[doc_id])) for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    assert len(toxic_ids & copy_counts.keys()) < len(toxic_ids) / 10 and set(
        copy_counts.values()
    ) == {1, 2}
    assert pieces_df.filter(f"offset + length > {settings.SEQUENCE_TOKENS}").isEmpty()

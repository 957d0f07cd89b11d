"""URL verdicts match a brute-force evaluation of every rule. All URLs are made up."""

import re
from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_rows, connect
from tests.llm.corpus import collect_row_counts, documents, read_sample_rows
from warmtrail.llm import queries, queries_sql, settings
from warmtrail.llm.bloom import build_filter, might_contain
from warmtrail.llm.url_filter import evaluate_urls
from warmtrail.operators.joins import BROADCAST_LIMIT_SETTING
from warmtrail.session import session_settings

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def reference_url_verdicts(rows, rules):
    for page_id, url in rows:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = re.sub(
            "[A-Z]", lambda match: match[0].lower(), host_and_path.partition("/")[0]
        )
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[
            2:
        ]


def test_parses_urls_and_matches_expected_rules(spark):
    expected = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.net:80/es/": ("example.net:80", "/es/", None),
        "://É.net/fr/\n://x": ("É.net", "/fr/\n://x", "net/fr/"),
        "example.net/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rules_df = spark.createDataFrame(list(settings.URL_RULES), RULES_SCHEMA)
    verdicts = evaluate_urls(pages(spark, enumerate(expected)), rules_df).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in verdicts} == expected
    assert {row.page_id for row in verdicts if row.verdict == "block"} == {1, 6}


@pytest.mark.parametrize("max_filter_bytes, broadcast_limit", [(2**20, 2**20), (64, 0)])
def test_large_rule_set_matches_reference_at_any_bloom_filter_size(
    spark, max_filter_bytes, broadcast_limit
):
    rng = Random(2)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, depth)))
        return host, "".join(
            rng.choices(["/w", "/x", "/y", "/z"], k=rng.randrange(depth))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    rows = [
        (page_id, "http://" + "".join(generate_host_and_path(5)))
        for page_id in range(500)
    ]
    rows += [*rows[:40], (None, rows[0][1]), (None, None)]
    rows.append((7, "x://" + "a." * 50_000 + "b/w" * 9000))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        rules_df = spark.createDataFrame(
            [*rules, (None, "/", "block"), ("a", "/", None)], RULES_SCHEMA
        )
        verdicts_df = evaluate_urls(
            pages(spark, rows), rules_df, max_filter_bytes=max_filter_bytes
        )
        assert collect_row_counts(verdicts_df.drop("url")) == Counter(
            reference_url_verdicts(rows, rules)
        )


def test_uses_default_verdict_without_rules(spark):
    verdicts_df = evaluate_urls(
        pages(spark, [(1, "a://b/c")]), spark.createDataFrame([], RULES_SCHEMA), "block"
    )
    assert collect_row_counts(verdicts_df) == {
        (1, "a://b/c", "b", "/c", None, "block"): 1
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 10000 AS is_member", "string(id) AS key"
    )
    bloom_filter = spark.sparkContext.broadcast(
        build_filter(keys_df.filter("is_member"), 16, 2**20)
    )
    match_counts = collect_row_counts(
        keys_df.filter(might_contain(bloom_filter, "array(key)")[0]), "is_member"
    )
    assert match_counts[True,] == 10_000 and match_counts[False,] < 90


def test_query_matches_python_and_sql_references_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url")
    expected = Counter(reference_url_verdicts(rows, settings.URL_RULES))
    result_df = queries.url_verdicts(spark, sample_dir)
    assert collect_row_counts(result_df) == expected
    assert_same_rows(
        result_df, connect(sample_dir).sql(queries_sql.URL_VERDICTS).to_arrow_table()
    )

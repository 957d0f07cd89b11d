"""Allow or block pages using an arbitrarily large list of URL rules.

Each page's URL is expanded into a few candidate rule keys. A Bloom filter of the rules prunes most
candidates map-side, and an exact join resolves the rest.
"""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.llm.bloom import build_filter, might_contain
from warmtrail.llm.rows import repeat_rows
from warmtrail.operators.joins import lookup_join
from warmtrail.sources.scratch import as_table

_URL_PARTS = literal(r"://([^/?#]*)([^?#]*)")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bits_per_rule: int = 16,
    max_filter_bytes: int = 2**25,
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for every page.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. A rule matches its host and all subdomains when its path is a
    prefix of the page's path. The longest matching ``rule`` (host plus path) sets the verdict, with
    ties broken by the longer host. Unmatched pages get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Long URLs
    are not truncated. Duplicate rows are preserved, and empty input returns no rows. Other columns
    are ignored.

    Args:
        pages: ``page_id`` and ``url``.
        rules: ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A null path matches all
            paths. Rules without a host or verdict are ignored, and conflicts resolve to ``block``.
        max_filter_bytes: Size limit for the broadcast Bloom filter. Does not affect the result.
    """
    rule_table = as_table(_normalize_rules(rules), "url-rules")
    bloom = build_filter(
        rule_table.selectExpr("rule AS key"), bits_per_rule, max_filter_bytes
    )
    bloom = pages.sparkSession.sparkContext.broadcast(bloom)

    host, path = (
        f"regexp_extract(coalesce(url, ''), {_URL_PARTS}, {group})" for group in (1, 2)
    )
    parsed = pages.selectExpr(
        "page_id", "url", f"{_ascii_lower(host)} AS host", f"{path} AS path"
    )
    probed = as_table(
        parsed.selectExpr("*", f"{_candidates(rule_table)} AS candidates")
        .withColumn("passes", might_contain(bloom, "candidates"))
        .selectExpr(
            *parsed.columns, "filter(candidates, (key, place) -> passes[place]) AS hits"
        ),
        "probed-urls",
    )

    bloom_hits = probed.selectExpr(*parsed.columns, "posexplode(hits) AS (place, rule)")
    match_expr = "IF(verdict IS NOT NULL, struct(length(rule), host_labels, rule, verdict), NULL)"
    matches = (
        lookup_join(bloom_hits, rule_table, ["rule"])
        .groupBy(*parsed.columns)
        .agg(*columns(f"max({match_expr}) AS best", "count_if(place = 0) AS repeats"))
    )
    verdict = f"coalesce(best.verdict, {literal(default)}) AS verdict"
    resolved = repeat_rows(matches, "repeats").selectExpr(
        *parsed.columns, "best.rule", verdict
    )
    unmatched = probed.filter("size(hits) = 0").selectExpr(
        *parsed.columns, "NULL", literal(default)
    )
    return resolved.union(unmatched)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``rule``, with its ``verdict``, host label count and path length."""
    path_expr = "IF(path = '' OR startswith(path, '/'), path, '/' || path)"
    valid_rules = rules.filter(
        "host != '' AND verdict IN ('allow', 'block')"
    ).selectExpr(
        f"{_ascii_lower('host')} AS host",
        f"coalesce({path_expr}, '') AS path",
        "verdict",
    )
    keyed_rules = valid_rules.selectExpr(
        "host || path AS rule",
        "size(split(host, '[.]')) AS host_labels",
        "length(path) AS path_length",
        "verdict",
    )
    by_rule = keyed_rules.groupBy("rule", "host_labels", "path_length")
    return by_rule.agg(*columns("max(verdict) AS verdict"))


def _candidates(rules: DataFrame) -> Sql:
    """Build candidate join keys by truncating the URL to each rule's label count and path length."""
    shapes = sorted(rules.select("host_labels", "path_length").distinct().collect())
    shapes_sql = ", ".join(f"array({labels}, {length})" for labels, length in shapes)
    return f"""array_distinct(transform(
        filter(CAST(array({shapes_sql}) AS array<array<int>>), shape -> shape[1] <= length(path)),
        shape -> substring_index(host, '.', -shape[0]) || left(path, shape[1])))"""


def _ascii_lower(text: Sql) -> Sql:
    return f"translate({text}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"

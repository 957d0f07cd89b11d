"""Traffic analytics: trends, cohort retention, category transitions and PageRank."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.graphs import page_rank
from warmtrail.operators.hits import categorize_hits, moves, visit_hits
from warmtrail.operators.sizing import sized_shuffles, estimate_total_bytes
from warmtrail.operators.skew import aggregate_with_skew_handling
from warmtrail.sources.scratch import as_table


def week_start(date_expr: Sql) -> Sql:
    """Build an expression for the Monday of the week containing ``date_expr``."""
    return f"date_sub({date_expr}, weekday({date_expr}))"


def category_trend(hits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count hits, clients and rolling seven-day distinct clients per category and day.

    Each active day covers a client for seven days or until its next active day, whichever comes
    first. These intervals never overlap, so the rolling distinct count reduces to a sum.
    """
    active_days = aggregate_with_skew_handling(
        categorize_hits(hits, dictionary), ["client_id"], _aggregate_active_days
    )
    return (
        active_days.groupBy("category", "hit_date", "days_covered")
        .agg(*columns("sum(hits) AS hits", "count(*) AS clients"))
        .selectExpr("*", "explode(sequence(0, days_covered - 1)) AS days_later")
        .selectExpr("* EXCEPT (hit_date)", "hit_date + days_later AS hit_date")
        .groupBy("category", "hit_date")
        .agg(
            *columns(
                "sum(hits) FILTER (WHERE days_later = 0) AS hit_count",
                "sum(clients) FILTER (WHERE days_later = 0) AS client_count",
                "sum(clients) AS week_clients",
            )
        )
        .filter("hit_count IS NOT NULL")
    )


def visit_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each client's first visit."""
    active_weeks = (
        visits.selectExpr("client_id", f"{week_start('visit_date')} AS week")
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY client_id) AS cohort_week")
        .filter("week IS NOT NULL")
    )
    cohort_size = "max(active_clients) OVER (PARTITION BY cohort_week)"
    return (
        active_weeks.selectExpr(
            "cohort_week", "int(datediff(week, cohort_week) DIV 7) AS week_offset"
        )
        .groupBy("cohort_week", "week_offset")
        .agg(*columns("count(*) AS active_clients"))
        .selectExpr("*", f"active_clients / {cohort_size} AS retention")
    )


def category_transitions(hits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count category transitions within visits, excluding those to or from an unmapped page."""
    with sized_shuffles(hits.sparkSession, estimate_total_bytes(hits)):
        transition_counts = as_table(
            moves(with_category(hits, dictionary), "category")
            .filter("source IS NOT NULL AND target IS NOT NULL")
            .groupBy("source", "target")
            .agg(*columns("count(*) AS move_count")),
            "transitions",
        )
    return transition_counts.selectExpr(
        "source AS from_category",
        "target AS to_category",
        "move_count",
        "move_count / sum(move_count) OVER (PARTITION BY source) AS share",
    )


def page_importance(hits: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of every page, with edges weighted by page transition counts."""
    pages = visit_hits(hits).selectExpr("page AS node").distinct()
    # Each hit produces at most one edge, so this is an upper bound on the size of the edge table.
    max_edge_bytes = estimate_total_bytes(
        hits.selectExpr("page AS source", "page AS target", "1 AS weight")
    )
    with sized_shuffles(hits.sparkSession, max_edge_bytes):
        edges = (
            moves(hits, "page")
            .filter("source != target")
            .groupBy("source", "target")
            .agg(*columns("count(*) AS weight"))
        )
        ranks = page_rank(pages, edges, iterations)
    return ranks.selectExpr("node AS page", "rank AS importance")


def _aggregate_active_days(hits: DataFrame) -> DataFrame:
    """Count distinct hits per client, category and day, with days to the next active day (max 7)."""
    next_active_day = (
        "lead(hit_date) OVER (PARTITION BY category, client_id ORDER BY hit_date)"
    )
    return (
        hits.distinct()
        .groupBy("category", "client_id", "hit_date")
        .agg(*columns("count(*) AS hits"))
        .selectExpr(
            "*", f"least(datediff({next_active_day}, hit_date), 7) AS days_covered"
        )
    )

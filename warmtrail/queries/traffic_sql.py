"""DuckDB SQL equivalents of the exact queries in :mod:`warmtrail.queries.traffic`."""

from warmtrail.queries.shared_sql import DICTIONARIES, HITS, STORE

CATEGORY_TREND = f"""
WITH {HITS}, {DICTIONARIES},
    kept AS (
        SELECT category, visit_date AS hit_date, client_id FROM hits JOIN main USING (page)
        WHERE client_id IS NOT NULL AND category BETWEEN 1 AND 100),
    daily AS (
        SELECT category, hit_date, count(*) AS hit_count, count(DISTINCT client_id) AS client_count
        FROM kept GROUP BY ALL)
SELECT daily.*, count(DISTINCT client_id) AS week_clients
FROM daily JOIN kept
    ON daily.category = kept.category AND daily.hit_date - kept.hit_date BETWEEN 0 AND 6
GROUP BY ALL"""

VISIT_RETENTION = f"""
WITH {STORE},
    weeks AS (
        SELECT client_id, date_trunc('week', visit_date)::DATE AS monday,
            min(monday) OVER (PARTITION BY client_id) AS cohort_week
        FROM visits WHERE visit_date IS NOT NULL),
    cohorts AS (SELECT cohort_week, count(DISTINCT client_id) AS members FROM weeks GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT client_id) AS active_clients,
    count(DISTINCT client_id) / max(members) AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY ALL"""

CATEGORY_TRANSITIONS = f"""
WITH {HITS}, {DICTIONARIES}
SELECT here.category AS from_category, there.category AS to_category, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY here.category) AS share
FROM steps JOIN main here ON here.page = steps.page JOIN main there ON there.page = next_page
GROUP BY here.category, there.category"""


def _pagerank_iteration_cte(step: int) -> str:
    """Build the ``ranks_<step>`` CTE from the previous iteration's ranks."""
    prev_ranks = f"ranks_{step - 1}"
    return f"""
    ranks_{step} AS MATERIALIZED (
        SELECT page, 0.15 / page_count + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(importance), 0) FROM {prev_ranks} ANTI JOIN links USING (page)
        ) / page_count) AS importance
        FROM nodes LEFT JOIN (
            SELECT next_page AS page, sum(importance * share) AS received
            FROM links JOIN {prev_ranks} USING (page) GROUP BY next_page) USING (page))"""


PAGE_IMPORTANCE = f"""
WITH {HITS},
    nodes AS MATERIALIZED (
        SELECT page, count(*) OVER () AS page_count FROM visit_hits GROUP BY page),
    links AS MATERIALIZED (
        SELECT page, next_page, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
        FROM steps WHERE page != next_page GROUP BY page, next_page),
    ranks_0 AS (SELECT page, 1 / page_count AS importance FROM nodes),
    {', '.join(map(_pagerank_iteration_cte, range(1, 21)))}
FROM ranks_20"""

"""DuckDB SQL for the final results of the hit streams in :mod:`warmtrail.queries.streams`.

The two store streams produce the same final rows as their batch equivalents.
"""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.shared_sql import DICTIONARIES, HITS

LIVE_VISITS = f"""
WITH {HITS}
SELECT client_id, cookie, visit_date, count(*) AS hit_count, count(DISTINCT page) AS page_count,
    coalesce(bool_or(is_verified), false) AS is_verified
FROM visit_hits GROUP BY client_id, cookie, visit_date"""

LIVE_HEAT = f"""
WITH {HITS},
    visits AS (
        SELECT DISTINCT client_id, cookie, visit_date, max(visit_date) OVER () AS as_of
        FROM visit_hits)
SELECT client_id, as_of, {shared.count_visits_within(4, 'as_of')} AS day_visits,
    {shared.count_visits_within(14, 'as_of')} AS week_visits,
    {shared.count_visits_within(30, 'as_of')} AS month_visits, {shared.heat('as_of')}::DOUBLE AS heat
FROM visits GROUP BY client_id, as_of"""

LIVE_TRAFFIC = f"""
WITH {HITS}, {DICTIONARIES}
SELECT visit_date AS hit_date, hour(hit_time)::INT AS hit_hour,
    coalesce(category::VARCHAR, 'unmapped') AS category, count(*) AS hit_count,
    count(*) FILTER (WHERE is_verified) AS verified_count
FROM hits LEFT JOIN main USING (page) GROUP BY ALL"""

LIVE_DICTIONARY = f"""
SELECT DISTINCT page, category_id AS category, page || ';' || category_id AS line
FROM page_hits WHERE category_id IS NOT NULL AND NOT {shared.contains_line_delimiter('page')}"""

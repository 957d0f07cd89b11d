"""DuckDB reference SQL for the queries in :mod:`warmtrail.queries.dictionaries`."""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.shared_sql import DICTIONARIES, STORE

PAGE_CATEGORIES = (
    f"WITH {STORE} SELECT DISTINCT page, category_id AS category FROM views"
)

BUILD_DICTIONARY = f"""
SELECT *, CASE WHEN NOT {shared.contains_line_delimiter('page')} THEN page || ';' || category END AS line
FROM ({PAGE_CATEGORIES})"""

DICTIONARY_LINES = f"SELECT line FROM ({BUILD_DICTIONARY}) WHERE line IS NOT NULL"

PREDEFINED_LINES = "SELECT dictionary, line FROM dictionary_files"

DICTIONARY_LOAD = f"WITH {DICTIONARIES} FROM dictionaries"

DICTIONARY_REFRESH = f"""
WITH {STORE}, {DICTIONARIES}
SELECT page, category, 'kept' AS origin FROM main
UNION ALL
SELECT page, max(category_id), 'added'
FROM views ANTI JOIN main USING (page) WHERE NOT {shared.contains_line_delimiter('page')} GROUP BY page"""

CLIENT_PAGE_CATEGORIES = f"""
WITH {STORE}
SELECT client_id, page, category_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY min([visit_pos, view_pos])) - 1)::INT
        AS pair_pos
FROM views GROUP BY client_id, page, category_id"""

CATEGORY_LOOKUP = f"""
WITH {STORE}, {DICTIONARIES}
SELECT client_id, visit_pos, view_pos, page, category_id, freq, category
FROM views LEFT JOIN main USING (page)"""

UNKNOWN_PAGES = f"""
WITH {STORE}, {DICTIONARIES},
    gaps AS (FROM views ANTI JOIN main USING (page)),
    gap_counts AS (SELECT client_id, count(DISTINCT page) AS pages FROM gaps GROUP BY client_id)
SELECT page, count(*) AS view_count, count(DISTINCT client_id) AS client_count,
    count(DISTINCT client_id) FILTER (WHERE pages = 1) AS only_gap_clients
FROM gaps JOIN gap_counts USING (client_id) GROUP BY page"""

DICTIONARY_CONFLICTS = f"""
WITH {STORE}, {DICTIONARIES},
    reported AS (
        SELECT page, sum(seen)::BIGINT AS view_count, count(*) AS category_count,
            last(category_id ORDER BY seen, category_id) AS majority_category,
            max(seen) AS majority_views
        FROM (SELECT page, category_id, count(*) AS seen FROM views GROUP BY ALL) GROUP BY page)
SELECT reported.*, category AS dictionary_category
FROM reported LEFT JOIN main USING (page)
WHERE category_count > 1 OR category != majority_category"""

DICTIONARY_IMPACT = f"""
WITH {STORE}, {DICTIONARIES}, {shared.scores(shared.standard_settings('main', 'revised'))},
    statuses AS (
        SELECT client_id, max(status) FILTER (WHERE advertiser = 'main') AS old_status,
            max(status) FILTER (WHERE advertiser = 'revised') AS new_status
        FROM scores GROUP BY client_id),
    gaps AS (
        SELECT client_id, max(total) - min(total) AS gap
        FROM slots GROUP BY client_id, category HAVING count(*) = 2),
    differences AS (
        SELECT client_id, count_if(gap > 0)::INT AS changed_slots, sum(gap)::BIGINT AS distance
        FROM gaps GROUP BY client_id)
FROM statuses LEFT JOIN differences USING (client_id)
WHERE old_status != new_status OR changed_slots > 0"""

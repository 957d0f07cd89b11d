"""DuckDB reference SQL for the queries in :mod:`warmtrail.queries.histories`."""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.shared_sql import AS_OF, STORE

DECODE_VISITS = f"""
WITH {STORE}
SELECT client_id, visit_pos, cookie, date_text, is_verified, views_text AS views FROM visits"""

DECODE_VIEWS = f"""
WITH {STORE} SELECT client_id, visit_pos, view_pos, page, category_id, freq FROM views"""

_RECORD_VISITS = """
    SELECT record_id, client_id, (generate_subscripts(visits, 1) - 1)::INT AS visit_pos,
        unnest(visits) AS visit
    FROM client_records"""

_PAGES = "list_transform(visit.views, lambda w: w.page)"

ENCODE_VIEWS = f"""
SELECT record_id, visit_pos,
    CASE WHEN text IS NULL THEN 'null_value'
        WHEN {shared.any_matches(_PAGES, shared.STORED_SEPARATORS)} THEN 'separator'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN text END AS packed
FROM (SELECT *, {shared.encode_views('visit.views')} AS text FROM ({_RECORD_VISITS}))
WHERE visit IS NOT NULL"""

ENCODE_VISITS = f"""
WITH {shared.RECORD_CELLS}
SELECT record_id, status, CASE WHEN status = 'ok' THEN text END AS history FROM packed_records"""

PARTNER_VIEWS = f"WITH {shared.partner()} FROM partner_views"

_PARTNER_VIEWS = shared.joined(
    "list_transform(v.views, lambda w: w.page || '*' || w.freq)", "'$'"
)
_PARTNER_VISITS = shared.joined(
    f"list_transform(visits, lambda v: v.date || '^' || v.cookie || '^' || {_PARTNER_VIEWS})",
    "'|'",
)

PARTNER_HISTORIES = f"""
SELECT record_id, client_id,
    CASE WHEN text IS NULL THEN 'null_value'
        WHEN {shared.any_matches(shared.RECORD_TEXTS, '[|^$*]')} THEN 'separator'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN text END AS history
FROM (SELECT *, {_PARTNER_VISITS} AS text FROM client_records)"""

FLATTEN_VIEWS = f"""
SELECT record_id, visit_pos, view_pos, client_id, visit.cookie, visit.date AS date_text,
    visit.is_verified, seen.page, seen.category_id, seen.freq
FROM (
    SELECT *, (generate_subscripts(visit.views, 1) - 1)::INT AS view_pos,
        unnest(visit.views) AS seen
    FROM ({_RECORD_VISITS}))
WHERE seen IS NOT NULL"""

HISTORY_FAULTS = f"""
WITH {STORE},
    found AS (
        SELECT client_id, visit_pos, -1 AS view_pos, unnest([
            CASE WHEN NOT is_whole THEN 'visit_fields' END,
            CASE WHEN is_whole AND is_verified IS NULL THEN 'bad_flag' END,
            CASE WHEN is_whole AND visit_date IS NULL THEN 'bad_date' END]) AS fault
        FROM any_visits
        UNION ALL
        SELECT client_id, visit_pos, view_pos, unnest([
            CASE WHEN NOT is_whole THEN 'view_fields' END,
            CASE WHEN is_whole AND category_id IS NULL THEN 'bad_category' END,
            CASE WHEN is_whole AND freq IS NULL THEN 'bad_freq' END])
        FROM any_views)
FROM found WHERE fault IS NOT NULL"""

VISIT_AGE = f"""
WITH {STORE}
SELECT client_id, visit_pos, visit_date, ({AS_OF} - visit_date)::INT AS age FROM visits"""

RECENT_VISITS = f"""
WITH {STORE}
SELECT client_id, visit_pos, cookie, visit_date, is_verified, ({AS_OF} - visit_date)::INT AS age,
    len(view_list)::INT AS view_count
FROM visits WHERE {AS_OF} - visit_date BETWEEN 1 AND 29"""

CLIENT_HEAT = f"""
WITH {STORE}
SELECT client_id, {shared.count_visits_within(4)} AS day_visits,
    {shared.count_visits_within(14)} AS week_visits, {shared.count_visits_within(30)} AS month_visits,
    {shared.heat()}::DOUBLE AS heat
FROM dated LEFT JOIN visits USING (client_id) GROUP BY client_id"""

RECENCY_COUNTS = f"SELECT * EXCLUDE (heat) FROM ({CLIENT_HEAT})"

HEAT_BACKTEST = f"""
WITH {STORE}
SELECT client_id, as_of, {shared.heat('as_of')}::DOUBLE AS heat
FROM (SELECT client_id, {AS_OF} - unnest(range(30))::INT AS as_of FROM dated)
JOIN visits USING (client_id)
GROUP BY client_id, as_of HAVING heat > 1"""

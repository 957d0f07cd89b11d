"""DuckDB reference SQL for the queries in :mod:`warmtrail.queries.hits`."""

from warmtrail.queries.shared_sql import HITS, STORED_SEPARATORS, store

VISITS_FROM_HITS = f"""
WITH {HITS},
    hit_views AS (
        SELECT client_id, cookie, visit_date, page, count(*) AS freq,
            coalesce(max(category_id), 0) AS category,
            coalesce(bool_or(is_verified), false) AS verified
        FROM visit_hits WHERE NOT regexp_matches(cookie || page, '{STORED_SEPARATORS}')
        GROUP BY ALL)
SELECT client_id, cookie, visit_date, bool_or(verified) AS is_verified,
    sum(freq)::BIGINT AS hit_count,
    concat_ws(chr(3), cookie, strftime(visit_date, '%d/%m/%Y'), bool_or(verified),
        string_agg(concat_ws(chr(5), page, category, freq), chr(4) ORDER BY page)) AS packed
FROM hit_views GROUP BY client_id, cookie, visit_date"""


def append_hits_sql(cells_table: str) -> str:
    """Build a query for the per-client result of merging the hits into ``cells_table``."""
    return f"""
WITH {store(cells_table)},
    collected AS ({VISITS_FROM_HITS}),
    additions AS (
        SELECT client_id, count(*) AS added,
            string_agg(packed, chr(2) ORDER BY visit_date, cookie) AS added_text
        FROM collected ANTI JOIN visits USING (client_id, cookie, visit_date) GROUP BY client_id),
    merged AS (
        SELECT client_id, coalesce(added, 0) AS added_count,
            concat_ws(chr(2), nullif(rtrim(history, chr(2)), ''), added_text) AS text,
            CASE WHEN status != 'ok' THEN 'unreadable'
                WHEN strlen(text) > 524288 THEN 'too_long'
                WHEN status IS NULL THEN 'inserted'
                WHEN added IS NULL THEN 'unchanged'
                ELSE 'appended' END AS outcome
        FROM (SELECT DISTINCT client_id FROM collected)
        LEFT JOIN clients USING (client_id) LEFT JOIN additions USING (client_id))
SELECT client_id, outcome AS status, added_count AS added_visits, text AS history
FROM merged WHERE outcome NOT IN ('unreadable', 'too_long')
UNION ALL BY NAME
SELECT client_id, outcome AS status FROM merged WHERE outcome IN ('unreadable', 'too_long')"""


APPEND_HITS = append_hits_sql("store_cells")

ATTRIBUTE_ANONYMOUS_HITS = f"""
WITH {HITS},
    anonymous AS (FROM hits WHERE coalesce(client_id, '0000000000') = '0000000000'),
    signed_in AS (
        SELECT cookie, hit_time, max(hit_id) AS hit_id, arg_max(client_id, hit_id) AS client_id
        FROM hits WHERE client_id != '0000000000' AND cookie != '' GROUP BY cookie, hit_time)
SELECT anonymous.hit_id, signed_in.hit_id AS source_hit_id, signed_in.client_id
FROM anonymous ASOF LEFT JOIN signed_in
    ON anonymous.cookie = signed_in.cookie AND anonymous.hit_time >= signed_in.hit_time"""

_UNSAFE_TEXT = r"'\^\^|\|\||\*\*|[\r\n]|^[|*^]|[|*^]$'"

EXCHANGED_VISIT_LINES = f"""
WITH {HITS},
    sent AS (
        SELECT *, (epoch_us(received_at) - epoch_us(hit_time))::DECIMAL(20, 0) * 0.000001 AS delay
        FROM visit_hits
        WHERE NOT regexp_matches(client_id, {_UNSAFE_TEXT})
            AND NOT regexp_matches(cookie, {_UNSAFE_TEXT})
            AND NOT regexp_matches(page, {_UNSAFE_TEXT}))
SELECT client_id, cookie, visit_date, count(*) AS hit_count, max(delay)::DOUBLE AS max_delay,
    concat_ws('^^', strftime(visit_date, '%d/%m/%Y'), client_id, cookie, string_agg(
        concat_ws('**', hit_id, strftime(hit_time, '%Y-%m-%d %H:%M:%S.%f'), page, delay),
        '||' ORDER BY hit_time, hit_id)) AS line
FROM sent GROUP BY client_id, cookie, visit_date"""

"""DuckDB SQL equivalents of the queries in :mod:`warmtrail.queries.store`."""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.hits_sql import ATTRIBUTE_ANONYMOUS_HITS
from warmtrail.queries.shared_sql import RECORD_CELLS, STORE

CURRENT_CELLS = shared.current_cells()

CLIENTS_TO_CELLS = f"WITH {RECORD_CELLS} FROM record_cells"

UPSERTED_CELLS = f"WITH {RECORD_CELLS} {shared.current_cells('merged_cells')}"

COMPACTED_CELLS = f"""
WITH {RECORD_CELLS}
SELECT row_key, family, qualifier, version, max(value) AS value,
    version = max(version) OVER (PARTITION BY row_key, family, qualifier) AS is_current
FROM merged_cells GROUP BY row_key, family, qualifier, version"""

TRIMMED_CELLS = """
SELECT row_key, family, qualifier, version, value, outdated_at IS NULL AS is_current
FROM (
    SELECT row_key, family, qualifier, version, max(value) AS value,
        lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS outdated_at
    FROM store_cells GROUP BY row_key, family, qualifier, version)
WHERE is_current OR outdated_at > epoch_ms(TIMESTAMP '2013-09-01')"""

CELLS_BEFORE_CONTACT = """
SELECT contact_id, client_id, family, qualifier, value, version
FROM campaign_responses
JOIN store_cells ON row_key = client_id AND version < epoch_ms(sent_on::TIMESTAMP)
QUALIFY row_number() OVER (
    PARTITION BY contact_id, family, qualifier ORDER BY version DESC, value DESC NULLS LAST) = 1"""

# Parse each distinct history as a separate client, using its row number as a surrogate key.
LOST_VISITS = f"""
WITH numbered AS MATERIALIZED (
        SELECT *, (row_number() OVER ())::VARCHAR AS number, row_number() OVER (
            PARTITION BY row_key ORDER BY version DESC, value DESC NULLS LAST) AS age
        FROM (SELECT DISTINCT * FROM store_cells WHERE family = 'navi' AND qualifier = 'visites')),
    lone_cells AS (SELECT * REPLACE (number AS row_key) FROM numbered),
    {shared.store('lone_cells')},
    usable AS (FROM numbered WHERE value IS NOT NULL AND number NOT IN (FROM malformed)),
    held AS (
        SELECT row_key, cookie, visit_date, version, age,
            string_agg(array_to_string(parts, chr(3)), chr(2) ORDER BY visit_pos) AS packed
        FROM usable JOIN any_visits ON client_id = number
        WHERE visit_date IS NOT NULL GROUP BY ALL)
SELECT row_key AS client_id, cookie, visit_date, arg_min(version, age) AS last_version,
    if(row_key IN (SELECT row_key FROM usable WHERE age = 1), 'overwritten', 'damaged') AS cause,
    arg_min(packed, age) AS packed
FROM held GROUP BY row_key, cookie, visit_date HAVING min(age) > 1"""

RESTORED_HISTORIES = f"""
WITH lost AS MATERIALIZED ({LOST_VISITS}), {STORE},
    faulty AS (FROM any_views WHERE NOT is_whole OR category_id IS NULL OR freq IS NULL),
    pieces AS (
        SELECT client_id, visit_pos, array_to_string(parts, chr(3)) AS packed
        FROM any_visits SEMI JOIN lost AS losers USING (client_id)
        ANTI JOIN faulty USING (client_id, visit_pos)
        ANTI JOIN lost USING (client_id, cookie, visit_date)
        WHERE is_whole AND is_verified IS NOT NULL
        UNION ALL BY NAME
        SELECT *, len(string_split(packed, chr(2))) AS visit_count FROM lost),
    merged AS (
        SELECT client_id, min(cause) AS cause, sum(visit_count)::BIGINT AS visit_count,
            string_agg(packed, chr(2) ORDER BY visit_pos NULLS LAST, visit_date, cookie) AS text
        FROM pieces GROUP BY client_id)
SELECT client_id,
    CASE WHEN strlen(text) > 524288 THEN 'too_long'
        WHEN cause = 'damaged' THEN 'rebuilt' ELSE 'restored' END AS status,
    if(status = 'too_long', 0, visit_count) AS restored_visits,
    if(status = 'too_long', NULL, text) AS history
FROM merged"""

CELLS_TO_CLIENTS = f"""
WITH {STORE},
    view_lists AS (
        SELECT client_id, visit_pos,
            list(struct_pack(page, category_id, freq) ORDER BY view_pos) AS typed_views
        FROM views GROUP BY ALL),
    visit_lists AS (
        SELECT client_id, list(
            struct_pack(cookie, date := date_text, is_verified, views := coalesce(typed_views, []))
            ORDER BY visit_pos) AS typed_visits
        FROM visits LEFT JOIN view_lists USING (client_id, visit_pos) GROUP BY client_id)
SELECT client_id, is_fictive, is_valid, coalesce(typed_visits, []) AS visits
FROM readable LEFT JOIN visit_lists USING (client_id)"""

IMPORT_CLIENTS = f"""
WITH {STORE}
SELECT client_id, 'ok' AS status, is_fictive, is_valid,
    (SELECT count(*) FROM visits WHERE client_id = readable.client_id) AS visit_count,
    (SELECT count(*) FROM views WHERE client_id = readable.client_id) AS view_count,
    (SELECT coalesce(sum(freq), 0)::BIGINT FROM views WHERE client_id = readable.client_id)
        AS total_freq
FROM readable
UNION ALL BY NAME
SELECT client_id, status FROM clients WHERE status != 'ok'"""

CONTACT_CELLS = """
SELECT contact_id::VARCHAR AS row_key,
    unnest(['contact', 'contact', 'contact', 'outcome']) AS family,
    unnest(['client', 'campaign', 'sent', 'responded']) AS qualifier,
    unnest([client_id, campaign, strftime(sent_on, '%Y-%m-%d'), responded::VARCHAR]) AS value
FROM campaign_responses WHERE client_id IS NOT NULL AND responded IS NOT NULL"""

REPAIR_HISTORIES = f"""
WITH {STORE},
    judged_views AS (
        SELECT *, is_whole AND category_id IS NOT NULL AND freq IS NOT NULL AS is_good
        FROM any_views),
    mended_views AS (
        SELECT client_id, visit_pos, count_if(NOT is_good) AS lost,
            coalesce(string_agg(array_to_string(parts, chr(5)), chr(4) ORDER BY view_pos)
                FILTER (WHERE is_good), '') AS good_text
        FROM judged_views GROUP BY client_id, visit_pos HAVING lost > 0),
    judged_visits AS (
        SELECT client_id, visit_pos, coalesce(lost, 0) AS lost,
            is_whole AND is_verified IS NOT NULL AND visit_date IS NOT NULL AS is_good,
            array_to_string(if(good_text IS NULL, parts, parts[:3] || [good_text]), chr(3)) AS text
        FROM any_visits LEFT JOIN mended_views USING (client_id, visit_pos))
SELECT client_id, count_if(NOT is_good)::INT AS dropped_visits,
    sum(if(is_good, lost, 0))::INT AS dropped_views,
    coalesce(string_agg(text, chr(2) ORDER BY visit_pos) FILTER (WHERE is_good), '') AS history
FROM judged_visits GROUP BY client_id HAVING dropped_visits + dropped_views > 0"""

EXPIRE_VISITS = f"""
WITH {STORE}
SELECT client_id, count_if(is_old)::INT AS expired_visits,
    coalesce(string_agg(array_to_string(parts, chr(3)), chr(2) ORDER BY visit_pos)
        FILTER (WHERE NOT is_old), '') AS history
FROM (SELECT *, coalesce(visit_date < DATE '2013-06-01', false) AS is_old FROM visits)
GROUP BY client_id HAVING expired_visits > 0"""

STORE_CHANGES = f"""
WITH early_cells AS (FROM store_cells WHERE version <= epoch_ms(TIMESTAMP '2013-09-01')),
    before AS ({shared.current_cells('early_cells')}),
    after AS ({CURRENT_CELLS})
SELECT row_key, family, qualifier, if(before.version IS NULL, 'inserted', 'updated') AS change,
    before.value AS old_value, after.value AS new_value, after.version
FROM after LEFT JOIN before USING (row_key, family, qualifier)
WHERE before.version IS NULL OR before.value IS DISTINCT FROM after.value"""

VALIDITY_PERIODS = f"""
WITH flags AS (
        SELECT row_key, version, {shared.flag('max(value)')} AS is_valid
        FROM store_cells WHERE family = 'navi' AND qualifier = 'isvalid' GROUP BY row_key, version),
    changes AS (
        FROM flags WHERE is_valid IS NOT NULL
        QUALIFY lag(is_valid) OVER (PARTITION BY row_key ORDER BY version)
            IS DISTINCT FROM is_valid)
SELECT row_key AS client_id, version AS from_version,
    lead(version) OVER (PARTITION BY row_key ORDER BY version) AS to_version, is_valid
FROM changes"""

ERASURE_RECEIPTS = f"""
WITH erased AS (
        SELECT row_key AS client_id FROM ({CURRENT_CELLS})
        WHERE family = 'navi' AND qualifier = 'isvalid' AND NOT {shared.flag('value')}
            AND row_key != '0000000000'),
    owned AS (
        SELECT row_key AS client_id, 'store_cells' AS table_name FROM store_cells
        UNION ALL SELECT client_id, 'page_hits' FROM page_hits
        UNION ALL SELECT traced.client_id, 'page_hits'
            FROM page_hits JOIN ({ATTRIBUTE_ANONYMOUS_HITS}) AS traced USING (hit_id)
        UNION ALL SELECT client_id, 'client_records' FROM client_records
        UNION ALL SELECT client_id, 'partner_rows' FROM partner_rows
        UNION ALL SELECT client_id, 'campaign_responses' FROM campaign_responses
        UNION ALL SELECT client_id, 'score_archive'
            FROM score_archive JOIN erased ON starts_with(line, client_id || ';'))
SELECT client_id, table_name, count(owned.table_name) AS removed_rows
FROM (
    SELECT client_id, unnest(['store_cells', 'page_hits', 'client_records', 'partner_rows',
        'campaign_responses', 'score_archive']) AS table_name
    FROM erased)
LEFT JOIN owned USING (client_id, table_name) GROUP BY ALL"""

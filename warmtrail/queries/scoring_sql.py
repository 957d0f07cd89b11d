"""DuckDB reference SQL for the queries in :mod:`warmtrail.queries.scoring`."""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.hits_sql import append_hits_sql
from warmtrail.queries.shared_sql import AS_OF, DICTIONARIES, HITS, SCORED_STORE, STORE

SCORE_CLIENTS = f"WITH {SCORED_STORE} SELECT client_id, status, heat, line FROM scores"

SCORE_LINES = f"WITH {SCORED_STORE} SELECT client_id, heat, line FROM scored"

SCORE_COUNT = f"WITH {SCORED_STORE} SELECT count(*) AS scored_clients FROM scored"

DENSE_CATEGORIES = f"""
WITH {SCORED_STORE}
SELECT client_id, list(total::DOUBLE ORDER BY category) AS slots FROM slots GROUP BY client_id"""

SCORE_VECTOR = f"""
WITH {SCORED_STORE}
SELECT client_id, [heat] || list(total::DOUBLE ORDER BY category) AS features
FROM scored JOIN slots USING (client_id) GROUP BY client_id, heat"""

REBUILD_AND_SCORE = f"""
WITH {STORE},
    dictionaries AS (
        SELECT 'derived' AS dictionary, page, max(category_id) AS category
        FROM views WHERE NOT {shared.contains_line_delimiter('page')} GROUP BY page),
    {shared.scores(shared.standard_settings('derived'))}
SELECT client_id, heat, line FROM scored"""

INGEST_AND_SCORE = f"""
WITH {shared.RECORD_CELLS},
    appended AS ({append_hits_sql('merged_cells')}),
    offered_cells AS (
        SELECT status, client_id AS row_key, 'navi' AS family,
            unnest(['isfictif', 'isvalid', 'visites']) AS qualifier,
            unnest(['false', 'true', history]) AS value,
            (SELECT coalesce(max(version), 0) + 1 FROM merged_cells) AS version
        FROM appended),
    final_cells AS (
        FROM merged_cells
        UNION ALL BY NAME
        SELECT * EXCLUDE (status) FROM offered_cells
        WHERE status = 'inserted' OR status = 'appended' AND qualifier = 'visites'),
    {shared.store('final_cells')},
    listed AS (WITH {DICTIONARIES} FROM main),
    dictionaries AS (
        SELECT 'main' AS dictionary, page, category FROM listed
        UNION ALL
        SELECT 'main', page, max(category_id) FROM views ANTI JOIN listed USING (page)
        WHERE NOT {shared.contains_line_delimiter('page')} GROUP BY page),
    {shared.scores()}
SELECT client_id, appended.status AS append_status, added_visits, scores.status, heat, line
FROM scores LEFT JOIN appended USING (client_id)"""

_ACCEPTED_ADVERTISERS = f"""
    SELECT advertiser, dictionary, day AS as_of, days AS short_range, 7 * weeks AS middle_range,
        30 * months AS long_range, categories AS category_count
    FROM (
        SELECT *, {shared.day('as_of')} AS day, coalesce(range_days, 4) AS days,
            coalesce(range_weeks, 2) AS weeks, coalesce(range_months, 1) AS months,
            coalesce(category_count, 100) AS categories
        FROM advertisers SEMI JOIN dictionaries USING (dictionary))
    WHERE activity = 'browse' AND day IS NOT NULL
        AND least(days, weeks, months, categories) >= 1
        AND greatest(days, weeks, months, categories) <= 1000"""

SCORE_ADVERTISERS = f"""
WITH {STORE}, {DICTIONARIES}, {shared.scores(_ACCEPTED_ADVERTISERS)}
SELECT advertiser, client_id, status, heat, line FROM scores"""

SCORE_WITH_PARTNER = f"""
WITH {STORE}, {DICTIONARIES},
    sent_once AS (
        SELECT min(row_id) AS row_id, client_id, history
        FROM partner_rows WHERE client_id IS NOT NULL GROUP BY client_id, history),
    {shared.partner('sent_once')},
    combined_clients AS (
        SELECT client_id, coalesce(status, 'ok') AS status
        FROM clients FULL JOIN (SELECT DISTINCT client_id FROM good_rows) USING (client_id)),
    combined_visits AS (FROM visits UNION ALL BY NAME FROM partner_visits),
    combined_views AS (FROM views UNION ALL BY NAME FROM partner_views),
    {shared.scores(source='combined_')}
SELECT client_id, coalesce(added, 0) AS partner_visits, status, heat, line
FROM scores
LEFT JOIN (SELECT client_id, count(*) AS added FROM partner_visits GROUP BY ALL)
USING (client_id)"""

RESCORE_CHANGED = f"""
WITH before AS ({SCORE_CLIENTS}),
    after AS (
        WITH {shared.RECORD_CELLS}, {shared.store('merged_cells')}, {DICTIONARIES},
            {shared.scores()}
        FROM scores)
SELECT client_id,
    CASE WHEN before.status IS NULL THEN 'inserted'
        WHEN before.status != after.status OR before.line IS DISTINCT FROM after.line THEN 'updated'
        ELSE 'unchanged' END AS change,
    after.status, after.heat, after.line
FROM after LEFT JOIN before USING (client_id)"""

SCORE_VECTORS = f"""
WITH {DICTIONARIES},
    visits AS (
        SELECT record_id, {shared.day('visit.date')} AS visit_date, visit.views AS view_list
        FROM (SELECT record_id, unnest(visits) AS visit FROM client_records)),
    views AS (
        SELECT record_id, seen.freq AS freq, category
        FROM (SELECT record_id, unnest(view_list) AS seen FROM visits)
        LEFT JOIN main ON main.page = seen.page),
    scorable AS (
        SELECT record_id FROM client_records WHERE visits IS NOT NULL
        EXCEPT SELECT record_id FROM visits WHERE visit_date IS NULL OR view_list IS NULL
        EXCEPT SELECT record_id FROM views WHERE freq IS NULL OR category IS NULL),
    numbers AS (
        SELECT record_id, 0 AS category, {shared.heat()} AS number
        FROM scorable LEFT JOIN visits USING (record_id) GROUP BY record_id
        UNION ALL
        SELECT record_id, category, coalesce(sum(freq), 0)
        FROM (SELECT record_id, unnest(range(1, 101)) AS category FROM scorable)
        LEFT JOIN views USING (record_id, category) GROUP BY ALL)
SELECT record_id, client_id, features
FROM client_records LEFT JOIN (
    SELECT record_id, list(number::DOUBLE ORDER BY category) AS features FROM numbers GROUP BY ALL)
USING (record_id)"""

SCORE_HITS = f"""
WITH {HITS}, {DICTIONARIES}
SELECT client_id, 0 AS slot, {shared.heat()}::DOUBLE AS value
FROM (SELECT DISTINCT client_id, cookie, visit_date FROM visit_hits) GROUP BY client_id
UNION ALL
SELECT client_id, category, count(*)::DOUBLE
FROM visit_hits JOIN main USING (page) WHERE category BETWEEN 1 AND 100 GROUP BY ALL"""

SCORE_EVENTS = f"""
WITH views AS (
        SELECT user_id::VARCHAR AS client_id, ts::DATE AS visit_date, abs(event_id % 2) AS parity,
            try_cast(regexp_extract(props, '[0-9]+') AS DOUBLE) + 1 AS category
        FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND regexp_matches(props, '[0-9]')),
    heats AS (
        SELECT client_id, {shared.heat("DATE '2024-01-31'")} AS exact_heat
        FROM (SELECT DISTINCT client_id, visit_date, parity FROM views) GROUP BY client_id),
    slots AS (
        SELECT client_id, exact_heat, category, count(parity) AS total
        FROM (SELECT *, unnest(range(1, 101)) AS category FROM heats)
        LEFT JOIN views USING (client_id, category) GROUP BY ALL)
SELECT client_id, exact_heat::DOUBLE AS heat,
    client_id || ';' || {shared.format_score_number('exact_heat')} || ';'
        || string_agg({shared.format_score_number('total')}, ';' ORDER BY category) AS line
FROM slots GROUP BY client_id, exact_heat"""

_FADING_WEIGHT = (
    f"if({AS_OF} - visit_date BETWEEN 1 AND 29, 30 - ({AS_OF} - visit_date), 0)"
)

FADING_SCORES = f"""
WITH {SCORED_STORE}
SELECT client_id, 0 AS slot, sum({_FADING_WEIGHT})::DOUBLE AS value
FROM scored LEFT JOIN visits USING (client_id) GROUP BY client_id
UNION ALL
SELECT client_id, category, sum({_FADING_WEIGHT} * freq)::DOUBLE AS value
FROM labelled SEMI JOIN scored USING (client_id)
WHERE category BETWEEN 1 AND 100 GROUP BY client_id, category HAVING value != 0"""

FADING_SCORES_BY_SOURCE = f"""
WITH {DICTIONARIES}, {HITS},
    sent_once AS (
        SELECT min(row_id) AS row_id, client_id, history
        FROM partner_rows WHERE client_id IS NOT NULL GROUP BY client_id, history),
    {shared.partner('sent_once')},
    record_visits AS (
        SELECT entity_id, {shared.day('visit.date')} AS visit_date, visit.views AS view_list
        FROM (SELECT record_id::VARCHAR AS entity_id, unnest(visits) AS visit FROM client_records)),
    entities AS (
        SELECT 'records' AS source, record_id::VARCHAR AS entity_id
        FROM ({SCORE_VECTORS}) WHERE features IS NOT NULL
        UNION SELECT 'hits', client_id FROM visit_hits
        UNION SELECT 'partner', client_id FROM good_rows
        EXCEPT SELECT 'partner', client_id FROM partner_visits WHERE visit_date IS NULL
        EXCEPT SELECT 'partner', client_id FROM partner_views ANTI JOIN main USING (page)),
    all_visits AS (
        SELECT 'records' AS source, entity_id, visit_date FROM record_visits
        UNION ALL SELECT 'partner', client_id, visit_date FROM partner_visits
        UNION ALL SELECT 'hits', client_id, visit_date
            FROM visit_hits GROUP BY client_id, cookie, visit_date),
    all_views AS (
        SELECT 'records' AS source, entity_id, visit_date, seen.page AS page, seen.freq AS freq
        FROM (SELECT *, unnest(view_list) AS seen FROM record_visits)
        UNION ALL SELECT 'partner', client_id, {shared.day('date_text')}, page, freq
            FROM partner_views
        UNION ALL SELECT 'hits', client_id, visit_date, page, 1 FROM visit_hits)
SELECT source, entity_id, 0 AS slot, sum({_FADING_WEIGHT})::DOUBLE AS value
FROM entities LEFT JOIN all_visits USING (source, entity_id) GROUP BY source, entity_id
UNION ALL
SELECT source, entity_id, category, sum({_FADING_WEIGHT} * freq)::DOUBLE AS value
FROM all_views JOIN main USING (page) SEMI JOIN entities USING (source, entity_id)
WHERE category BETWEEN 1 AND 100 GROUP BY source, entity_id, category HAVING value != 0"""

CONTACT_FEATURES = f"""
WITH {SCORED_STORE}, contacts AS (FROM campaign_responses SEMI JOIN scored USING (client_id))
SELECT contact_id, 0 AS slot, {shared.heat('sent_on')}::DOUBLE AS value
FROM contacts LEFT JOIN visits USING (client_id) GROUP BY contact_id
UNION ALL
SELECT contact_id, category, sum(freq)::DOUBLE AS value
FROM contacts JOIN labelled USING (client_id)
WHERE visit_date < sent_on AND category BETWEEN 1 AND 100
GROUP BY contact_id, category HAVING value != 0"""

CATEGORY_FREQUENCY = f"""
WITH {STORE}, {DICTIONARIES}
SELECT client_id, category, sum(freq)::BIGINT AS total_freq
FROM views JOIN main USING (page)
WHERE client_id NOT IN (SELECT client_id FROM views ANTI JOIN main USING (page))
GROUP BY ALL"""

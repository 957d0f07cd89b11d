"""DuckDB reference SQL for the queries in :mod:`warmtrail.queries.audiences`."""

from warmtrail.queries import shared_sql as shared
from warmtrail.queries.histories_sql import CLIENT_HEAT
from warmtrail.queries.shared_sql import DICTIONARIES, SCORED_STORE, STORE

TOP_CLIENTS_PER_CATEGORY = f"""
WITH {SCORED_STORE}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY total DESC, heat DESC, client_id)::INT
        AS place,
    client_id, total AS total_freq, heat
FROM slots JOIN scored USING (client_id) WHERE total > 0 QUALIFY place <= 100"""

TOP_CATEGORIES_PER_CLIENT = f"""
WITH {SCORED_STORE}
SELECT client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY total DESC, category)::INT AS place,
    category, total AS total_freq, total / sum(total) OVER (PARTITION BY client_id) AS share
FROM slots WHERE total > 0 QUALIFY place <= 3"""

HEAT_DECILES = f"""
SELECT *, (1 + 10 * (place - 1) // count(*) OVER ())::INT AS decile
FROM (
    SELECT client_id, heat, row_number() OVER (ORDER BY heat DESC, client_id) AS place
    FROM ({CLIENT_HEAT}))"""

LOOKALIKE_AUDIENCE = f"""
WITH {SCORED_STORE},
    profiles AS (
        SELECT client_id, category,
            total / sqrt(sum(total::DOUBLE * total) OVER (PARTITION BY client_id)) AS weight
        FROM slots WHERE total > 0),
    seeds AS (SELECT client_id FROM campaign_responses WHERE campaign = 'renewal' AND responded),
    direction AS (
        SELECT category, sum(weight) / sqrt(sum(sum(weight) * sum(weight)) OVER ()) AS pull
        FROM profiles SEMI JOIN seeds USING (client_id) GROUP BY category),
    candidates AS (
        SELECT client_id, coalesce(sum(weight * pull), 0) AS similarity
        FROM profiles ANTI JOIN seeds USING (client_id) LEFT JOIN direction USING (category)
        WHERE EXISTS (FROM direction) GROUP BY client_id)
FROM candidates
QUALIFY row_number() OVER (ORDER BY round(similarity, 9) DESC, client_id)
    <= (count(*) OVER () + 9) // 10"""

CATEGORY_REACH = f"""
WITH {STORE}, {DICTIONARIES},
    labelled AS (
        SELECT client_id, freq, coalesce(category::VARCHAR, 'unmapped') AS label,
            is_fictive::VARCHAR AS fictive, is_valid::VARCHAR AS valid
        FROM views JOIN readable USING (client_id) LEFT JOIN main USING (page))
SELECT coalesce(label, 'all') AS category, coalesce(fictive, 'all') AS is_fictive,
    coalesce(valid, 'all') AS is_valid, count(DISTINCT client_id) AS client_count,
    count(*) AS view_count, sum(freq)::BIGINT AS total_freq
FROM labelled GROUP BY CUBE (label, fictive, valid) HAVING view_count > 0"""

CATEGORY_AFFINITY = f"""
WITH {SCORED_STORE},
    members AS (
        SELECT client_id, category, count(*) OVER (PARTITION BY category) AS audience
        FROM slots WHERE total > 0)
SELECT a.category AS category_a, b.category AS category_b, a.audience AS clients_a,
    b.audience AS clients_b, count(*) AS both_clients,
    count(*) * (SELECT count(*) FROM scored) / (a.audience * b.audience) AS lift
FROM members a JOIN members b ON a.client_id = b.client_id AND a.category < b.category
GROUP BY a.category, b.category, a.audience, b.audience"""

CAMPAIGN_LIFT = f"""
WITH {STORE},
    heats AS (
        SELECT contact_id, campaign, responded, {shared.heat('sent_on')} AS heat
        FROM campaign_responses JOIN dated USING (client_id) LEFT JOIN visits USING (client_id)
        WHERE responded IS NOT NULL GROUP BY contact_id, campaign, responded),
    banded AS (
        SELECT *, avg(responded::INT) OVER (PARTITION BY campaign) AS campaign_rate,
            CASE WHEN heat = 1 THEN 'cold' WHEN heat < 8 THEN 'mild' WHEN heat < 64 THEN 'warm'
                ELSE 'hot' END AS band
        FROM heats)
SELECT campaign, band, count(*) AS contacts, count_if(responded)::BIGINT AS responses,
    avg(responded::INT) AS rate, avg(responded::INT) / nullif(max(campaign_rate), 0) AS lift
FROM banded GROUP BY campaign, band"""

COOKIE_HOUSEHOLDS = f"""
WITH RECURSIVE {STORE},
    anchored AS (
        SELECT DISTINCT client_id, min(client_id) OVER (PARTITION BY cookie) AS anchor
        FROM visits WHERE cookie != ''),
    links AS (
        SELECT client_id AS here, anchor AS there FROM anchored
        UNION SELECT anchor, client_id FROM anchored),
    reached(origin, client_id) AS (
        SELECT client_id, client_id FROM readable
        UNION
        SELECT origin, there FROM reached JOIN links ON here = client_id WHERE there > origin)
SELECT client_id, min(origin) AS household_id,
    count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached GROUP BY client_id"""

CAMPAIGN_ATTRIBUTION = f"""
WITH {shared.HITS},
    touches AS (
        SELECT contact_id, 1 / count(*) OVER visit AS share,
            row_number() OVER (visit ORDER BY sent_on DESC, contact_id DESC) AS recency
        FROM (SELECT DISTINCT client_id, cookie, visit_date FROM visit_hits)
        JOIN campaign_responses USING (client_id)
        WHERE visit_date - sent_on BETWEEN 1 AND 7
        WINDOW visit AS (PARTITION BY client_id, cookie, visit_date))
SELECT contact_id, campaign, count(share) AS touched_visits,
    count(*) FILTER (WHERE recency = 1) AS last_touch_visits,
    coalesce(sum(share), 0) AS shared_credit
FROM campaign_responses LEFT JOIN touches USING (contact_id) GROUP BY contact_id, campaign"""

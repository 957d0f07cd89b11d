"""DuckDB reference SQL for the exact queries in :mod:`warmtrail.queries.archive`."""

from warmtrail.queries.shared_sql import ARCHIVE, SCORED_STORE

READ_SCORES = f"""
WITH {ARCHIVE}
SELECT is_good, parts[1] AS client_id, features[1] AS heat, features[2:] AS slots
FROM archive_lines WHERE is_good
UNION ALL BY NAME
SELECT is_good, line AS bad_line FROM archive_lines WHERE NOT is_good"""

ARCHIVED_VECTORS = f"WITH {ARCHIVE} FROM archived"

SLOT_STATISTICS = f"""
WITH {ARCHIVE}
SELECT slot, count(*) AS client_count, count_if(value != 0)::BIGINT AS nonzero_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
    stddev_pop(value) AS stddev
FROM archived_slots GROUP BY slot"""

SLOT_CORRELATION = f"""
WITH {ARCHIVE},
    scaled AS (SELECT client_id, slot, ln(1 + greatest(value, 0)) AS x FROM archived_slots),
    measured AS (
        SELECT a.slot AS slot_a, b.slot AS slot_b, corr(a.x, b.x) AS correlation
        FROM scaled a JOIN scaled b ON a.client_id = b.client_id AND a.slot < b.slot
        GROUP BY a.slot, b.slot HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
FROM (SELECT a::INT AS slot_a, unnest(range(a + 1, 101))::INT AS slot_b FROM range(100) slots(a))
LEFT JOIN measured USING (slot_a, slot_b)"""

SCORE_DRIFT = f"""
WITH {SCORED_STORE}, {ARCHIVE},
    distances AS (
        SELECT slots.client_id, sum(abs(value - total)) AS distance
        FROM slots JOIN archived_slots
            ON slots.client_id = archived_slots.client_id AND category = slot
        GROUP BY slots.client_id)
SELECT client_id,
    CASE WHEN features IS NULL THEN 'new' WHEN heat IS NULL THEN 'gone' ELSE 'both' END AS presence,
    features[1] AS old_heat, heat AS new_heat, distance
FROM archived FULL JOIN scored USING (client_id) LEFT JOIN distances USING (client_id)"""


def _frequent_itemsets_cte(size: int) -> str:
    """Build the ``held_<size>`` CTE by extending each client's frequent itemsets by one item."""
    return f"""
    held_{size} AS (
        SELECT held.client_id, held.bundle || ',' || next.slot AS bundle, next.slot
        FROM held_{size - 1} held
        JOIN held_1 next ON held.client_id = next.client_id AND held.slot < next.slot
        QUALIFY count(*) OVER (PARTITION BY held.bundle, next.slot) >= (FROM needed))"""


CATEGORY_BUNDLES = f"""
WITH {ARCHIVE},
    needed AS (SELECT greatest(20, count(*) / 100) FROM archived),
    held_1 AS (
        SELECT client_id, slot::VARCHAR AS bundle, slot
        FROM archived_slots WHERE slot > 0 AND value > 0),
    {', '.join(map(_frequent_itemsets_cte, range(2, 6)))}
SELECT bundle, len(string_split(bundle, ','))::INT AS bundle_size, count(*) AS client_count
FROM (FROM held_2 UNION ALL FROM held_3 UNION ALL FROM held_4 UNION ALL FROM held_5)
GROUP BY bundle"""

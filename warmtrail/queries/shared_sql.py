"""Shared CTEs and expression builders for the DuckDB reference queries.

They share no logic with the Spark code: histories are split and validated field by field, and
scores are computed with plain joins and sums over the flattened rows.
"""

AS_OF = "DATE '2013-09-20'"


def parse_integer(expr: str) -> str:
    """Build SQL that strictly parses a 32-bit integer, or returns null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def flag(expr: str) -> str:
    """Build SQL that parses ``true`` or ``false`` ignoring case, or returns null if invalid."""
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def day(expr: str) -> str:
    """Build SQL that parses a day/month/year date, or returns null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
            AND NOT suffix({expr}, '0000')
        THEN try_cast(array_to_string(list_reverse(string_split({expr}, '/')), '-') AS DATE) END"""


def items(expr: str, separator: str) -> str:
    """Build SQL that splits a delimited string into a list, ignoring trailing separators."""
    trimmed = f"rtrim({expr}, {separator})"
    return f"CASE WHEN {trimmed} = '' THEN [] ELSE string_split({trimmed}, {separator}) END"


def has_fields(fields: str, field_count: int) -> str:
    """Build SQL that checks a split record has ``field_count`` fields, allowing empty extras."""
    extra_fields = f"list_filter({fields}[{field_count + 1}:], lambda part: part != '')"
    return f"(len({fields}) >= {field_count} AND len({extra_fields}) = 0)"


def contains_line_delimiter(expr: str) -> str:
    """Build SQL that checks whether a string contains ``;`` or a line break."""
    return rf"regexp_matches({expr}, '[;\r\n]')"


def format_score_number(expr: str) -> str:
    """Build SQL that formats an integer for score files: ``24.0``, or ``1.5E7`` from 1e7 up."""
    digits = f"abs({expr})::VARCHAR"
    return f"""CASE WHEN abs({expr}) < 10000000 THEN {expr} || '.0'
        ELSE if({expr} < 0, '-', '') || left({digits}, 1) || '.'
            || coalesce(nullif(rtrim(substr({digits}, 2), '0'), ''), '0')
            || 'E' || (len({digits}) - 1) END"""


def count_visits_within(days: str | int, as_of: str = AS_OF) -> str:
    """Build an aggregate that counts the rows whose ``visit_date`` falls in a lookback window."""
    return f"count(*) FILTER (WHERE {as_of} - visit_date BETWEEN 1 AND {days} - 1)"


def heat(as_of: str = AS_OF, lookback_days: tuple[str | int, ...] = (4, 14, 30)) -> str:
    """Build an aggregate that computes heat from ``visit_date`` as an exact integer."""
    return (
        "("
        + " * ".join(
            f"({count_visits_within(days, as_of)} + 1)::HUGEINT"
            for days in lookback_days
        )
        + ")"
    )


def current_cells(cells: str = "store_cells") -> str:
    """Build a query for the latest version of each cell."""
    return f"""
    SELECT row_key, family, qualifier, value, version FROM {cells}
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC NULLS LAST) = 1"""


def store(cells: str = "store_cells") -> str:
    """Build CTEs for ``clients`` with a status, and readable clients' ``visits`` and ``views``."""
    return f"""
    stored AS (
        SELECT row_key AS client_id,
            max(value) FILTER (WHERE family = 'navi' AND qualifier = 'isfictif') AS fictive_text,
            max(value) FILTER (WHERE family = 'navi' AND qualifier = 'isvalid') AS valid_text,
            max(value) FILTER (WHERE family = 'navi' AND qualifier = 'visites') AS history
        FROM ({current_cells(cells)}) GROUP BY row_key),
    split_visits AS (
        SELECT client_id, (generate_subscripts(list, 1) - 1)::INT AS visit_pos,
            string_split(unnest(list), chr(3)) AS parts
        FROM (SELECT client_id, {items('history', 'chr(2)')} AS list FROM stored)),
    any_visits AS (
        SELECT client_id, visit_pos, {has_fields('parts', 4)} AS is_whole, parts[1] AS cookie,
            parts[2] AS date_text, {day('parts[2]')} AS visit_date,
            {flag('parts[3]')} AS is_verified, parts[4] AS views_text, parts,
            {items('parts[4]', 'chr(4)')} AS view_list
        FROM split_visits),
    split_views AS (
        SELECT client_id, visit_pos, visit_date,
            (generate_subscripts(view_list, 1) - 1)::INT AS view_pos,
            string_split(unnest(view_list), chr(5)) AS parts
        FROM any_visits WHERE is_whole),
    any_views AS (
        SELECT client_id, visit_pos, visit_date, view_pos, {has_fields('parts', 3)} AS is_whole,
            parts[1] AS page, {parse_integer('parts[2]')} AS category_id, {parse_integer('parts[3]')} AS freq,
            parts
        FROM split_views),
    malformed AS (
        SELECT client_id FROM any_visits WHERE NOT is_whole OR is_verified IS NULL
        UNION
        SELECT client_id FROM any_views WHERE NOT is_whole OR category_id IS NULL OR freq IS NULL),
    clients AS (
        SELECT client_id, history,
            {flag('fictive_text')} AS is_fictive, {flag('valid_text')} AS is_valid,
            CASE WHEN fictive_text IS NULL OR valid_text IS NULL OR history IS NULL
                    THEN 'missing_cell'
                WHEN is_fictive IS NULL OR is_valid IS NULL THEN 'bad_flag'
                WHEN client_id IN (FROM malformed) THEN 'bad_history'
                ELSE 'ok' END AS status
        FROM stored),
    readable AS (SELECT * EXCLUDE (status) FROM clients WHERE status = 'ok'),
    visits AS (FROM any_visits SEMI JOIN readable USING (client_id)),
    views AS (FROM any_views SEMI JOIN readable USING (client_id)),
    dated AS (
        SELECT client_id FROM readable
        EXCEPT SELECT client_id FROM visits WHERE visit_date IS NULL)"""


# CTEs: `dictionaries` (all dictionaries) and `main` (the main dictionary only).
DICTIONARIES = f"""
    dictionaries AS (
        SELECT dictionary, page, last(category ORDER BY file_name, line_no) AS category,
            count(*) AS line_count
        FROM (
            SELECT *, split_part(line, ';', 1) AS page,
                {parse_integer("split_part(line, ';', 2)")} AS category
            FROM dictionary_files)
        WHERE category IS NOT NULL GROUP BY dictionary, page),
    main AS (SELECT page, category FROM dictionaries WHERE dictionary = 'main')"""


def standard_settings(*dictionaries: str) -> str:
    """Build a query with one default settings row per dictionary, using its name as advertiser."""
    return f"""
    SELECT dictionary AS advertiser, dictionary, {AS_OF} AS as_of, 4 AS short_range,
        14 AS middle_range, 30 AS long_range, 100 AS category_count
    FROM unnest({list(dictionaries)}) AS names(dictionary)"""


def scores(settings_sql: str = standard_settings("main"), source: str = "") -> str:
    """Build CTEs for ``scores`` and scored clients' dense ``slots``, per row of ``settings_sql``.

    Reads ``clients``, ``visits`` and ``views``, each with the prefix ``source``.
    """
    return f"""
    settings AS ({settings_sql}),
    labelled AS (
        SELECT advertiser, client_id, visit_date, freq, category
        FROM ({source}views CROSS JOIN settings) LEFT JOIN dictionaries USING (dictionary, page)),
    judged AS (
        SELECT advertiser, client_id, any_value(category_count) AS category_count,
            {heat('as_of', ('short_range', 'middle_range', 'long_range'))} AS exact_heat,
            CASE WHEN any_value(status) != 'ok' THEN 'unreadable'
                WHEN count(visit_pos) > count(visit_date) THEN 'bad_date'
                WHEN any_value(has_gap) THEN 'unknown_page'
                WHEN {contains_line_delimiter('client_id')} THEN 'bad_id'
                ELSE 'scored' END AS verdict
        FROM ({source}clients CROSS JOIN settings)
        LEFT JOIN {source}visits USING (client_id)
        LEFT JOIN (
            SELECT DISTINCT advertiser, client_id, true AS has_gap
            FROM labelled WHERE category IS NULL) USING (advertiser, client_id)
        GROUP BY advertiser, client_id),
    slots AS (
        SELECT advertiser, client_id, category, coalesce(total, 0)::BIGINT AS total
        FROM (
            SELECT advertiser, client_id, unnest(range(1, category_count + 1))::INT AS category
            FROM judged WHERE verdict = 'scored')
        LEFT JOIN (
            SELECT advertiser, client_id, category, sum(freq) AS total FROM labelled GROUP BY ALL)
        USING (advertiser, client_id, category)),
    scores AS (
        SELECT advertiser, client_id, verdict AS status,
            CASE WHEN verdict = 'scored' THEN exact_heat::DOUBLE END AS heat,
            client_id || ';' || {format_score_number('exact_heat')} || ';' || slot_text AS line
        FROM judged LEFT JOIN (
            SELECT advertiser, client_id,
                string_agg({format_score_number('total')}, ';' ORDER BY category) AS slot_text
            FROM slots GROUP BY ALL) USING (advertiser, client_id)),
    scored AS (FROM scores WHERE status = 'scored')"""


STORE = store()
SCORED_STORE = f"{STORE}, {DICTIONARIES}, {scores()}"


def encode_views(views: str) -> str:
    """Build SQL that encodes typed views in the storage format; null if any part is null."""
    view_expr = "w.page || chr(5) || w.category_id || chr(5) || w.freq"
    return joined(f"list_transform({views}, lambda w: {view_expr})", "chr(4)")


def joined(list_expr: str, separator: str) -> str:
    """Build SQL that joins strings with ``separator``; null if the list or any element is null."""
    return f"""CASE WHEN list_count({list_expr}) = len({list_expr})
        THEN coalesce(array_to_string({list_expr}, {separator}), '') END"""


def any_matches(list_expr: str, pattern: str) -> str:
    """Build SQL that checks whether any string in a list contains a match for ``pattern``."""
    return f"len(list_filter({list_expr}, lambda text: regexp_matches(text, '{pattern}'))) > 0"


STORED_SEPARATORS = r"[\x02-\x05]"
RECORD_TEXTS = """flatten(list_transform(visits, lambda v:
    [v.cookie, v.date] || list_transform(v.views, lambda w: w.page)))"""
_PACKED_VISIT = f"""v.cookie || chr(3) || v.date || chr(3) || v.is_verified || chr(3)
    || {encode_views('v.views')}"""

# CTEs: `packed_records`, their `record_cells`, and `merged_cells` (those unioned with the store).
RECORD_CELLS = f"""
    packed_records AS (
        SELECT *, {joined(f'list_transform(visits, lambda v: {_PACKED_VISIT})', 'chr(2)')} AS text,
            CASE WHEN text IS NULL THEN 'null_value'
                WHEN {any_matches(RECORD_TEXTS, STORED_SEPARATORS)} THEN 'separator'
                ELSE 'ok' END AS status
        FROM client_records),
    record_cells AS (
        SELECT client_id AS row_key, 'navi' AS family,
            unnest(['isfictif', 'isvalid', 'visites']) AS qualifier,
            unnest([is_fictive::VARCHAR, is_valid::VARCHAR, text]) AS value, version
        FROM packed_records
        WHERE status = 'ok'
            AND client_id IS NOT NULL AND is_fictive IS NOT NULL AND is_valid IS NOT NULL),
    merged_cells AS (FROM store_cells UNION ALL BY NAME FROM record_cells)"""


def partner(table: str = "partner_rows") -> str:
    """Build CTEs for valid partner data: ``good_rows``, ``partner_visits``, ``partner_views``."""
    return f"""
    split_partner_visits AS (
        SELECT row_id, client_id, (generate_subscripts(list, 1) - 1)::INT AS visit_pos,
            string_split(unnest(list), '^') AS visit
        FROM (SELECT *, {items('history', "'|'")} AS list FROM {table})),
    split_partner_views AS (
        SELECT * EXCLUDE (list), (generate_subscripts(list, 1) - 1)::INT AS view_pos,
            string_split(unnest(list), '*') AS parts
        FROM (SELECT *, {items('visit[3]', "'$'")} AS list FROM split_partner_visits)),
    good_rows AS (
        FROM {table} WHERE history IS NOT NULL AND row_id NOT IN (
            SELECT row_id FROM split_partner_visits WHERE NOT {has_fields('visit', 3)}
            UNION
            SELECT row_id FROM split_partner_views
            WHERE NOT {has_fields('parts', 2)} OR {parse_integer('parts[2]')} IS NULL)),
    partner_visits AS (
        SELECT row_id, client_id, visit_pos, {day('visit[1]')} AS visit_date
        FROM split_partner_visits SEMI JOIN good_rows USING (row_id)),
    partner_views AS (
        SELECT row_id, visit_pos, view_pos, client_id, visit[1] AS date_text, visit[2] AS cookie,
            parts[1] AS page, {parse_integer('parts[2]')} AS freq
        FROM split_partner_views SEMI JOIN good_rows USING (row_id))"""


# CTEs: `hits` (deduplicated), `visit_hits` (hits that belong to a visit) and `steps` (each visit
# hit's page paired with the next page in the same visit).
HITS = """
    hits AS (SELECT DISTINCT *, hit_time::DATE AS visit_date FROM page_hits),
    visit_hits AS (
        FROM hits WHERE client_id IS NOT NULL AND cookie IS NOT NULL AND page IS NOT NULL),
    steps AS (
        SELECT page, lead(page) OVER (
            PARTITION BY client_id, cookie, visit_date ORDER BY hit_time, hit_id) AS next_page
        FROM visit_hits)"""

# CTEs: `archive_lines` (parsed), `archived` (latest valid vector per client) and `archived_slots`.
ARCHIVE = r"""
    archive_lines AS (
        SELECT line_no, line, string_split(rtrim(line, ';'), ';') AS parts,
            list_transform(parts[2:], lambda text: CASE
                WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
                    AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END) AS features,
            len(parts) = 102 AND list_count(features) = 101 AS is_good
        FROM score_archive),
    archived AS (
        SELECT parts[1] AS client_id, arg_max(features, line_no) AS features
        FROM archive_lines WHERE is_good GROUP BY parts[1]),
    archived_slots AS (
        SELECT client_id, (generate_subscripts(features, 1) - 1)::INT AS slot,
            unnest(features) AS value
        FROM archived)"""

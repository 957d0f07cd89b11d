"""SQL expressions for scoring and for the ``;``-delimited score and dictionary exchange formats.

Recency expressions read ``visit_date`` and the parameter columns provided by
:meth:`warmtrail.parameters.ScoreParameters.as_columns`.
"""

from warmtrail.functions.sql import Sql, contains_any, matches

VISIT_AGE_EXPR = "datediff(as_of, visit_date)"

# Lookback window length in days for each visit count column.
RANGES = {
    "day_visits": "range_days",
    "week_visits": "7 * range_weeks",
    "month_visits": "30 * range_months",
}
LONGEST_RANGE = f"greatest({', '.join(RANGES.values())})"

# Multiply as doubles because the catch-all account's counts would overflow 64 bits.
HEAT_EXPR = " * ".join(f"({count} + 1D)" for count in RANGES)

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?"
_BOUNDED_NUMBER_PATTERN = r"-?[0-9]{1,99}+(?:\.[0-9]+)?+(?:E-?[0-9]{1,2})?+"


def is_recent(days: Sql) -> Sql:
    """Check whether a visit is more than 0 and fewer than ``days`` days before the as-of date."""
    return f"({VISIT_AGE_EXPR} > 0 AND {VISIT_AGE_EXPR} < {days})"


def range_counts(visits: Sql = "1") -> list[Sql]:
    """Build a visit count aggregate per lookback window, weighting each row by ``visits``."""
    return [
        f"sum(IF({is_recent(days)}, {visits}, 0)) AS {name}"
        for name, days in RANGES.items()
    ]


def dense_slots(totals: Sql, category_count: Sql | int) -> Sql:
    """Convert a category-to-total map to a dense array of doubles, with 0 for missing categories."""
    run_expr = (
        f"array_append(array_repeat(0D, slot - before - 1), double({totals}[slot]))"
    )
    return f"slice(flatten({_map_slot_runs(totals, category_count, run_expr)}), 1, {category_count})"


def score_vector(heat: Sql, totals: Sql, category_count: Sql | int) -> Sql:
    """Build a vector of ``heat`` followed by the dense slots, or null if ``heat`` is null."""
    vector = f"concat(array(double({heat})), {dense_slots(totals, category_count)})"
    return f"IF({heat} IS NULL, NULL, {vector})"


def contains_delimiter(text: Sql) -> Sql:
    """Check whether ``text`` contains ``;`` or a line break, which the format cannot escape."""
    return contains_any(text, ";\r\n")


def format_score_line(
    client_id: Sql, heat: Sql, totals: Sql, category_count: Sql | int
) -> Sql:
    """Format a score as ``id;heat;slot 1;...``, with numbers such as ``24.0`` and ``1.0E7``."""
    total = f"IF(slot > {category_count}, '', ';' || string(double({totals}[slot])))"
    runs = _map_slot_runs(
        totals, category_count, f"repeat(';0.0', slot - before - 1) || {total}"
    )
    return f"concat({client_id}, ';', string(double({heat})), concat_ws('', {runs}))"


def format_vector_line(client_id: Sql, vector: Sql) -> Sql:
    """Format a dense vector as a score line."""
    return f"concat({client_id}, ';', array_join(CAST({vector} AS array<string>), ';'))"


def format_dictionary_line(page: Sql, category: Sql) -> Sql:
    """``page;category``, or null for a page that would corrupt the line."""
    return (
        f"IF({contains_delimiter(page)}, NULL, concat({page}, ';', string({category})))"
    )


def parse_line_key(line: Sql) -> Sql:
    """Extract the first field of a line: a client id or a page."""
    return f"substring_index({line}, ';', 1)"


def parse_line_heat(line: Sql) -> Sql:
    """Parse the heat value from a valid score line."""
    return (
        f"try_cast(substring_index(substring_index({line}, ';', 2), ';', -1) AS double)"
    )


def parse_line_vector(line: Sql, width: int) -> Sql:
    """Parse the ``width`` numbers of a valid score line into an array."""
    return f"try_cast(slice(split({line}, ';'), 2, {width}) AS array<double>)"


def is_score_line(line: Sql, width: int) -> Sql:
    """Check that a line is an id followed by ``width`` finite numbers, ignoring trailing ``;``.

    A line is only parsed if it contains a number large enough that it might overflow.
    """

    def match_line(number_pattern: str) -> Sql:
        return matches(line, f"[^;]*(?:;{number_pattern}){{{width}}}+;*")

    all_finite = f"array_max(transform({parse_line_vector(line, width)}, x -> abs(x))) < double('Infinity')"
    return f"({match_line(_BOUNDED_NUMBER_PATTERN)} OR {match_line(_NUMBER_PATTERN)} AND {all_finite})"


def log_scaled(vector: Sql) -> Sql:
    """Apply ``ln(1 + x)`` elementwise so that bots do not dominate. Negative values become 0."""
    return f"transform({vector}, x -> IF(x > 0, log1p(x), 0D))"


def _map_slot_runs(totals: Sql, category_count: Sql | int, run_expr: Sql) -> Sql:
    """Evaluate ``run_expr`` for each populated ``slot`` in order, plus a sentinel past the end.

    ``before`` is the previous populated slot. Most slots are empty, and filling the gaps in runs is
    four times as fast as looking up every slot.
    """
    slots = f"sort_array(filter(map_keys({totals}), slot -> slot >= 1 AND slot <= {category_count}))"
    ends = f"concat({slots}, array({category_count} + 1))"
    starts = f"concat(array(0), {slots})"
    return f"zip_with({ends}, {starts}, (slot, before) -> {run_expr})"

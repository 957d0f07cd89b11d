"""Find visits that exist only in older versions of a stored history.

Each write overwrites a client's entire history, so a write that is truncated or based on a stale
read silently loses visits.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from warmtrail.formats import HISTORY_CELL, STORED_VISITS
from warmtrail.functions.parsing import parse_date
from warmtrail.functions.sql import columns
from warmtrail.operators.cells import is_cell
from warmtrail.operators.hits import VISIT_KEY
from warmtrail.operators.skew import split_hot

# A 12-byte sort key that orders a client's values as readers do, so visit rows need not carry
# the full value.
_SOURCE = """named_struct('version', version, 'tie',
    row_number() OVER (PARTITION BY client_id, version ORDER BY value)) AS source"""


def find_lost_visits(cells: DataFrame) -> DataFrame:
    """Return one row per client, cookie and date found only in superseded histories.

    All versions are considered, including those that lost a tie-break. Null or malformed histories
    contribute no visits, and visits with invalid dates are skipped. The client need not be readable.

    Returns:
        ``client_id, cookie, visit_date``; the ``last_version`` that contained the visit; the
        ``cause``, which is ``damaged`` if the current history is null or malformed and otherwise
        ``overwritten``; and ``packed``, that version's visits for the cookie and date as stored.
    """
    histories = cells.filter(is_cell(HISTORY_CELL)).selectExpr(
        "row_key AS client_id", "version", "value"
    )
    regular_df, hot_df = split_hot(histories, ["client_id"])
    # Regular clients need only one shuffle. Hot clients, fewer than four per shuffle partition,
    # are partitioned by version and then by visit.
    return _find_lost_in_histories(
        regular_df, lambda df: df.hint("shuffle_hash")
    ).union(_find_lost_in_histories(hot_df, broadcast))


def _find_lost_in_histories(
    histories: DataFrame, apply_join_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    versions = histories.distinct().selectExpr("client_id", "value", _SOURCE)
    cause = f"IF({STORED_VISITS.is_well_formed('head.value')}, 'overwritten', 'damaged') AS cause"
    current_versions = (
        versions.groupBy("client_id")
        .agg(*columns("max(struct(source, value)) AS head"))
        .selectExpr("client_id", "head.source AS current", cause)
    )
    last_seen = (
        _packed_visits(versions)
        .groupBy(*VISIT_KEY)
        .agg(*columns("max(struct(source, packed)) AS last"))
    )
    return (
        last_seen.join(apply_join_hint(current_versions), "client_id")
        .filter("last.source != current")
        .selectExpr(
            *VISIT_KEY, "last.source.version AS last_version", "cause", "last.packed"
        )
    )


def _packed_visits(versions: DataFrame) -> DataFrame:
    """Pack visits by ``source``, cookie and date. Group size is bounded by one stored value."""
    sorted_visits = "sort_array(collect_list(struct(place, text))).text"
    valid_history = (
        f"IF({STORED_VISITS.is_well_formed('value')}, value, NULL) AS history"
    )
    exploded_visits = (
        f"posexplode_outer({STORED_VISITS.split_records('history')}) AS (place, text)"
    )
    return (
        versions.selectExpr("client_id", "source", valid_history)
        .selectExpr("*", exploded_visits)
        .selectExpr(
            "* EXCEPT (history)", f"{STORED_VISITS.split_fields('text')} AS parts"
        )
        .selectExpr(
            "* EXCEPT (parts)",
            f"{STORED_VISITS.field_text('parts', 'cookie')} AS cookie",
            f"{parse_date(STORED_VISITS.field_text('parts', 'date'))} AS visit_date",
        )
        .filter("visit_date IS NOT NULL")
        .groupBy(*VISIT_KEY, "source")
        .agg(*columns(f"{STORED_VISITS.join_records(sorted_visits)} AS packed"))
    )

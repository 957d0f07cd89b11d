"""The standard score: heat from recent visits, and total view frequency per category.

Scores are kept sparse, as described by :data:`warmtrail.schemas.SCORES`, and are only converted to
dense vectors or lines on output. Totals include all views, even those after the as-of date; see
:mod:`warmtrail.operators.contacts` for point-in-time scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warmtrail.formats import PARTNER_VISITS
from warmtrail.functions.layout import Layout
from warmtrail.functions.scores import (
    HEAT_EXPR,
    RANGES,
    contains_delimiter,
    range_counts,
    format_score_line,
    score_vector,
)
from warmtrail.functions.sql import Sql, columns
from warmtrail.operators.activity import (
    VALIDATION_RULES,
    label_flat_activity,
    label_activity,
    flatten_nested_activity,
    unpack_activity,
    unpack_stored_activity,
)
from warmtrail.operators.clients import stored_clients
from warmtrail.parameters import ScoreParameters


def score_status(error_rank: Sql, check_id: bool = True) -> Sql:
    """Map a client's most severe error to a status. An id containing a delimiter is ``bad_id``."""
    cases = [
        f"WHEN {error_rank} = {rank} THEN '{rule.status}'"
        for rank, rule in enumerate(VALIDATION_RULES)
    ]
    if check_id:
        cases.append(f"WHEN {contains_delimiter('client_id')} THEN 'bad_id'")
    return f"CASE {' '.join(cases)} ELSE 'scored' END"


def tally(
    activity: DataFrame, keys: Sequence[str] = ("client_id",), check_id: bool = True
) -> DataFrame:
    """Aggregate labelled activity, with its parameter columns, into one sparse score per key.

    If ``check_id`` is set, a ``client_id`` containing a delimiter is not scored. Rows may be
    pre-aggregated, with their visit count in ``opens_visit``.

    Partial aggregation runs before each shuffle, and per-key state is bounded by one entry per
    category, so a client may have any number of rows. Activity from the store is already
    partitioned by client and is not shuffled at all.
    """
    return _finalize_scores(_aggregate_activity(activity, keys), keys, check_id)


def score_clients(
    clients: DataFrame, dictionary: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Compute one sparse score per row of :func:`~warmtrail.operators.clients.stored_clients`."""
    activity = label_activity(unpack_stored_activity(clients), dictionary)
    return tally(activity.selectExpr("*", *parameters.as_columns()))


def score_cells(
    cells: DataFrame, dictionary: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Compute one sparse score per client in the store, using one scan and one shuffle."""
    return score_clients(stored_clients(cells), dictionary, parameters)


def score_records(
    records: DataFrame,
    dictionary: DataFrame,
    parameters: ScoreParameters,
    keys: Sequence[str],
) -> DataFrame:
    """Compute one sparse score per typed record; ``keys`` identify it and are passed through."""
    # Repartition before exploding the records to avoid shuffling individual views.
    records = records.repartition(*keys) if keys else records
    activity = label_activity(
        flatten_nested_activity(records, keys), dictionary, sample_by=None
    )
    return tally(
        activity.selectExpr("*", *parameters.as_columns()), keys, check_id=False
    )


def score_flat(df: DataFrame, parameters: ScoreParameters) -> DataFrame:
    """Compute ``client_id, heat, totals`` from :func:`.activity.label_flat_activity` input rows."""
    activity = label_flat_activity(df).selectExpr("*", *parameters.as_columns())
    return filter_scored(tally(activity, check_id=False))


def score_with_partner(
    cells: DataFrame,
    partner_rows: DataFrame,
    dictionary: DataFrame,
    parameters: ScoreParameters,
    layout: Layout = PARTNER_VISITS,
) -> DataFrame:
    """Score clients on their stored visits and partner visits combined.

    ``partner_rows`` must have a ``client_id`` and a well-formed ``history``. Duplicate rows are
    counted once. ``partner_visits`` is the number of visits the partner added.
    """

    def aggregate_by_client(labelled: DataFrame) -> DataFrame:
        return _aggregate_activity(
            labelled.selectExpr("*", *parameters.as_columns()), ["client_id"]
        )

    # Aggregate each source separately to avoid shuffling the store's views.
    stored = aggregate_by_client(
        label_activity(unpack_stored_activity(stored_clients(cells)), dictionary)
    )
    partner_activity = unpack_activity(
        partner_rows.select("client_id", "history").distinct(), layout
    )
    partner = aggregate_by_client(
        label_activity(partner_activity, dictionary, sample_by=None)
    )
    totals = """map_zip_with(coalesce(s.totals, map()), coalesce(p.totals, map()),
        (slot, ours, theirs) -> coalesce(ours, 0) + coalesce(theirs, 0))"""
    combined = (
        stored.alias("s")
        .join(partner.alias("p"), "client_id", "full")
        .selectExpr(
            "client_id",
            "coalesce(p.visit_count, 0) AS partner_visits",
            "least(s.problem, p.problem) AS problem",
            f"map_filter({totals}, (slot, total) -> total != 0) AS totals",
            *(
                f"coalesce(s.{name}, 0) + coalesce(p.{name}, 0) AS {name}"
                for name in RANGES
            ),
        )
    )
    return _finalize_scores(combined, ["client_id", "partner_visits"], check_id=True)


def build_category_profiles(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build each client's ``profile``: the total frequency of every dictionary category it viewed.

    Unlike a score, a profile keeps out-of-range categories and zero totals, and ignores
    dates. ``reason`` is ``unreadable`` or ``unknown_page`` if the profile is incomplete.
    """
    activity = label_activity(unpack_stored_activity(stored_clients(cells)), dictionary)
    per_category = (
        activity.selectExpr("*", "IF(category IS NULL, page, NULL) AS unknown_page")
        .groupBy("client_id", "defect", "category", "unknown_page")
        .agg(*columns("sum(freq) AS total_freq"))
    )
    reason = """CASE
        WHEN min(defect) IS NOT NULL THEN 'unreadable'
        WHEN min(unknown_page) IS NOT NULL THEN 'unknown_page' END"""
    profile = (
        "collect_list(struct(category, total_freq)) FILTER (WHERE category IS NOT NULL)"
    )
    detail = "min(coalesce(defect, unknown_page))"
    return per_category.groupBy("client_id").agg(
        *columns(f"{reason} AS reason", f"{detail} AS detail", f"{profile} AS profile")
    )


def filter_scored(scores: DataFrame) -> DataFrame:
    """Return the rows that have a score."""
    return scores.filter("status = 'scored'").drop("status", "detail")


def filter_unscored(scores: DataFrame) -> DataFrame:
    """Return the rows that have no score, with their status as the ``reason``."""
    unscored = scores.filter("status != 'scored'")
    return unscored.selectExpr("* EXCEPT (status, heat, totals)", "status AS reason")


def with_vector(scores: DataFrame, category_count: Sql | int) -> DataFrame:
    """Add ``features``: heat, followed by one total per category. Null for unscored rows."""
    return scores.selectExpr(
        "*", f"{score_vector('heat', 'totals', category_count)} AS features"
    )


def with_line(scores: DataFrame, category_count: Sql | int) -> DataFrame:
    """Add ``line``, the score serialized for a score file. Null for unscored rows."""
    line = format_score_line("client_id", "heat", "totals", category_count)
    return scores.selectExpr("*", f"{line} AS line")


def unpivot_scores(scores: DataFrame, key: str) -> DataFrame:
    """Unpivot scores to ``key, slot, value``: slot 0 for heat, plus each non-zero total."""
    slots = "map_concat(map(0, heat), CAST(totals AS map<int, double>))"
    return scores.selectExpr(key, f"explode({slots}) AS (slot, value)")


def unpivot_vectors(vectors: DataFrame) -> DataFrame:
    """Unpivot dense vectors to ``client_id, slot, value``, keeping slot 0 and non-zero values."""
    slots = vectors.selectExpr(
        "client_id", "posexplode_outer(features) AS (slot, value)"
    )
    return slots.filter("slot = 0 OR value != 0")


def _aggregate_activity(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the most severe ``problem``, non-zero ``totals`` and visit counts per key."""
    slot = "IF(fault IS NULL AND category >= 1 AND category <= category_count, category, NULL)"
    visit_counts = [
        "sum(int(opens_visit)) AS visit_count",
        *range_counts("int(opens_visit)"),
    ]
    per_slot = (
        activity.selectExpr("*", f"{slot} AS slot")
        .groupBy(*keys, "slot", "fault", "detail")
        .agg(*columns("sum(freq) AS total", *visit_counts))
    )
    entries = "collect_list(struct(slot, total)) FILTER (WHERE slot IS NOT NULL AND total != 0)"
    return per_slot.groupBy(*keys).agg(
        *columns(
            "min(struct(fault, detail)) FILTER (WHERE fault IS NOT NULL) AS problem",
            f"map_from_entries({entries}) AS totals",
            *(f"sum({name}) AS {name}" for name in ("visit_count", *RANGES)),
        )
    )


def _finalize_scores(
    aggregated: DataFrame, passthrough_columns: Sequence[str], check_id: bool
) -> DataFrame:
    with_status = aggregated.selectExpr(
        "*", f"{score_status('problem.fault', check_id)} AS status"
    )
    return with_status.selectExpr(
        *passthrough_columns,
        "status",
        "problem.detail",
        f"IF(status = 'scored', {HEAT_EXPR}, NULL) AS heat",
        "IF(status = 'scored', totals, NULL) AS totals",
    )

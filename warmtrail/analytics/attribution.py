"""Attribute site visits to preceding campaign contacts."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.hits import VISIT_KEY, visit_hits
from warmtrail.operators.joins import join_one


def attribute_visits(
    contacts: DataFrame, hits: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return ``contact_id, campaign`` and three attribution metrics for every contact.

    A contact is a touchpoint for its client's visits 1 to ``window_days`` days after the send date.
    ``touched_visits`` counts all of these visits. ``last_touch_visits`` counts those for which it
    is the latest touchpoint, by date and then id. ``shared_credit`` uses linear attribution,
    splitting each visit equally among its touchpoints. All metrics are zero for a contact with no
    client or no visits in the window.

    Contacts are never joined to individual visits. Both are pre-aggregated by client and day, so
    even the most active client has at most one row per calendar day.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    credit = _compute_credit_by_send_date(
        _aggregate_daily_activity(contacts, hits), window_days
    )
    sent_contacts = contacts.select("contact_id", "campaign", "client_id", "sent_on")
    return join_one(sent_contacts, credit, ["client_id", "sent_on"], "left").selectExpr(
        "contact_id",
        "campaign",
        "coalesce(touched_visits, 0) AS touched_visits",
        "IF(contact_id = last_contact, won_visits, 0) AS last_touch_visits",
        "coalesce(shared_credit, 0) AS shared_credit",
    )


def _aggregate_daily_activity(contacts: DataFrame, hits: DataFrame) -> DataFrame:
    """Count ``visits`` and ``contacts`` and find the ``last_contact`` id per client and ``day``."""
    visits = visit_hits(hits).select(*VISIT_KEY).distinct()
    valid_contacts = contacts.filter("client_id IS NOT NULL AND sent_on IS NOT NULL")
    return (
        visits.selectExpr(
            "client_id", "visit_date AS day", "bigint(NULL) AS contact_id"
        )
        .unionByName(
            valid_contacts.selectExpr("client_id", "sent_on AS day", "contact_id")
        )
        .groupBy("client_id", "day")
        .agg(
            *columns(
                "count_if(contact_id IS NULL) AS visits",
                "count(contact_id) AS contacts",
                "max(contact_id) AS last_contact",
            )
        )
    )


def _compute_credit_by_send_date(
    daily_activity: DataFrame, window_days: int
) -> DataFrame:
    """Compute attribution credit per client and send date.

    A lookback window finds each day's touchpoints, then a lookahead window sums their credit.
    """
    window_spec = "PARTITION BY client_id ORDER BY unix_date(day)"
    lookback = (
        f"OVER ({window_spec} RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"
    )
    lookahead = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {window_days} FOLLOWING)"
    )
    last_touch_expr = "aggregate(later, 0L, (total, it) -> total + IF(it.last_sent = sent_on, it.visits, 0))"
    return (
        daily_activity.selectExpr(
            "*",
            f"sum(contacts) {lookback} AS touching",
            f"max(IF(contacts > 0, day, NULL)) {lookback} AS last_sent",
        )
        .selectExpr(
            "client_id",
            "day AS sent_on",
            "last_contact",
            f"sum(visits) {lookahead} AS touched_visits",
            f"sum(try_divide(visits, touching)) {lookahead} AS shared_credit",
            f"collect_list(struct(last_sent, visits)) {lookahead} AS later",
        )
        .filter("last_contact IS NOT NULL")
        .selectExpr("* EXCEPT (later)", f"{last_touch_expr} AS won_visits")
    )

"""Score a generic event log as browsing activity."""

from pyspark.sql import DataFrame

from warmtrail.operators.hits import VISIT_KEY
from warmtrail.operators.scoring import score_flat
from warmtrail.parameters import ScoreParameters


def events_to_views(events: DataFrame) -> DataFrame:
    """Convert each valid event to a view: ``client_id, cookie, visit_date, category``.

    The user maps to the client, the parity of the event id to the cookie, and the first number in
    ``props`` is a zero-based category index. The category is null on integer overflow.
    """
    return (
        events.selectExpr("*", "regexp_extract(props, '[0-9]+', 0) AS digits")
        .filter("user_id IS NOT NULL AND ts IS NOT NULL AND digits != ''")
        .selectExpr(
            "string(user_id) AS client_id",
            "event_id & 1 AS cookie",
            "date(ts) AS visit_date",
            "try_add(try_cast(digits AS int), 1) AS category",
        )
    )


def score_events(events: DataFrame, parameters: ScoreParameters) -> DataFrame:
    """Return ``client_id, heat, totals`` per user with a valid event, without deduplicating."""
    views = events_to_views(events)
    visits = views.select(*VISIT_KEY).distinct()
    category_views = views.selectExpr("client_id", "category", "1 AS freq")
    return score_flat(
        visits.unionByName(category_views, allowMissingColumns=True), parameters
    )

"""Measure campaign response rates and lift by client heat."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.contacts import compute_contact_heat
from warmtrail.parameters import ScoreParameters

_HEAT_BAND_EXPR = """CASE
    WHEN heat = 1 THEN 'cold' WHEN heat < 8 THEN 'mild' WHEN heat < 64 THEN 'warm' ELSE 'hot' END"""


def get_responders(contacts: DataFrame, campaign: str) -> DataFrame:
    """Return the ``client_id`` of every contact in ``campaign`` that received a response."""
    return contacts.filter(f"campaign = {literal(campaign)} AND responded").select(
        "client_id"
    )


def campaign_lift(
    contacts: DataFrame, clients: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Compute the response rate per campaign and heat band, using heat as of the send date.

    ``lift`` is that rate divided by the campaign's overall rate, or null if the campaign had no
    responses.
    """
    outcomes = (
        contacts.filter("responded IS NOT NULL")
        .groupBy("client_id", "sent_on", "campaign")
        .agg(*columns("count(*) AS contacts", "count_if(responded) AS responses"))
    )
    campaign_window = "OVER (PARTITION BY campaign)"
    campaign_rate = (
        f"sum(responses) {campaign_window} / sum(contacts) {campaign_window}"
    )
    return (
        compute_contact_heat(outcomes, clients, parameters)
        .selectExpr("*", f"{_HEAT_BAND_EXPR} AS band")
        .groupBy("campaign", "band")
        .agg(*columns("sum(contacts) AS contacts", "sum(responses) AS responses"))
        .selectExpr(
            "*",
            "responses / contacts AS rate",
            f"try_divide(responses / contacts, {campaign_rate}) AS lift",
        )
    )

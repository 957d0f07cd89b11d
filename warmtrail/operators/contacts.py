"""Point-in-time scores as of each campaign message's send date, with no leakage from later visits.

Each history is unpacked once and aggregated by day. The aggregates are then scored once per date
on which the client was contacted, using that ``sent_on`` instead of the parameters' as-of date.
"""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.activity import label_activity, unpack_activity
from warmtrail.operators.heat import daily_visits, compute_visit_heat
from warmtrail.operators.joins import join_one
from warmtrail.operators.scoring import filter_scored, tally
from warmtrail.parameters import ScoreParameters

_CONTACT_DAY_KEY = ("client_id", "sent_on")


def score_contacts(
    contacts: DataFrame,
    clients: DataFrame,
    dictionary: DataFrame,
    parameters: ScoreParameters,
) -> DataFrame:
    """Add ``heat`` and ``totals`` to the contacts of readable clients that can be scored."""
    daily = (
        label_activity(
            unpack_activity(_filter_contacted_clients(clients, contacts)), dictionary
        )
        .groupBy("client_id", "visit_date", "category", "fault", "detail")
        .agg(*columns("count_if(opens_visit) AS opens_visit", "sum(freq) AS freq"))
    )
    as_of_activity = _join_send_dates(daily, contacts, parameters).selectExpr(
        "* EXCEPT (freq)", "IF(visit_date < sent_on, freq, 0) AS freq"
    )
    return join_one(
        contacts,
        filter_scored(tally(as_of_activity, _CONTACT_DAY_KEY)),
        _CONTACT_DAY_KEY,
    )


def compute_contact_heat(
    contacts: DataFrame, clients: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Add ``heat`` to the contacts of readable clients whose visit dates are all valid."""
    daily = _join_send_dates(
        daily_visits(_filter_contacted_clients(clients, contacts)), contacts, parameters
    )
    heat = compute_visit_heat(daily, *_CONTACT_DAY_KEY, weight="visits")
    return join_one(contacts, heat.select(*_CONTACT_DAY_KEY, "heat"), _CONTACT_DAY_KEY)


def _filter_contacted_clients(clients: DataFrame, contacts: DataFrame) -> DataFrame:
    return clients.join(contacts.select("client_id").distinct(), "client_id", "semi")


def _join_send_dates(
    daily: DataFrame, contacts: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    send_dates = contacts.select(*_CONTACT_DAY_KEY).distinct()
    return daily.join(send_dates, "client_id").selectExpr(
        "*", *parameters.as_columns(as_of="sent_on")
    )

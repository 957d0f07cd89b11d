"""Client visit recency and frequency (heat) metrics. These do not require a page dictionary."""

from datetime import date

from pyspark.sql import DataFrame

from warmtrail.functions.scores import (
    VISIT_AGE_EXPR,
    HEAT_EXPR,
    LONGEST_RANGE,
    RANGES,
    is_recent,
    range_counts,
)
from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.operators.clients import unpack_visits
from warmtrail.parameters import ScoreParameters

_IS_BAD_DATE = "visit_pos IS NOT NULL AND visit_date IS NULL"


def with_age(visits: DataFrame, as_of: date) -> DataFrame:
    """Add ``as_of`` and each visit's ``age`` in days, which is negative for later visits."""
    return visits.selectExpr("*", f"{literal(as_of)} AS as_of").selectExpr(
        "*", f"{VISIT_AGE_EXPR} AS age"
    )


def filter_recent_visits(visits: DataFrame, as_of: date, days: int) -> DataFrame:
    """Add ``age`` relative to ``as_of`` and keep visits where ``0 < age < days``."""
    return with_age(visits, as_of).filter(is_recent(literal(days)))


def compute_visit_heat(visits: DataFrame, *keys: str, weight: Sql = "1") -> DataFrame:
    """Compute the three visit counts and heat per key from dated rows.

    The input must include the score parameter columns. Each row counts as ``weight`` visits.
    """
    counts = visits.groupBy(*keys).agg(*columns(*range_counts(weight)))
    return counts.selectExpr("*", f"{HEAT_EXPR} AS heat")


def compute_history_heat(clients: DataFrame, *keys: str) -> DataFrame:
    """Compute the three visit counts and heat per key from visit histories.

    The input must include the score parameter columns. Histories with an invalid date are
    excluded. Views are never unpacked.
    """
    return (
        unpack_visits(clients, keep_empty=True)
        .groupBy(*keys)
        .agg(*columns(*range_counts(), f"any({_IS_BAD_DATE}) AS has_bad_date"))
        .filter("NOT has_bad_date")
        .selectExpr(*keys, *RANGES, f"{HEAT_EXPR} AS heat")
    )


def compute_client_heat(clients: DataFrame, parameters: ScoreParameters) -> DataFrame:
    """Compute the three visit counts and heat for each readable client with no invalid dates."""
    return compute_history_heat(
        clients.selectExpr("*", *parameters.as_columns()), "client_id"
    )


def daily_visits(clients: DataFrame) -> DataFrame:
    """Return ``client_id, visit_date, visits`` for readable clients with no invalid dates.

    A client without visits gets one row with a null date and a count of zero.
    """
    has_bad_date = (
        "any(visit_date IS NULL AND visits > 0) OVER (PARTITION BY client_id)"
    )
    return (
        unpack_visits(clients, keep_empty=True)
        .groupBy("client_id", "visit_date")
        .agg(*columns("count(visit_pos) AS visits"))
        .selectExpr("*", f"{has_bad_date} AS has_bad_date")
        .filter("NOT has_bad_date")
        .drop("has_bad_date")
    )


def backtest_heat(
    clients: DataFrame, parameters: ScoreParameters, days: int
) -> DataFrame:
    """Compute daily client heat, where above 1, for the ``days`` days ending on the as-of date.

    Visits are pre-aggregated by day, and each day is exploded only to the as-of dates it
    contributes to, so inactive clients and old visits generate no extra rows.
    """
    daily_counts = (
        daily_visits(clients)
        .filter("visits > 0")
        .selectExpr("*", *parameters.as_columns())
    )
    exploded = (
        daily_counts.selectExpr(
            "* EXCEPT (as_of)",
            f"greatest(visit_date + 1, as_of - {days - 1}) AS first_day",
            f"least(visit_date + ({LONGEST_RANGE} - 1), as_of) AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(0, datediff(last_day, first_day))) AS step")
        .selectExpr("*", "first_day + step AS as_of")
    )
    heat = compute_visit_heat(exploded, "client_id", "as_of", weight="visits")
    return heat.select("client_id", "as_of", "heat")

"""Score the store for several advertisers at once, each with its own settings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail.functions.parsing import parse_date
from warmtrail.functions.sql import literal
from warmtrail.operators.activity import label_activity, unpack_stored_activity
from warmtrail.operators.clients import stored_clients
from warmtrail.operators.scoring import tally
from warmtrail.parameters import DEFAULT_SIZES, ScoreParameters
from warmtrail.schemas import SCORES

MAX_SIZE = 1000


class AdvertiserConfig(NamedTuple):
    """The dictionary name and scoring parameters for one advertiser."""

    dictionary: str
    parameters: ScoreParameters


def validate_advertisers(advertisers: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Fill in defaults, parse ``as_of``, and add a rejection ``reason`` to invalid settings."""
    known_dictionaries = dictionaries.selectExpr(
        "dictionary", "true AS is_known"
    ).distinct()
    with_defaults = advertisers.join(
        known_dictionaries, "dictionary", "left"
    ).selectExpr(
        "advertiser",
        "activity",
        "dictionary",
        "is_known",
        f"{parse_date('as_of')} AS as_of",
        *(
            f"coalesce({name}, {default}) AS {name}"
            for name, default in DEFAULT_SIZES.items()
        ),
    )
    invalid_size_cases = " ".join(
        f"WHEN {name} NOT BETWEEN 1 AND {MAX_SIZE} THEN 'bad_{name}'"
        for name in DEFAULT_SIZES
    )
    reason = f"""CASE
        WHEN activity IS DISTINCT FROM 'browse' THEN 'other_activity'
        WHEN as_of IS NULL THEN 'bad_as_of'
        WHEN is_known IS NULL THEN 'unknown_dictionary'
        {invalid_size_cases} END"""
    return with_defaults.selectExpr("* EXCEPT (is_known)", f"{reason} AS reason")


def score_for_advertisers(
    cells: DataFrame, dictionaries: DataFrame, configs: Mapping[str, AdvertiserConfig]
) -> DataFrame:
    """Return one sparse score per advertiser and client, with the advertiser's ``category_count``.

    The store is scanned, shuffled and unpacked once, regardless of the number of advertisers.
    """
    if not configs:
        schema = f"advertiser string, category_count int, {SCORES}"
        return cells.sparkSession.createDataFrame([], schema)
    settings = ", ".join(
        f"""struct({literal(name)} AS advertiser, {literal(config.dictionary)} AS dictionary,
            {', '.join(config.parameters.as_columns())})"""
        for name, config in configs.items()
    )
    activity = unpack_stored_activity(stored_clients(cells)).selectExpr(
        "*", f"inline(array({settings}))"
    )
    labelled = label_activity(activity, dictionaries, per=["dictionary"])
    return tally(labelled, ["client_id", "advertiser", "category_count"])

"""Input sources for scoring rules: the store, records, histories and hits.

A source takes the dictionary and returns the labelled :mod:`~warmtrail.operators.activity` of its
valid entities, with the entity id as ``client_id``. Sources are lazy: creating one reads no data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from warmtrail.formats import PARTNER_VISITS, STORED_DATE_FORMAT
from warmtrail.functions.layout import Layout
from warmtrail.functions.scores import contains_delimiter
from warmtrail.functions.sql import identifier
from warmtrail.operators.activity import (
    label_activity,
    flatten_nested_activity,
    unpack_activity,
)
from warmtrail.operators.clients import get_readable_clients
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.hits import VISIT_KEY, visit_hits
from warmtrail.operators.joins import lookup_join
from warmtrail.sources.scratch import as_table

Source = Callable[[DataFrame], DataFrame]


def from_store(cells: DataFrame) -> Source:
    """Create a source of exactly the stored clients that standard scoring accepts.

    Rows also include the client's flags, and ``cookie``, ``is_verified`` and ``category_id``.
    """
    return partial(_load_stored_activity, cells)


def from_activity(activity: DataFrame) -> Source:
    """Create a source of entities of any size, excluding those with a null id or an invalid row."""
    return partial(_drop_invalid_entities, activity)


def from_records(records: DataFrame, id_column: str = "client_id") -> Source:
    """Create a source from typed records, combined by id. Flags and ``category_id`` are optional."""
    keyed = records.selectExpr(
        f"string({identifier(id_column)}) AS client_id", "visits"
    )
    return from_activity(flatten_nested_activity(keyed, ["client_id"]))


def from_histories(histories: DataFrame, layout: Layout = PARTNER_VISITS) -> Source:
    """Create a source from the well-formed, packed ``history`` rows, dropping duplicates."""
    well_formed = histories.select("client_id", "history").filter(
        layout.is_well_formed("history")
    )
    return from_activity(unpack_activity(well_formed.distinct(), layout))


def from_hits(hits: DataFrame) -> Source:
    """Create a source from a hit log. Each distinct, complete hit is a view with ``freq`` 1.

    An unmapped page is not an error here; its view gets a null category. Each visit has a separate
    ``opens_visit`` row without a view, so its hits need not be shuffled to the same task.
    """
    return partial(_hits_to_activity, hits)


def _load_stored_activity(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Load activity for scorable clients. Each window partition holds only one cell's views."""
    clients = get_readable_clients(cells).filter(
        f"NOT {contains_delimiter('client_id')}"
    )
    return (
        label_activity(unpack_activity(clients), dictionary)
        .selectExpr("*", "count(fault) OVER (PARTITION BY client_id) AS fault_count")
        .filter("fault_count = 0")
        .drop("fault_count")
    )


def _drop_invalid_entities(activity: DataFrame, dictionary: DataFrame) -> DataFrame:
    labelled = label_activity(
        activity.filter("client_id IS NOT NULL"), dictionary, sample_by=None
    )
    invalid_ids = labelled.filter("fault IS NOT NULL").select("client_id").distinct()
    return lookup_join(
        labelled, as_table(invalid_ids, "faulty-clients"), ["client_id"], "anti"
    )


def _hits_to_activity(hits: DataFrame, dictionary: DataFrame) -> DataFrame:
    complete_hits = visit_hits(hits)
    visits = (
        complete_hits.select(*VISIT_KEY)
        .distinct()
        .selectExpr("*", "true AS opens_visit")
    )
    views = (
        with_category(complete_hits.select("hit_id", *VISIT_KEY, "page"), dictionary)
        .dropDuplicates(["hit_id"])
        .selectExpr("* EXCEPT (hit_id)", "false AS opens_visit", "1 AS freq")
    )
    return views.unionByName(visits, allowMissingColumns=True).selectExpr(
        "*",
        f"date_format(visit_date, '{STORED_DATE_FORMAT}') AS date",
        "string(NULL) AS defect",
        "int(NULL) AS fault",
        "string(NULL) AS detail",
    )

"""Measure dictionary coverage of stored histories and the impact of replacing a dictionary."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.activity import label_activity, unpack_stored_activity
from warmtrail.operators.clients import stored_clients
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.scoring import score_status
from warmtrail.parameters import CATEGORY_COUNT


def unknown_pages(views: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return view and client counts for viewed pages that are missing from the dictionary.

    ``only_gap_clients`` counts clients with no other unmapped page, so adding it unblocks them.
    """
    return (
        with_category(views, dictionary)
        .filter("category IS NULL")
        .groupBy("client_id", "page")
        .agg(*columns("count(*) AS views"))
        .selectExpr("*", "count(*) OVER (PARTITION BY client_id) AS gaps")
        .groupBy("page")
        .agg(
            *columns(
                "sum(views) AS view_count",
                "count(*) AS client_count",
                "count_if(gaps = 1) AS only_gap_clients",
            )
        )
    )


def dictionary_conflicts(views: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find pages with multiple categories or a majority category that contradicts the dictionary."""
    page_stats = (
        views.groupBy("page", "category_id")
        .agg(*columns("count(*) AS views"))
        .groupBy("page")
        .agg(
            *columns(
                "sum(views) AS view_count",
                "count(*) AS category_count",
                "max(struct(views, category_id)).category_id AS majority_category",
                "max(views) AS majority_views",
            )
        )
    )
    category_lookup = dictionary.selectExpr("page", "category AS dictionary_category")
    return page_stats.join(category_lookup, "page", "left").filter(
        "category_count > 1 OR dictionary_category != majority_category"
    )


def dictionary_impact(
    cells: DataFrame,
    old: DataFrame,
    new: DataFrame,
    category_count: int = CATEGORY_COUNT,
) -> DataFrame:
    """Return clients whose status or slots would change if dictionary ``new`` replaced ``old``.

    For clients scored under both, ``changed_slots`` counts the slots that differ and ``distance``
    is the L1 distance. The store is scanned once: a view that changes category subtracts its
    frequency from the old slot and adds it to the new one. Unaffected views are filtered out early.
    """
    activity = unpack_stored_activity(stored_clients(cells))
    for prefix, dictionary in (("old", old), ("new", new)):
        activity = label_activity(activity, dictionary).selectExpr(
            "* EXCEPT (category, fault, detail)",
            f"IF(category BETWEEN 1 AND {category_count}, category, NULL) AS {prefix}_slot",
            f"fault AS {prefix}_fault",
        )
    fault_aggs = ("min(old_fault) AS old_fault", "min(new_fault) AS new_fault")
    deltas_expr = (
        "stack(2, old_slot, -bigint(freq), new_slot, bigint(freq)) AS (slot, move)"
    )
    slot_deltas = (
        activity.filter(
            "old_slot IS DISTINCT FROM new_slot OR coalesce(old_fault, new_fault) >= 0"
        )
        .selectExpr("*", deltas_expr)
        .groupBy("client_id", "slot")
        .agg(*columns("sum(IF(slot IS NULL, 0, move)) AS difference", *fault_aggs))
    )
    both_scored = "old_status = 'scored' AND new_status = 'scored'"
    return (
        slot_deltas.groupBy("client_id")
        .agg(
            *columns(
                f"{score_status('min(old_fault)')} AS old_status",
                f"{score_status('min(new_fault)')} AS new_status",
                "int(count_if(difference != 0)) AS changed_slots",
                "sum(abs(difference)) AS distance",
            )
        )
        .filter(f"old_status != new_status OR {both_scored} AND changed_slots > 0")
        .selectExpr(
            "client_id",
            "old_status",
            "new_status",
            f"IF({both_scored}, changed_slots, NULL) AS changed_slots",
            f"IF({both_scored}, distance, NULL) AS distance",
        )
    )

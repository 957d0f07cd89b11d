"""Predict categories for pages that are missing from the dictionary."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.hits import moves
from warmtrail.operators.joins import join_one
from warmtrail.operators.sizing import sized_shuffles, estimate_total_bytes
from warmtrail.sources.scratch import as_table

# A vote based on n pages or transitions is scaled by n / (n + smoothing) to discount small samples.
_FOLDER_SMOOTHING = 1
_TRANSITION_SMOOTHING = 4


def predict_page_categories(hits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``page, category`` for every page in ``hits`` that the dictionary does not map.

    Votes come from two sources, each weighted by its level of agreement: mapped pages that share a
    path prefix with the page, and mapped pages viewed immediately before or after it. The page's
    self-reported category is not used, so it can serve to validate the result.

    The result is materialized eagerly, with shuffles sized first to the log and then to the votes.
    """
    spark = hits.sparkSession
    hits = hits.drop("category_id")
    with sized_shuffles(spark, estimate_total_bytes(hits)):
        labelled_hits = with_category(hits, dictionary)
        unmapped_hits = labelled_hits.filter("page IS NOT NULL AND category IS NULL")
        unmapped_pages = as_table(
            unmapped_hits.select("page").distinct(), "unmapped-pages"
        )
        neighbor_votes = as_table(_neighbor_votes(labelled_hits), "neighbor-votes")
    # Folder voting produces one intermediate row per path prefix of every page, mapped or not.
    prefixes = _explode_path_prefixes(unmapped_pages.union(dictionary.select("page")))
    with sized_shuffles(
        spark, estimate_total_bytes(prefixes) + estimate_total_bytes(neighbor_votes)
    ):
        votes = _folder_votes(unmapped_pages, dictionary).unionByName(neighbor_votes)
        return as_table(_select_top_categories(votes), "page-categories")


def _select_top_categories(votes: DataFrame) -> DataFrame:
    return (
        votes.groupBy("page", "category")
        .agg(*columns("round(sum(weight), 9) AS weight"))
        .groupBy("page")
        .agg(*columns("max(struct(weight, category)).category AS category"))
    )


def _explode_path_prefixes(pages: DataFrame) -> DataFrame:
    """Return one row per path prefix, from the empty prefix all pages share to the full path."""
    prefix_hashes = (
        "transform(sequence(0, size(parts)), n -> xxhash64(n, slice(parts, 1, n)))"
    )
    return pages.selectExpr(
        "*", "split(lower(trim(page)), '[/?#;]') AS parts"
    ).selectExpr("* EXCEPT (parts)", f"explode({prefix_hashes}) AS folder")


def _folder_votes(unmapped_pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    votes = (
        _explode_path_prefixes(dictionary)
        .groupBy("folder", "category")
        .agg(*columns("count(*) AS pages"))
        .groupBy("folder")
        .agg(
            *columns(
                "max(struct(pages, category)).category AS category",
                f"max(pages) / (sum(pages) + {_FOLDER_SMOOTHING}) AS weight",
            )
        )
    )
    return join_one(_explode_path_prefixes(unmapped_pages), votes, ["folder"]).drop(
        "folder"
    )


def _neighbor_votes(labelled_hits: DataFrame) -> DataFrame:
    node_expr = "struct(IF(category IS NULL, page, NULL) AS page, category) AS stop"
    bidirectional_pairs = (
        "stack(2, source.page, target.category, target.page, source.category)"
    )
    return (
        moves(labelled_hits.selectExpr("*", node_expr), "stop")
        .selectExpr(f"{bidirectional_pairs} AS (page, category)")
        .filter("page IS NOT NULL AND category IS NOT NULL")
        .groupBy("page", "category")
        .agg(*columns("count(*) AS moves"))
        .selectExpr(
            "page",
            "category",
            f"moves / (sum(moves) OVER (PARTITION BY page) + {_TRANSITION_SMOOTHING}) AS weight",
        )
    )

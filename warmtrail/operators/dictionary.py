"""Parse the page-to-category dictionary, derive it from histories, and look up page categories.

A dictionary is a DataFrame with one row per ``page`` and its ``category``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from warmtrail.functions.parsing import parse_integer
from warmtrail.functions.scores import format_dictionary_line, parse_line_key
from warmtrail.functions.sql import columns
from warmtrail.operators.joins import lookup_join

_SECOND_FIELD = "get(split(line, ';', 3), 1)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``page`` and ``category`` to ``page;category`` lines. A bad line has no category."""
    return lines.selectExpr(
        "*",
        f"{parse_line_key('line')} AS page",
        f"{parse_integer(_SECOND_FIELD)} AS category",
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose second field is not an integer, with a ``reason``."""
    reason = "IF(contains(line, ';'), 'bad_category', 'no_category')"
    rejected = parse_lines(lines).filter("category IS NULL")
    return rejected.selectExpr("* EXCEPT (page, category)", f"{reason} AS reason")


def load_dictionary(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Map each page to the category of its last valid line, ordered by ``position``.

    ``line_count`` is the number of valid lines for the page. If the lines belong to several
    dictionaries, ``per`` lists the columns that identify each one.
    """
    return (
        parse_lines(lines)
        .filter("category IS NOT NULL")
        .groupBy(*per, "page")
        .agg(
            *columns("max_by(category, position) AS category", "count(*) AS line_count")
        )
    )


def with_category(
    views: DataFrame,
    dictionary: DataFrame,
    per: Sequence[str] = (),
    strict: bool = False,
    sample_by: str | None = None,
) -> DataFrame:
    """Add the ``category`` of each row's ``page``, or null if it is not in the dictionary.

    With ``strict``, evaluating the category of an unmatched row raises an error naming the page.
    ``sample_by`` applies when the dictionary is too large to broadcast; see :func:`.joins.join_one`.
    """
    join_keys = [*per, "page"]
    labelled = lookup_join(
        views,
        dictionary.selectExpr(*join_keys, "category"),
        join_keys,
        sample_by=sample_by,
    )
    if not strict:
        return labelled
    error_expr = (
        "raise_error(concat('page not in the dictionary: ', coalesce(page, 'null')))"
    )
    return labelled.withColumn("category", expr(f"coalesce(category, {error_expr})"))


def client_page_categories(views: DataFrame) -> DataFrame:
    """Return each client's distinct (page, embedded category) pairs, numbered by first appearance.

    Each window partition is bounded: it holds one client's pairs, which come from a single cell.
    """
    first_seen = views.groupBy("client_id", "page", "category_id").agg(
        *columns("min(shiftleft(bigint(visit_pos), 32) + view_pos) AS first_seen")
    )
    return first_seen.selectExpr(
        "* EXCEPT (first_seen)",
        "row_number() OVER (PARTITION BY client_id ORDER BY first_seen) - 1 AS pair_pos",
    )


def page_categories(views: DataFrame) -> DataFrame:
    """Return the distinct (page, embedded category) pairs. A page can have several categories."""
    return views.selectExpr("page", "category_id AS category").distinct()


def with_dictionary_line(pairs: DataFrame) -> DataFrame:
    """Add each pair's formatted ``line``, which is null if the page cannot be serialized."""
    return pairs.selectExpr(
        "*", f"{format_dictionary_line('page', 'category')} AS line"
    )


def find_unwritable_pages(formatted: DataFrame) -> DataFrame:
    """Return the pairs with a null line from :func:`with_dictionary_line`, with a ``reason``."""
    return formatted.filter("line IS NULL").selectExpr(
        "page", "category", "'unwritable_page' AS reason"
    )


def extend_dictionary(dictionary: DataFrame, views: DataFrame) -> DataFrame:
    """Keep existing entries, and add each missing viewed page with its largest embedded category.

    ``origin`` is ``kept`` or ``added``.
    """
    existing = dictionary.selectExpr("page", "category AS listed")
    viewed = views.groupBy("page").agg(*columns("max(category_id) AS embedded"))
    return existing.join(viewed, "page", "full").selectExpr(
        "page",
        "coalesce(listed, embedded) AS category",
        "IF(listed IS NULL, 'added', 'kept') AS origin",
    )

"""Parse score lines into typed vectors."""

from pyspark.sql import DataFrame

from warmtrail.functions.scores import is_score_line, parse_line_key, parse_line_vector
from warmtrail.functions.sql import columns
from warmtrail.parameters import CATEGORY_COUNT


def parse_score_lines(
    lines: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Add ``is_good`` to each ``line``, and parse ``client_id`` and ``features`` from valid ones."""
    vector_size = category_count + 1
    return lines.selectExpr(
        "*", f"{is_score_line('line', vector_size)} AS is_good"
    ).selectExpr(
        "*",
        f"IF(is_good, {parse_line_key('line')}, NULL) AS client_id",
        f"IF(is_good, {parse_line_vector('line', vector_size)}, NULL) AS features",
    )


def get_latest_vectors(
    lines: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Return ``client_id, features`` from each client's last valid line, by ``position``.

    Lines are shuffled as text, which is half the size of the parsed doubles, and are only parsed
    after deduplication.
    """
    vector_size = category_count + 1
    return (
        lines.filter(is_score_line("line", vector_size))
        .selectExpr(f"{parse_line_key('line')} AS client_id", "line", "position")
        .groupBy("client_id")
        .agg(
            *columns(
                f"{parse_line_vector('max_by(line, position)', vector_size)} AS features"
            )
        )
    )

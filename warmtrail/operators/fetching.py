"""Point-in-time lookups of client cells."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail import schemas
from warmtrail.functions.sql import columns
from warmtrail.operators.cells import CELL_KEY, VERSION_KEY
from warmtrail.operators.joins import lookup_join
from warmtrail.operators.versions import HOUR_MILLIS, deduplicate_versions
from warmtrail.sources.scratch import as_table

# The highest version visible to a request.
_MAX_VERSION_EXPR = f"IF(before IS NULL, {2**63 - 1}, try_subtract(before, 1)) AS until"
_AS_OF_KEY = ("row_key", "until")
_CELL_KEY_SQL = ", ".join(CELL_KEY)


class FetchResult(NamedTuple):
    """The result of :func:`fetch_cells`.

    Attributes:
        cells: The request columns, plus ``family, qualifier, value, version`` per matching cell.
        unanswered: The requests with no matching cell.
    """

    cells: DataFrame
    unanswered: DataFrame


def fetch_cells(
    cells: DataFrame, requests: DataFrame, bucket_width: int = HOUR_MILLIS
) -> FetchResult:
    """Return the latest cells for each request's ``client_id`` strictly ``before`` a version.

    A null ``before`` selects the current cells, and a null ``client_id`` matches nothing. Duplicate
    requests each get a result. Values are returned as stored, so a newer null overrides older text.

    Requests are never joined to all versions of their client. The as-of versions are resolved from
    keys alone in a time-ordered scan, and only their values are then read and shuffled.
    """
    schemas.require_columns(requests, schemas.REQUESTS)
    keyed = requests.selectExpr(
        "client_id AS row_key", _MAX_VERSION_EXPR, "struct(*) AS request"
    )
    cutoffs = as_table(keyed.select(*_AS_OF_KEY).dropna().distinct(), "moments")
    as_of_versions = as_table(
        _get_versions_as_of(cells, cutoffs, bucket_width), "winning-versions"
    )
    as_of_cells = lookup_join(
        cells, as_of_versions.select(*VERSION_KEY).distinct(), VERSION_KEY, "semi"
    )
    values = as_table(deduplicate_versions(as_of_cells), "winning-values")

    matched = lookup_join(
        lookup_join(keyed, as_of_versions, _AS_OF_KEY, "inner"),
        values,
        VERSION_KEY,
        "inner",
    )
    unmatched = lookup_join(
        keyed, as_of_versions.select(*_AS_OF_KEY).distinct(), _AS_OF_KEY, "anti"
    )
    return FetchResult(
        matched.select("request.*", "family", "qualifier", "value", "version"),
        unmatched.select("request.*"),
    )


def _get_versions_as_of(
    cells: DataFrame, cutoffs: DataFrame, bucket_width: int
) -> DataFrame:
    """Return each cell's highest ``version`` at or before each of its client's ``until`` cutoffs.

    Versions and cutoffs are bucketed by time, so a frequently updated and requested cell is spread
    over many tasks. The latest version from earlier buckets is carried forward into each bucket.
    """
    cell_keys = as_table(cells.select(*CELL_KEY).distinct(), "cell-names")
    probes = lookup_join(cutoffs, cell_keys, ["row_key"], "inner")
    timeline = (
        cells.select(*VERSION_KEY)
        .distinct()
        .unionByName(probes, allowMissingColumns=True)
        .selectExpr("*", f"coalesce(version, until) DIV {bucket_width} AS slice")
    )
    preceding_frame = "ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carried_versions = (
        timeline.groupBy(*CELL_KEY, "slice")
        .agg(*columns("max(version) AS latest", "count(until) AS probes"))
        .selectExpr(
            "*",
            f"max(latest) OVER (PARTITION BY {_CELL_KEY_SQL} {preceding_frame}) AS version",
        )
        .filter("probes > 0 AND version IS NOT NULL")
        .drop("latest", "probes")
    )
    # The default RANGE frame includes ties, so a version equal to `until` is included.
    running_window = (
        f"OVER (PARTITION BY {_CELL_KEY_SQL}, slice ORDER BY coalesce(version, until))"
    )
    return (
        timeline.unionByName(carried_versions, allowMissingColumns=True)
        .selectExpr(*CELL_KEY, "until", f"max(version) {running_window} AS version")
        .filter("until IS NOT NULL AND version IS NOT NULL")
    )

"""Find the rows that belong to a list of clients, across tables that identify them differently.

``clients`` is always a table of distinct, non-null ``client_id`` values, of any size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail.formats import CATCH_ALL_CLIENT, VALID_CELL
from warmtrail.functions.parsing import parse_flag
from warmtrail.functions.sql import Sql, columns, identifier, literal
from warmtrail.operators.cells import from_cells, is_cell
from warmtrail.operators.hits import attribute_anonymous_hits
from warmtrail.operators.joins import lookup_join, estimate_broadcast_bytes
from warmtrail.sources.scratch import as_table


class OwnershipRule(NamedTuple):
    """A rule that matches rows to the clients that own them.

    Attributes:
        key: A SQL expression that computes a row's join key.
        owners: ``_claimed, client_id`` pairs that map key values to their clients.
        values: The distinct ``_claimed`` values, with ``_is_claimed`` set to true.
        value_bytes: The measured size of ``values``.
    """

    key: Sql
    owners: DataFrame
    values: DataFrame
    value_bytes: int


class ErasureDigest(NamedTuple):
    """Matched and unmatched row counts, and an order-independent checksum of the unmatched rows."""

    claimed: int
    others: int
    checksum: int


def find_invalid_clients(cells: DataFrame) -> DataFrame:
    """Return clients currently flagged invalid, readable or not, excluding the catch-all client."""
    flags = from_cells(cells.filter(is_cell(VALID_CELL)), "client_id", [VALID_CELL])
    not_catch_all = f"client_id != {literal(CATCH_ALL_CLIENT)}"
    return flags.filter(f"NOT {parse_flag('is_valid')} AND {not_catch_all}").select(
        "client_id"
    )


def build_client_id_rule(clients: DataFrame) -> OwnershipRule:
    """Build a rule that matches rows by exact ``client_id``."""
    return _build_rule(
        "client_id", clients.selectExpr("client_id AS _claimed", "client_id")
    )


def build_anonymous_hit_rule(clients: DataFrame, hits: DataFrame) -> OwnershipRule:
    """Build a rule that matches anonymous hits attributed to the clients by cookie.

    Attribution covers only the cookies these clients have used, but includes all hits on them.
    """
    client_hits = lookup_join(
        hits.select("client_id", "cookie"), clients, ["client_id"], "semi"
    )
    cookies = as_table(
        client_hits.filter("cookie != ''").select("cookie").distinct(), "erased-cookies"
    )
    projected_hits = hits.select("hit_id", "client_id", "cookie", "hit_time")
    cookie_hits = as_table(
        lookup_join(projected_hits, cookies, ["cookie"], "semi"), "traced-hits"
    )
    owners = lookup_join(
        attribute_anonymous_hits(cookie_hits), clients, ["client_id"], "semi"
    )
    return _build_rule(
        "hit_id",
        as_table(owners.selectExpr("hit_id AS _claimed", "client_id"), "claim"),
    )


def build_line_prefix_rule(clients: DataFrame, lines: DataFrame) -> OwnershipRule:
    """Build a rule that matches lines starting with a client's id followed by ``;``.

    Ids may themselves contain ``;``, so the join key is a prefix with the maximum number of fields
    in any id, and a line can match several clients.
    """
    max_fields = clients.selectExpr(
        "coalesce(max(size(split(client_id, ';'))), 1)"
    ).first()[0]
    prefix = f"left(line, length(substring_index(line, ';', {max_fields})) + 1)"
    candidates = (
        lines.selectExpr(f"{prefix} AS _claimed")
        .filter("contains(_claimed, ';')")
        .selectExpr(
            "*", "explode(sequence(1, size(split(_claimed, ';')) - 1)) AS fields"
        )
        .selectExpr("_claimed", "substring_index(_claimed, ';', fields) AS client_id")
    )
    owners = lookup_join(candidates, clients, ["client_id"], "semi").distinct()
    return _build_rule(prefix, as_table(owners, "claim"))


def unclaimed_rows(df: DataFrame, rules: Sequence[OwnershipRule]) -> DataFrame:
    """Return the rows that match no rule, preserving nulls and duplicates."""
    unmatched = _with_match_markers(df, rules).filter(_is_unmatched(rules))
    return unmatched.select(*map(identifier, df.columns))


def tally(df: DataFrame, rules: Sequence[OwnershipRule]) -> DataFrame:
    """Compute row counts per matched key and a checksum of the unmatched rows in one pass."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(identifier, df.columns)
    )
    checksum = f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))) AS checksum"
    grouped = _with_match_markers(df, rules).groupBy(*_marker_columns(rules))
    return grouped.agg(*columns("count(*) AS row_count", checksum))


def digest(summary: DataFrame, rules: Sequence[OwnershipRule]) -> ErasureDigest:
    """Reduce a :func:`tally` result to three totals used to verify a copy against its source."""
    is_unmatched = _is_unmatched(rules)
    totals = summary.selectExpr(
        f"sum(row_count) FILTER (WHERE NOT {is_unmatched})",
        f"sum(row_count) FILTER (WHERE {is_unmatched})",
        f"sum(checksum) FILTER (WHERE {is_unmatched})",
    )
    return ErasureDigest(*(int(total or 0) for total in totals.first()))


def count_matched_rows(summary: DataFrame, rules: Sequence[OwnershipRule]) -> DataFrame:
    """Return partial ``client_id, removed_rows`` counts from :func:`tally`, to sum per client."""

    def count_for_rule(rule: OwnershipRule, marker: str) -> DataFrame:
        key_counts = summary.selectExpr(
            f"{marker} AS _claimed", "row_count AS removed_rows"
        )
        return key_counts.join(rule.owners, "_claimed").select(
            "client_id", "removed_rows"
        )

    return reduce(
        DataFrame.unionByName, map(count_for_rule, rules, _marker_columns(rules))
    )


def _build_rule(key: Sql, owners: DataFrame) -> OwnershipRule:
    values = owners.select("_claimed").distinct().selectExpr("*", "true AS _is_claimed")
    return OwnershipRule(key, owners, values, estimate_broadcast_bytes(values))


def _marker_columns(rules: Sequence[OwnershipRule]) -> list[str]:
    return [f"_claim_{index}" for index in range(len(rules))]


def _is_unmatched(rules: Sequence[OwnershipRule]) -> Sql:
    return f"({' AND '.join(f'{marker} IS NULL' for marker in _marker_columns(rules))})"


def _with_match_markers(df: DataFrame, rules: Sequence[OwnershipRule]) -> DataFrame:
    """Add a marker column per rule, containing the matched key value or null."""
    for rule, marker in zip(rules, _marker_columns(rules)):
        keyed = df.selectExpr("*", f"{rule.key} AS _claimed")
        df = lookup_join(
            keyed, rule.values, ["_claimed"], "left", rule.value_bytes
        ).selectExpr(
            "* EXCEPT (_claimed, _is_claimed)",
            f"IF(_is_claimed, _claimed, NULL) AS {marker}",
        )
    return df

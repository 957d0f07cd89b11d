"""Exact Jaccard set similarity self-join using vertical partitioning.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
Shingles are sorted into a *global order* by ascending frequency and range-partitioned into
*fragments*. A *segment* is the part of a set within one fragment. Segment overlaps are computed per
fragment and then summed for each pair, so full sets are never compared directly.

Candidate pairs are pruned by three filters, none of which produces false negatives. The prefix
filter requires a shared shingle early in the global order (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). The positional filter requires enough shingles after it in both
sets. The bitmap filter requires a small Hamming distance between the sets' bitmaps (Sandes et al.,
"Bitmap Filter", 2020).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.operators.graphs import connected_components
from warmtrail.operators.joins import join_one, lookup_join
from warmtrail.sources.scratch import as_table

_BITMAP_WORDS = 4
BITMAP_COLUMNS = [f"bits_{word}" for word in range(_BITMAP_WORDS)]

_POSTING_COLUMNS = ["set_id", "size", "place", *BITMAP_COLUMNS]
_PIVOT_GROWTH = 64


@dataclass(frozen=True)
class OrderedSets:
    """Sets with globally ordered shingles, prepared for a similarity join at ``threshold``.

    Attributes:
        table: ``set_id, size``, the bitmap columns, the sorted ``shingles``, and the segment
            boundaries in ``cuts``.
    """

    table: DataFrame
    threshold: Fraction
    fragment_count: int

    def links(self) -> DataFrame:
        """Return ``left_id, right_id, overlap, union_size`` per similar pair, smaller id first."""
        postings = as_table(self._postings(), "postings")
        return self._similar(self._candidates(postings, postings, "set_id"))

    def components(self) -> DataFrame:
        """Return ``set_id, root``, where ``root`` is the smallest id in the connected component.

        Roots themselves are omitted. Pairs already known to be connected are not compared.

        A *bucket* contains the sets with a posting for the same shingle. They are first compared
        only with the bucket's most central set, which connects a cluster of near duplicates in a
        linear number of comparisons. Later iterations sample increasingly many pivots from outside
        the bucket's largest component and compare them with the remaining sets, until no bucket
        spans multiple components.
        """
        postings = as_table(
            self._postings().selectExpr("*", "set_id AS root"), "postings"
        )
        roots = postings.select("set_id", "root").filter("false")
        pivot_count = 0
        while not (
            flagged := as_table(self._with_pivots(postings, pivot_count), "pivots")
        ).isEmpty():
            matches = self._similar(
                self._candidates(flagged, flagged.filter("is_pivot"), "root")
            )
            edges = (
                matches.select("right_id", "left_id")
                .union(roots)
                .toDF("node", "parent")
            )
            roots = connected_components(edges).toDF("set_id", "root")
            remaining = lookup_join(
                flagged.filter("NOT is_pivot").drop("root"), roots, ["set_id"]
            )
            root_expr = "coalesce(root, set_id) AS root"
            postings = as_table(
                remaining.selectExpr("shingle", *_POSTING_COLUMNS, root_expr),
                "postings",
            )
            pivot_count = max(pivot_count, 1) * _PIVOT_GROWTH
        return roots

    def partial_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return the overlap of each ``left_id, right_id`` pair per ``fragment`` as ``part``."""
        set_ids = pairs.selectExpr(
            "explode(array(left_id, right_id)) AS set_id"
        ).distinct()
        explode_fragments = (
            f"explode(sequence(0, {self.fragment_count - 1})) AS fragment"
        )
        segment_expr = (
            "slice(shingles, cuts[fragment] + 1, cuts[fragment + 1] - cuts[fragment])"
        )
        segments = (
            lookup_join(self.table, set_ids, ["set_id"], "semi")
            .selectExpr("*", explode_fragments)
            .selectExpr("set_id", "fragment", segment_expr)
        )
        segment_pairs = pairs.selectExpr("*", explode_fragments)
        for side in ("left", "right"):
            side_segments = segments.toDF(f"{side}_id", "fragment", f"{side}_segment")
            segment_pairs = join_one(
                segment_pairs, side_segments, [f"{side}_id", "fragment"]
            )
        overlap_expr = "size(array_intersect(left_segment, right_segment)) AS part"
        return segment_pairs.selectExpr(*pairs.columns, "fragment", overlap_expr)

    def _similar(self, pairs: DataFrame) -> DataFrame:
        fragment_overlaps = self.partial_overlaps(as_table(pairs, "candidates"))
        overlaps = fragment_overlaps.groupBy(*pairs.columns).agg(
            *columns("sum(part) AS overlap")
        )
        return overlaps.filter(self._suffices("overlap", "sizes")).selectExpr(
            "left_id", "right_id", "overlap", "sizes - overlap AS union_size"
        )

    def _suffices(self, overlap: Sql, size_sum: Sql) -> Sql:
        """Build the Jaccard threshold predicate from two sets' overlap and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"

    def _postings(self) -> DataFrame:
        """Return one posting per shingle in each set's prefix, with its position as ``place``.

        The prefix length is one more than the number of shingles a similar set can be missing.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix = f"slice(shingles, 1, int(size * {denominator - numerator} DIV {denominator}) + 1)"
        explode_prefix = f"posexplode({prefix}) AS (place, shingle)"
        return self.table.selectExpr("* EXCEPT (shingles, cuts)", explode_prefix)

    def _candidates(
        self, postings: DataFrame, pivots: DataFrame, group_col: str
    ) -> DataFrame:
        """Return candidate posting-pivot pairs that share a bucket and differ in ``group_col``."""
        column_names = dict.fromkeys([*_POSTING_COLUMNS, group_col])
        renamed = pivots.selectExpr(
            "shingle", *(f"{name} AS pivot_{name}" for name in column_names)
        )
        hamming_distance = " + ".join(
            f"bit_count({word} ^ pivot_{word})" for word in BITMAP_COLUMNS
        )
        max_overlap = f"least(size - place, pivot_size - pivot_place, (sizes - ({hamming_distance})) DIV 2)"
        return (
            join_one(postings, renamed, ["shingle"])
            .selectExpr("*", "size + pivot_size AS sizes")
            .filter(
                f"{group_col} != pivot_{group_col} AND {self._suffices(max_overlap, 'sizes')}"
            )
            .selectExpr(
                "least(set_id, pivot_set_id) AS left_id",
                "greatest(set_id, pivot_set_id) AS right_id",
                "sizes",
            )
            .distinct()
        )

    def _with_pivots(self, postings: DataFrame, pivot_count: int) -> DataFrame:
        """Keep postings that may merge components and flag about ``pivot_count`` pivots per bucket."""
        component_stats = postings.groupBy("shingle", "root").agg(
            *columns(
                "count(*) AS count",
                "min(size) AS size",
                "min(struct(place, set_id)) AS top",
            )
        )
        buckets = component_stats.groupBy("shingle").agg(
            *columns(
                "sum(count) - max(count) AS outsiders",
                "max(struct(count, root)).root AS largest",
                "min(top).set_id AS central",
                "min(size) AS least_size",
            )
        )
        unresolved_buckets = as_table(buckets.filter("outsiders > 0"), "buckets")
        is_sampled = f"root != largest AND pmod(xxhash64(set_id, {pivot_count}), outsiders) < {pivot_count}"
        return (
            lookup_join(postings, unresolved_buckets, ["shingle"], "inner")
            .filter(self._suffices("size - place", "size + least_size"))
            .selectExpr(
                *postings.columns, f"set_id = central OR {is_sampled} AS is_pivot"
            )
        )


def order_sets(
    sets: DataFrame, threshold: Fraction, fragment_count: int
) -> OrderedSets:
    """Sort each set's shingles into the global order and compute its segment boundaries.

    Expects distinct sets with ``set_id``, ``shingles`` and the bitmap from :func:`build_bitmap`.
    Shingles are ranked by the number of sets containing them, then by hash, and split into
    fragments of roughly equal size.
    """
    exploded = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    counts = (
        exploded.groupBy("shingle")
        .agg(*columns("count(*) AS holders"))
        .filter("holders > 1")
    )
    counts = as_table(counts, "shingle-counts")
    rank = "coalesce(holders, 1) + shingle / pow(2, 64)"
    probabilities = [index / fragment_count for index in range(fragment_count)]
    boundaries = counts.selectExpr(f"{rank} AS rank").approxQuantile(
        "rank", probabilities, 0.01
    )[1:]
    offsets = [
        "0",
        *(f"count_if({rank} < {literal(boundary)})" for boundary in boundaries),
        "count(*)",
    ]
    ordered = (
        join_one(exploded, counts, ["shingle"], "left")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            *columns(
                "count(*) AS size",
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles",
                f"CAST(array({', '.join(offsets)}) AS array<int>) AS cuts",
            )
        )
    )
    table = as_table(ordered.join(sets.drop("shingles"), "set_id"), "ordered-sets")
    return OrderedSets(table, threshold, len(boundaries) + 1)


def build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """
    bit_count = 64 * _BITMAP_WORDS
    flip_counts = np.bincount(
        (shingles % bit_count).astype(np.int64), minlength=bit_count
    )
    return np.packbits(flip_counts % 2).view(np.int64)

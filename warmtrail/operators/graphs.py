"""Connected components and PageRank on edge tables."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.joins import join_one, prepare_lookup_join
from warmtrail.sources.scratch import as_table, checkpoint

# ID of the virtual hub node used by PageRank; real node IDs start at 0.
_HUB_NODE_ID = "-1L"
_BYTES_PER_RANK = 64
_STEPS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``node, root``, mapping each non-root node to the smallest node in its component.

    ``edges`` has ``node`` and ``parent``, both strings or both integers, with ``parent < node``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in path length.
    Before each iteration, tasks locally contract about ``chunk_edges`` edges each, which
    eliminates most iterations.
    """
    contract_edges = partial(_contract_partition_edges, chunk_edges=chunk_edges)
    while True:
        edges = as_table(edges.select("node", "parent").distinct(), "edges")
        chunks = edges.coalesce(edges.count() // chunk_edges + 1)
        edges = as_table(chunks.mapInArrow(contract_edges, edges.schema), "stars")
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(checkpoint(_large_star(edges)))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges with in-memory union-find and return each node's smallest connected node."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, rank`` from fixed-iteration weighted PageRank with uniform initial ranks.

    Args:
        nodes: One row per ``node``.
        edges: One row per ``source`` and ``target``, with its ``weight``. A dangling node (one
            with no outgoing edges) distributes its rank uniformly across all nodes.
    """
    edges = checkpoint(edges)
    out_weights = edges.groupBy("source").agg(*columns("sum(weight) AS total"))
    indexed_nodes = checkpoint(
        nodes.join(
            out_weights, nodes["node"] == out_weights["source"], "left"
        ).selectExpr("node", "monotonically_increasing_id() AS id", "total")
    )
    node_count = max(indexed_nodes.count(), 1)
    transitions = checkpoint(
        _build_transition_edges(indexed_nodes, edges, node_count, damping)
    )

    join_transitions = prepare_lookup_join(
        transitions, ["id"], "inner", node_count * _BYTES_PER_RANK
    )
    ranks = transitions.filter(f"id = {_HUB_NODE_ID}").selectExpr(
        "target AS id", "share AS rank"
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            join_transitions(ranks)
            .selectExpr("target AS id", "share * rank AS flow")
            .groupBy("id")
            .agg(*columns("sum(flow) AS rank"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return indexed_nodes.join(ranks, "id").select("node", "rank")


def _build_transition_edges(
    indexed_nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return ``id, target, share``: the fraction of rank sent along each edge per iteration.

    A virtual hub node links to every node and holds the rank to be distributed uniformly
    (teleportation and dangling nodes). It is updated in the same iteration as the nodes that
    contribute that rank, so each iteration is one join and sum, with no global total to collect.
    """
    sources = indexed_nodes.selectExpr("node AS source", "id", "total")
    targets = indexed_nodes.selectExpr(
        "node AS target",
        "id AS target_id",
        f"IF(total IS NULL, 1D, 1 - {literal(damping)}) AS spread",
    )
    direct_edges = join_one(
        join_one(edges, sources, ["source"]), targets, ["target"]
    ).selectExpr(
        "id", "target_id", "spread", f"{literal(damping)} * weight / total AS share"
    )
    hub_edges = targets.selectExpr(
        _HUB_NODE_ID, "target_id", "spread", literal(1 / node_count)
    )
    return (
        direct_edges.union(hub_edges)
        .selectExpr(
            "id",
            f"stack(2, target_id, share, {_HUB_NODE_ID}, share * spread) AS (target, share)",
        )
        .groupBy("id", "target")
        .agg(*columns("sum(share) AS share"))
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*columns("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest neighbour."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_one(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    return join_one(edges, _find_min_parents(edges), ["node"]).selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each child appears in exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(parent, node)) AS (is_child, end)")
    node_flags = endpoints.groupBy("end").agg(
        *columns("max(is_child) = 1 AND count(*) > 1 AS is_loose")
    )
    return node_flags.filter("is_loose").isEmpty()


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= chunk_edges:
            yield _to_star_edges(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(pa.Table.from_batches(chunk))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so each non-root node points directly to the smallest node in its component."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks).unique().sort()
    )
    left, right = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "parent")
    )
    roots = union_components(np.arange(len(nodes)), left, right)
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )

"""Graph algorithms over an edge table with the `bigint` columns `src` and `dst`.

To handle skew, they use only partial (map-side) aggregation and joins that Spark can split, so a
high-degree node's edges never end up in a single task. None of them has a depth limit.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from repocatalog.functions.sql import columns
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

# The number of edges that a task merges in memory at a time.
EDGES_PER_CHUNK = 1_000_000

_HOPS_PER_CHECKPOINT = 5


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` that is connected to another with the minimum node ID of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains. Between
    steps, each task merges the components within its own partition.
    """
    merge = partial(merge_locally, edges_per_chunk=edges_per_chunk)
    for step in cycle((_large_star, _small_star)):
        distinct_edges = edges.filter("src != dst").select("src", "dst").distinct()
        # From here on, every edge points from the higher node ID to the lower.
        oriented_edges = checkpoint(
            distinct_edges.mapInArrow(merge, "src bigint, dst bigint")
        ).rows
        neighbours = (
            oriented_edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
            .groupBy("node")
            .agg(*columns(lowest="least(node, min(other))", highest="max(other)"))
        )
        nodes = checkpoint(
            neighbours, unsettled="count_if(lowest < node AND highest != lowest)"
        )
        if not nodes.measures["unsettled"]:
            return nodes.lookup.selectExpr("node", "lowest AS component")
        edges = step(oriented_edges, nodes.lookup)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return edges.join(nodes, expr("dst = node")).selectExpr("src", "lowest AS dst")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    edge_exprs = ("if(dst = lowest, src, dst) AS src", "lowest AS dst")
    return edges.join(nodes, expr("src = node")).selectExpr(*edge_exprs)


def merge_locally(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int = EDGES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to at most one edge per node and chunk, preserving connectivity."""
    return map(_contract_to_stars, _iter_edge_chunks(batches, edges_per_chunk))


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= chunk_size:
            yield buffer[:, :chunk_size]
            buffer = buffer[:, chunk_size:]
    yield buffer


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Use union-find to link each node directly to the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[root][is_leaf]})


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the `distance` from it.

    Ties go to the lowest source ID. `sources` must have a `node` column, and source nodes must
    have no incoming edges.
    """

    def relax_edges(distances: DataFrame) -> DataFrame:
        nearest = expr("min(struct(distance + length AS distance, source)) AS best")
        return (
            _send_messages(paths.lookup, distances)
            .agg(nearest)
            .select("node", "best.*")
        )

    paths = checkpoint(edges.selectExpr("src", "dst", "1L AS length"))
    visited = sources.selectExpr("node", "0L AS distance", "node AS source")
    while True:
        candidates = _collect_hop_states(visited, relax_edges).unionByName(
            visited.selectExpr("*", "0 AS hop")
        )
        nearest = candidates.groupBy("node").agg(
            expr("min(struct(distance, source, hop)) AS best")
        )
        state = checkpoint(nearest.select("node", "best.*"), last_gain="max(hop)")
        if state.measures["last_gain"] != _HOPS_PER_CHECKPOINT:
            return state.lookup.drop("hop")
        visited = state.rows.drop("hop")
        paths = checkpoint(_compress_paths(paths.rows, longest=paths.n_rows))


def _compress_paths(paths: DataFrame, longest: int) -> DataFrame:
    """Extend each path backwards if its start node has in-degree 1, halving chain depth."""
    incoming = paths.groupBy("dst").agg(
        *columns(n_ways="count(*)", earlier="min(src)", extra="min(length)")
    )
    # A path longer than the edge count must be looping through a cycle.
    predecessors = incoming.filter(
        f"n_ways = 1 AND extra < {longest}"
    ).withColumnRenamed("dst", "src")
    return join_aggregate(paths, predecessors, "src", "left").selectExpr(
        "coalesce(earlier, src) AS src", "dst", "length + coalesce(extra, 0) AS length"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` per `node` for a fixed number of iterations over distinct edges.

    In each iteration, every node receives the same base score, which includes the mass of dangling
    nodes. Scores are linear in these base scores, so it is enough to propagate one unit of mass
    per node and weight the results afterwards. This avoids waiting for a global aggregation in
    each iteration, and nodes that no longer receive mass drop out of the computation.
    """

    def propagate(mass: DataFrame) -> DataFrame:
        return _send_messages(transitions.lookup, mass).agg(
            expr("sum(mass * share) AS mass")
        )

    src_weights = edges.groupBy("src").agg(expr(f"{damping}D / count(*) AS share"))
    transitions = checkpoint(join_aggregate(edges, src_weights, "src"))
    nodes = checkpoint(
        transitions.rows.selectExpr("stack(2, src, dst) AS node").distinct()
    )

    frontier = nodes.rows.selectExpr("node", "1D AS mass")
    flows, totals = [frontier.selectExpr("*", "0 AS hop")], [float(nodes.n_rows)]
    while len(totals) <= iterations and totals[-1]:
        n_hops = min(_HOPS_PER_CHECKPOINT, iterations + 1 - len(totals))
        sum_exprs = {
            f"total_{n}": f"sum(if(hop = {n}, mass, 0))" for n in range(1, n_hops + 1)
        }
        flow = checkpoint(_collect_hop_states(frontier, propagate, n_hops), **sum_exprs)
        flows.append(
            flow.rows.selectExpr("node", "mass", f"hop + {len(totals) - 1} AS hop")
        )
        totals += [flow.measures[name] or 0.0 for name in sum_exprs]
        frontier = flow.rows.filter(f"hop = {n_hops}").drop("hop")
        if not transitions.is_small:
            # A node that receives no mass in one hop receives none later, so prune its edges.
            transitions = checkpoint(
                transitions.rows.join(frontier, expr("src = node"), "left_semi")
            )

    # Each iteration's base score is chosen so that the scores sum to one. Stored newest first.
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * total for base, total in zip(base_scores, totals[1:])
        )
        base_scores.insert(0, (1 - propagated_mass) / max(nodes.n_rows, 1))
    weights = f"array({', '.join(f'{base!r}D' for base in base_scores)})"
    score = expr(f"sum(mass * {weights}[hop]) AS score")
    return reduce(DataFrame.unionByName, flows).groupBy("node").agg(score)


def _send_messages(edges: DataFrame, states: DataFrame) -> GroupedData:
    """Send each node's state along its outgoing edges and group by the receiving `node`."""
    outgoing = edges.withColumnRenamed("src", "node")
    return join_aggregate(outgoing, states, "node").groupBy(*columns(node="dst"))


def _collect_hop_states(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_hops: int = _HOPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply `step` `n_hops` times and union the resulting states, numbered by the `hop` column."""
    states = []
    for hop in range(1, n_hops + 1):
        state = step(state)
        states.append(state.selectExpr("*", f"{hop} AS hop"))
    return reduce(DataFrame.unionByName, states)

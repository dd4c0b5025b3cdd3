"""Connected components and PageRank on undirected graphs held in DataFrames."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, min_by

from searoom.operators import kernels
from searoom.sources.scratch import RollingTable, materialize

EDGES_PER_SHARD = 100_000
_CONVERGENCE_CHECK_INTERVAL = 5
# Divided by 1 - damping, each of the two terms bounds every node's relative error. The second
# bound is tighter when high-degree nodes have the largest residuals.
_RELATIVE_RESIDUAL_SQL = "least(max(residual), max(residual / degree) * max(degree / greatest(checked, 1e-9)))"


def connected_components(edges: DataFrame, gather_by: str = "graph") -> DataFrame:
    """Compute the connected components of multiple graphs at once.

    ``edges`` has the bigint columns ``graph``, ``src`` and ``dst`` and is read twice. The result
    has ``graph``, ``node`` and ``component``. Two nodes of a graph share a ``component`` if and
    only if a path connects them.

    Each iteration finds the components within each batch of edges and contracts the graph to the
    merged nodes. The hash order is reseeded every iteration, so even a long path shrinks by a
    constant factor each time, and a graph that fits in a batch needs only one. Edges are
    partitioned by the column ``gather_by``; use ``src`` for a single large graph.
    """
    merge_table, label_table, edge_table = map(
        RollingTable, ("merged", "labels", "edges")
    )
    labels = mapping = label_table.replace(
        _merge_local_components(edges, gather_by, seed=0)
    )
    for iteration in count(1):
        contracted = _relabel(_relabel(edges, "src", mapping), "dst", mapping).filter(
            "src <> dst"
        )
        edges = edge_table.replace(contracted.distinct())
        if edges.isEmpty():
            return labels
        mapping = merge_table.replace(
            _merge_local_components(edges, gather_by, seed=iteration)
        )
        labels = label_table.replace(_relabel(labels, "component", mapping))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``. Completed components keep their label."""
    joined_df = df.join(
        mapping.toDF("graph", column, "_label"), ["graph", column], "left"
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _merge_local_components(edges: DataFrame, gather_by: str, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any one batch."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = [
                np.column_stack(
                    [batch[name].to_numpy() for name in ("graph", f"{end}_rank", end)]
                )
                for end in ("src", "dst")
            ]
            nodes, node_indices = np.unique(
                np.concatenate(endpoints), axis=0, return_inverse=True
            )
            roots = nodes[
                kernels.label_components(*node_indices.reshape(2, -1), len(nodes))
            ]
            columns = [nodes[:, 0], nodes[:, 2], roots[:, 1], roots[:, 2]]
            yield pa.record_batch(columns, names=["graph", "node", "rank", "lowest"])

    return (
        edges.hint("rebalance", gather_by)
        .sortWithinPartitions("graph", "src")
        .selectExpr(
            "*", *(f"xxhash64({end}, {seed}) AS {end}_rank" for end in ("src", "dst"))
        )
        .mapInArrow(label_batches, "graph long, node long, rank long, lowest long")
        .groupBy("graph", "node")
        .agg(min_by("lowest", "rank").alias("component"))
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return ``node``, ``degree`` and ``rank`` for distinct undirected edges ``src``, ``dst``.

    Iteration stops when the residuals guarantee every rank is within the relative ``tolerance``.
    An undirected graph has real eigenvalues, so Chebyshev acceleration converges in about a third
    of the usual iterations.
    """
    arcs = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, target)")
    degrees = materialize(
        arcs.groupBy("node").agg(expr("count(*) AS degree")), "degrees"
    )
    # Shard the arcs of high-degree nodes to avoid skew. A self-loop carries each node's state into
    # the next iteration.
    n_shards = f"ceil(degree / {links_per_shard})"
    sharded_arcs = arcs.join(degrees, "node").selectExpr(
        "node",
        f"pmod(xxhash64(target), {n_shards}) AS shard",
        "target",
        "false AS is_own",
    )
    arcs = materialize(
        sharded_arcs.union(degrees.selectExpr("node", "0L", "node", "true")), "arcs"
    )

    # Ranks are scaled to a mean of 1 until the end. "checked" is the previous iteration's rank.
    ranks = degrees.selectExpr("node", "degree", "1D AS rank", "1D AS checked")
    inflow = expr(
        f"{1 - damping}D + {damping}D * sum(if(is_own, 0, rank / degree)) AS inflow"
    )
    node_state = [
        expr(f"max({name}) FILTER (WHERE is_own) AS own_{name}")
        for name in ("degree", "rank", "checked")
    ]
    rank_table = RollingTable("ranks")
    for iteration, weight in enumerate(_chebyshev_weights(damping), start=1):
        ranks = (
            ranks.selectExpr("*", f"explode(sequence(0, {n_shards} - 1)) AS shard")
            .join(arcs, ["node", "shard"])
            .groupBy("target")
            .agg(inflow, *node_state)
            .selectExpr(
                "target AS node",
                "own_degree AS degree",
                f"own_checked + {weight}D * (inflow - own_checked) AS rank",
                "own_rank AS checked",
                "abs(inflow - own_rank) AS residual",
            )
        )
        if iteration % _CONVERGENCE_CHECK_INTERVAL == 0:
            ranks = rank_table.replace(ranks)
            n_nodes, residual = ranks.selectExpr(
                "count(*)", _RELATIVE_RESIDUAL_SQL
            ).first()
            if not n_nodes or residual <= tolerance * (1 - damping):
                return ranks.selectExpr(
                    "node", "degree", f"checked / {max(n_nodes, 1)} AS rank"
                )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev semi-iterative weights for eigenvalues within ``spectral_radius`` of 0."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * spectral_radius**2 / 4)
        yield weight

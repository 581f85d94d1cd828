"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected, so memory use does not grow with node degree. Each iteration
is checkpointed to shared storage, which truncates the lineage and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import aggregate_by
from matchmart.operators.joins import (
    keep_with_parent,
    lookup_optional,
    lookup_required,
    lookup_by_roles,
)
from matchmart.operators.reshape import (
    derive_columns,
    union_column_values,
    unpivot_with_opponent,
)
from matchmart.sources.scratch import (
    RollingCheckpoint,
    CheckpointHistory,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node) and ``component_size``.

    ``edges`` is a two-column undirected edge list. Each iteration points every node at its
    lowest-hashed neighbour, follows two pointers, and merges nodes that reach the same leader. This
    removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = edges.toDF("a", "b")
    contractions = []
    for seed in count():
        directed_edges = unpivot_with_opponent(
            edges, {("node", "neighbour"): ("a", "b")}
        )
        node_key, neighbour_key = (
            f"struct(xxhash64({c}, {seed}), {c} AS node)" for c in ("node", "neighbour")
        )
        pointers = materialize(
            aggregate_by(
                directed_edges,
                ["node"],
                leader=f"min(least({node_key}, {neighbour_key})).node",
            )
        )
        contractions.append(_jump_pointers(pointers, pointers))
        contracted_edges = lookup_by_roles(
            edges, contractions[-1], "node", "leader", x="a", y="b"
        ).where("x <> y")
        edges, metrics = materialize_with_metrics(
            contracted_edges.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct(),
            links="count(*)",
        )
        if not metrics["links"]:
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _jump_pointers(contraction, labels)
    labels = materialize(labels)
    components = aggregate_by(
        labels, ["leader"], component="min(node)", component_size="count(*)"
    )
    return lookup_optional(labels, components, ["leader"]).drop("leader")


def _jump_pointers(pointers: DataFrame, next_pointers: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_pointers``, if any."""
    joined = lookup_by_roles(
        pointers, next_pointers, "node", "leader", further="leader"
    )
    return joined.selectExpr("node", "coalesce(further, leader) AS leader")


def pagerank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from (source, target, weight) edges.

    Runs exactly ``n_iterations`` from uniform scores. Dangling nodes distribute their score evenly.
    """
    edges = edges.toDF("source", "target", "weight")
    nodes = union_column_values([(edges, ("source", "target"))], "node").distinct()
    out_weights = aggregate_by(edges, ["source"], total="sum(weight)")
    transitions = lookup_required(edges, out_weights, ["source"]).selectExpr(
        "source", "target AS node", "weight / total AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in every iteration's result.
    self_loops = nodes.selectExpr("node AS source", "node", "0D AS share")
    transitions, graph_metrics = materialize_with_metrics(
        transitions.unionByName(self_loops), n_nodes="count_if(share = 0)"
    )
    if not graph_metrics["n_nodes"]:
        return derive_columns(nodes, score="0D")

    scores = transitions.where("share = 0").selectExpr(
        "node", f"1D / {graph_metrics['n_nodes']} AS score"
    )
    checkpoint = RollingCheckpoint(edges.sparkSession)
    for _ in range(n_iterations):
        contributions = transitions.join(
            scores.toDF("source", "score"), "source", "left"
        )
        incoming, totals = checkpoint.advance(
            aggregate_by(contributions, ["node"], amount="sum(share * score)"),
            amount="sum(amount)",
        )
        # Redistribute the rank mass lost to damping and dangling nodes uniformly.
        base_score = (1 - damping * totals["amount"]) / graph_metrics["n_nodes"]
        scores = incoming.selectExpr(
            "node", f"{base_score!r}D + {damping!r}D * amount AS score"
        )
    return scores


def hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from any source to each reachable ``node``, at any depth.

    ``memberships`` holds (node, group) rows, and nodes that share a group are one hop apart. The
    breadth-first search joins through the groups, so it never builds the pairs within a group.
    """
    memberships = memberships.toDF("node", "group")
    levels = CheckpointHistory(memberships.sparkSession, "hops")
    previous_frontier = frontier = levels.add(sources.toDF("node"))
    while levels.last_size:
        groups = memberships.join(frontier, "node", "left_semi")
        neighbours = (
            keep_with_parent(memberships, groups, ["group"]).select("node").distinct()
        )
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        unvisited = neighbours.join(
            previous_frontier.union(frontier), "node", "left_anti"
        )
        previous_frontier = frontier
        frontier = levels.add(unvisited)
    return levels.read()

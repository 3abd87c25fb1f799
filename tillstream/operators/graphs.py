"""Iterative graph algorithms built from joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after
executor loss to one iteration. Only scalar aggregates are collected to the driver. High-degree nodes are
aggregated before the shuffle and joined with `skew_safe_join`, which splits skewed partitions.
"""

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.keyed import skew_safe_join, with_group_aggregates
from tillstream.sources.scratch import materialize


def connected_components(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Assign a `component` label to each `node` in the undirected edge list (`a`, `b`).

    Uses randomized contraction: each iteration maps every node to the lowest-hash node in its closed
    neighbourhood, then to that node's own representative. The hash is reseeded each iteration, so the
    graph shrinks by a constant factor in expectation regardless of topology (Boegeholz, Brand and
    Todor, 2020). `materialize_fn` materializes the results of each iteration.
    """
    mappings = []
    for seed in count():
        neighbours = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        min_hash_sql = f"least(min(struct(xxhash64(b, {seed}) AS h, b AS n)), struct(xxhash64(a, {seed}) AS h, a AS n))"
        representatives = (
            neighbours.groupBy("a")
            .agg(F.expr(f"{min_hash_sql}.n AS via"))
            .withColumnRenamed("a", "node")
        )
        second_hop = representatives.selectExpr("node AS via", "via AS component")
        mapping = materialize_fn(
            skew_safe_join(representatives, second_hop, ["via"]).drop("via")
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.withColumn(endpoint, F.col("component")).drop("component")
        edges = materialize_fn(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = skew_safe_join(mapping, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def find_account_rings(edges: DataFrame) -> DataFrame:
    """Assign each device and account in the distinct (`mid`, `uid`) edges to a ring (connected component)."""
    edges = materialize(edges)
    # Link each account's devices to one anchor device, connecting them all without generating every pair.
    anchors = materialize(edges.groupBy("uid").agg(F.min("mid").alias("node")))
    devices = materialize(
        connected_components(
            skew_safe_join(edges, anchors, ["uid"]).selectExpr("mid AS a", "node AS b")
        )
    )
    members = devices.selectExpr(
        "'device' AS kind", "node AS member", "component"
    ).unionByName(
        skew_safe_join(anchors, devices, ["node"]).selectExpr(
            "'account' AS kind", "uid AS member", "component"
        )
    )
    return with_group_aggregates(
        members,
        ["component"],
        F.expr("min(if(kind = 'device', member, NULL)) AS ring_id"),
        F.expr("count_if(kind = 'device') AS ring_devices"),
        F.expr("count_if(kind = 'account') AS ring_accounts"),
    ).drop("component")


def find_devices_within_hops(
    seeds: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Find devices within `max_hops` shared-account hops of a seed `mid`, with their distance in `hops`.

    The breadth-first search alternates between devices and accounts to avoid generating device pairs.
    """
    edges = materialize(edges)
    visited = frontier = materialize(
        seeds.select("mid", F.lit(0).alias("hops")).distinct()
    )
    for hops in range(1, max_hops + 1):
        accounts = (
            skew_safe_join(edges, frontier.select("mid"), ["mid"], "left_semi")
            .select("uid")
            .distinct()
        )
        devices = (
            skew_safe_join(edges, accounts, ["uid"], "left_semi")
            .select("mid")
            .distinct()
        )
        frontier = materialize(
            devices.join(visited, "mid", "left_anti").withColumn("hops", F.lit(hops))
        )
        visited = visited.unionByName(frontier)
    return visited


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add `root_id` and `depth` to nodes with a unique `id` and a `parent`; both are null in or below a cycle.

    A node without a known parent is a root. Uses pointer jumping: each iteration replaces a node's
    ancestor with that ancestor's ancestor, doubling the distance covered. If an iteration resolves no
    nodes, all remaining nodes are in or below a cycle.
    """
    parents = nodes.selectExpr("id AS parent", "true AS _has_parent")
    state = materialize(
        skew_safe_join(nodes, parents, ["parent"])
        .withColumns(
            {
                "ancestor": F.expr("if(_has_parent, parent, id)"),
                "depth": F.expr("if(_has_parent, 1L, 0L)"),
                "at_root": F.isnull("_has_parent"),
            }
        )
        .drop("_has_parent")
    )
    resolved = state.filter("at_root")
    unresolved = state.filter("NOT at_root")
    while True:
        ancestors = resolved.unionByName(unresolved).selectExpr(
            "id AS ancestor", "struct(ancestor, depth, at_root) AS step"
        )
        updated_cols = {
            "ancestor": F.col("step.ancestor"),
            "depth": F.expr("depth + step.depth"),
            "at_root": F.col("step.at_root"),
        }
        state = materialize(
            skew_safe_join(unresolved, ancestors, ["ancestor"])
            .withColumns(updated_cols)
            .drop("step")
        )
        resolved = resolved.unionByName(state.filter("at_root"))
        unresolved = state.filter("NOT at_root")
        resolved_count, total_count = state.agg(
            F.count_if("at_root"), F.count("*")
        ).first()
        if resolved_count in (0, total_count):
            break
    return resolved.unionByName(unresolved).select(
        *nodes.columns,
        F.expr("if(at_root, ancestor, NULL) AS root_id"),
        F.expr("int(if(at_root, depth, NULL)) AS depth"),
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute `share`, the damped fraction of its mass that each `node` passes to a `target`."""
    transitions = skew_safe_join(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    ).selectExpr(
        "source AS node", "target", f"{damping}D * weight / weight_out AS share"
    )
    # Self-loops with a null share keep every node in the vector and supply its previous mass for the residual.
    return transitions.unionByName(
        nodes.selectExpr("node", "node AS target"), allowMissingColumns=True
    )


def _run_power_iterations(
    transitions: DataFrame, vector: DataFrame, num_iterations: int
) -> DataFrame:
    """Run power iterations with a teleport term of 1, returning each node's `mass` and last residual (`moved`)."""
    for _ in range(num_iterations):
        vector = (
            skew_safe_join(
                transitions, vector.select("node", "mass"), ["node"], "inner"
            )
            .groupBy(F.expr("target AS node"))
            .agg(
                F.expr("1 + coalesce(sum(mass * share), 0) AS mass"),
                F.expr("1 + sum(mass * coalesce(share, -1)) AS moved"),
            )
        )
    return materialize(vector)


def _anderson_extrapolate(vector: DataFrame, prev_vector: DataFrame) -> DataFrame:
    """Return the affine combination of two vectors that minimizes the residual (Anderson, 1965)."""
    joined = vector.join(
        prev_vector.selectExpr("node", "mass AS old_mass", "moved AS old_moved"), "node"
    )
    (step_size,) = joined.selectExpr(
        "try_divide(sum(moved * (old_moved - moved)), sum(pow(old_moved - moved, 2)))"
    ).first()
    return joined.selectExpr(
        "node", f"mass + {step_size or 0.0}D * (mass - old_mass) AS mass"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute the PageRank of each `node` from weighted edges (`source`, `target`, `weight`).

    Mass lost at dangling nodes would be redistributed uniformly, so it only affects the scale, which is
    normalized at the end. The stopping criterion is a proven error bound: once an iteration changes no
    node by more than e, every node is within relative error e of its limit.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
        )
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    transitions = materialize(_compute_transition_weights(edges, nodes, damping))
    start_vector = nodes.selectExpr("node", "1D AS mass")
    prev_vector = None
    prev_l1_residual = math.inf
    use_extrapolation = True
    while True:
        vector = _run_power_iterations(transitions, start_vector, checkpoint_interval)
        max_residual, l1_residual, total_mass = vector.selectExpr(
            "max(abs(moved))", "sum(abs(moved))", "sum(mass)"
        ).first()
        # Normalizing the masses to sum to 1 can double their error, so tighten the tolerance.
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return nodes.join(
                vector.select(
                    "node", (F.col("mass") / F.lit(total_mass)).alias("rank")
                ),
                "node",
            )
        # Plain power iteration always shrinks the L1 residual. Disable extrapolation the first time it fails to do so.
        use_extrapolation = (
            use_extrapolation and l1_residual < damping * prev_l1_residual
        )
        start_vector = (
            _anderson_extrapolate(vector, prev_vector)
            if use_extrapolation and prev_vector is not None
            else vector
        )
        prev_vector = vector
        prev_l1_residual = l1_residual

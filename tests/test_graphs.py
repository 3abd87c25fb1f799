"""Test graph algorithms on topologies that break naive iteration: long chains, hubs, cycles and rank sinks."""

import random

import numpy as np
import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from tillstream.operators.graphs import (
    connected_components,
    find_devices_within_hops,
    find_roots,
    page_rank,
)
from tillstream.plans.journeys.queries import page_importance


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(400)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(2000, 2000)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(401)),
        list(range(1000, 1200)),
        [2000],
    ]


def test_device_search_stops_at_max_hops(spark):
    edges = [(f"m{i + step}", f"u{i}") for i in range(6) for step in (0, 1)]
    seeds_df = spark.createDataFrame([("m0",), ("m0",), ("guests only",)], ["mid"])
    reachable_df = find_devices_within_hops(
        seeds_df, spark.createDataFrame(edges, ["mid", "uid"]), 3
    )
    assert collect_sorted_rows(reachable_df) == [
        ("guests only", 0),
        ("m0", 0),
        ("m1", 1),
        ("m2", 2),
        ("m3", 3),
    ]


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(str(i), str(i - 1)) for i in range(70)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("below", "a")]
    roots_df = find_roots(
        spark.createDataFrame([*chain, *cycles, ("alone", None)], ["id", "parent"])
    )
    expected = {node: ("0", int(node)) for node, _ in chain} | {
        node: (None, None) for node, _ in cycles
    }
    assert {
        row.id: (row.root_id, row.depth) for row in roots_df.collect()
    } == expected | {"alone": ("alone", 0)}


def test_page_rank_with_dangling_nodes_rank_sinks_and_cycles(spark):
    rng = random.Random(5)
    weights = {
        (rng.randrange(40), rng.randrange(60)): rng.choice([1, 2, 500])
        for _ in range(120)
    }
    weights |= {
        (0, 100): 1,
        (100, 100): 3,
        (1, 101): 9,
        (101, 102): 1,
        (102, 103): 1,
        (103, 101): 1,
    }
    edges = [(*pair, weight) for pair, weight in weights.items()]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint")
    )
    assert dict(ranks_df.select("node", "rank").collect()) == pytest.approx(
        reference_pagerank(edges), rel=0.001
    )


def test_page_importance_matches_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    transitions = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT pgid, npgid, count(*) FROM event_logs WHERE COLUMNS('^(mid|evid|ts|n?pgid)$') IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    pages = page_importance(spark, data_dir).collect()
    assert {row.page: row.importance for row in pages} == pytest.approx(
        reference_pagerank(transitions), rel=0.001
    )
    for row in pages:
        assert row.moves_out == sum(
            count for source, _, count in transitions if source == row.page
        )
        assert row.moves_in == sum(
            count for _, target, count in transitions if target == row.page
        )

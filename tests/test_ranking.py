"""Node importance against a plain loop over the same edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import ranking
from tessera.operators.ranking import page_rank
from tessera.plans.tables import load


def brute_scores(pairs, damping=0.85, rounds=20):
    nodes = {v for pair in pairs for v in pair}
    out = {v: [] for v in nodes}
    for a, b in pairs:
        out[a].append(b)
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(rounds):
        shared = sum(score[v] for v in nodes if not out[v]) / len(nodes)
        new = dict.fromkeys(nodes, (1 - damping) / len(nodes) + damping * shared)
        for v in nodes:
            for w in out[v]:
                new[w] += damping * score[v] / len(out[v])
        score = new
    return score


def test_scores_match_a_plain_loop(spark, data_root):
    edges = load(spark, f"{data_root}/odd", "edge_list")
    pairs = {(r["src"], r["dst"]) for r in edges.collect() if r["src"] is not None and r["dst"] is not None}
    expected = brute_scores(pairs)
    found = {r["node"]: r["score"] for r in page_rank(edges).collect()}
    assert found == pytest.approx(expected, rel=1e-9)
    assert sum(found.values()) == pytest.approx(1)


def test_small_graphs(spark):
    schema = "src bigint, dst bigint"
    graph = spark.createDataFrame([(0, 1), (0, 1), (1, 1), (None, 2), (3, None)], schema)
    assert {tuple(r) for r in page_rank(graph, rounds=0).collect()} == {(0, 0.5), (1, 0.5)}
    assert {r["node"]: r["score"] for r in page_rank(graph, rounds=1).collect()} == pytest.approx({0: 0.075, 1: 0.925})
    assert page_rank(graph.limit(0), rounds=2).count() == 0


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    """Few nodes a block, several tasks for the block of a node with many edges, and blocks that nothing leaves or enters."""
    monkeypatch.setattr(ranking, "BLOCK_NODES", 7)
    monkeypatch.setattr(ranking, "TASK_EDGES", 10)
    pairs = {(i * i % 41, i * 5 % 37 - 3) for i in range(120)} | {(1, i) for i in range(60, 90)} | {(i, 2) for i in range(90, 110)}
    found = {r["node"]: r["score"] for r in page_rank(spark.createDataFrame(sorted(pairs), "src bigint, dst bigint"), rounds=5).collect()}
    assert found == pytest.approx(brute_scores(pairs, rounds=5), rel=1e-9)


def test_no_node_passes_anything_on(spark):
    pairs = {(0, 1), (0, 2), (3, 2)}
    found = {r["node"]: r["score"] for r in page_rank(spark.createDataFrame(sorted(pairs), "src bigint, dst bigint"), rounds=3).collect()}
    assert found == pytest.approx(brute_scores(pairs, rounds=3), rel=1e-9)


def test_nodes_send_little_more_than_a_number_each():
    places = np.arange(0, 100_000, 50, dtype=np.int32)
    row = {"to": 3, "to_place": np.repeat(places, 2), "place": np.tile(places, 2), "links": np.full(2 * len(places), 4, np.int32)}
    sent = ranking._passing(0.5, 0.85)(pa.Table.from_pylist([row]), pa.table({"received": pa.array([], pa.binary())})).to_pylist()
    assert [r["to"] for r in sent] == [3]
    assert ranking.unpacked(sent[0]["sums"], "<f8").tolist() == [0.25] * len(places)
    assert np.cumsum(ranking.unpacked(sent[0]["gaps"], "<u4")).tolist() == places.tolist()
    assert len(pa.compress(sent[0]["gaps"], "lz4", asbytes=True)) < len(places)

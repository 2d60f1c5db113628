"""Breadth-first partitioning against a plain-Python BFS, plus resume and edge cases."""

from __future__ import annotations

import random
from collections import deque

import pytest

from tessera.operators import graph
from tessera.operators.out_edges import store_out_edges
from tests.helpers import assert_same_bag, rows


def _python_bfs(edges, seeds, vertices, max_depth):
    out = {}
    adj = {}
    for s, d in edges:
        if s is not None and d is not None:
            adj.setdefault(s, set()).add(d)
    for seed in sorted(set(seeds)):
        dist = {seed: 0}
        q = deque([seed])
        while q:
            v = q.popleft()
            if max_depth is not None and dist[v] == max_depth:
                continue
            for w in adj.get(v, ()):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        for v, d in dist.items():
            if v not in out or (d, seed) < out[v]:
                out[v] = (d, seed)
    everything = set(vertices) | set(out)
    return [(v, out[v][1], out[v][0]) if v in out else (v, -1, None) for v in everything]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_python(spark, seed):
    rnd = random.Random(seed)
    n = 60
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(120)] + [(None, 3), (4, None), (5, 5), (5, 5)]
    seeds = rnd.sample(range(n), 4) + [0]
    vertices = list(range(0, n, 2))
    got = rows(graph.bfs_partition(_edges(spark, pairs), _ids(spark, seeds), _ids(spark, vertices), max_depth=3))
    assert_same_bag(got, _python_bfs(pairs, seeds, vertices, 3))


def test_equally_near_seeds_take_the_least_id_and_labels_stick(spark):
    # 10 -> 1 <- 20 (both at depth 1); 20 -> 2 -> 3, 10 -> 3 (3 is nearer to 10).
    pairs = [(10, 1), (20, 1), (20, 2), (2, 3), (10, 3), (3, 30), (30, 31)]
    got = dict((r[0], (r[1], r[2])) for r in rows(graph.bfs_partition(_edges(spark, pairs), _ids(spark, [20, 10]),
                                                                         max_depth=2)))
    assert got[1] == (10, 1) and got[3] == (10, 1) and got[2] == (20, 1)
    assert got[30] == (10, 2) and got[31] == (-1, None)


def test_seed_zero_isolated_vertex_and_unbounded(spark):
    pairs = [(0, 1), (1, 2), (2, 3), (3, 4)]
    state = graph.bfs_partition(_edges(spark, pairs), _ids(spark, [0]), _ids(spark, [0, 99]), max_depth=None)
    got = sorted(rows(state), key=lambda r: r[0])
    assert got == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (99, -1, None)]


def test_resume_after_any_round(spark, scratch):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(150)]
    edges, seeds = _edges(spark, pairs), _ids(spark, [1, 2, 3])
    full = rows(graph.bfs_partition(edges, seeds, max_depth=6))
    for stop in (0, 2, 4):
        store = f"{scratch}/stop{stop}"
        graph.bfs_partition(edges, seeds, max_depth=6, store_dir=store, stop_after=stop)
        assert_same_bag(rows(graph.bfs_partition(edges, seeds, max_depth=6, store_dir=store)), full)


def test_block_seeds_and_sizes(spark):
    adjacency = spark.createDataFrame(
        [(5, [6], 0, 1), (7, [8], 0, 2), (9, [], 0, 3), (1, [2], 1, 1), (1, [3], 1, 2), (4, [None], 1, 3)],
        "id bigint, adjacent array<bigint>, block int, line_no bigint")
    seeds = sorted(r[0] for r in graph.first_line_seeds(adjacency, 2, per_block=True).collect())
    assert seeds == [1, 5, 7]
    state = graph.bfs_partition(graph.adjacency_edges(adjacency), graph.first_line_seeds(adjacency, 2, True),
                                adjacency.select("id"), max_depth=6)
    sizes = dict(rows(graph.partition_sizes(state)))
    assert sizes == {5: 2, 7: 2, 1: 3, -1: 2}


def test_edge_cut_counts_every_listed_edge(spark):
    edges = _edges(spark, [(1, 2), (1, 2), (2, 2), (2, 9), (3, 1)])
    state = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, -1, None)], "id bigint, seed bigint, depth int")
    got = sorted(rows(graph.edge_cut(edges, state)))
    assert got == [(-1, 1, 1), (1, -1, 1), (1, 1, 3)]


def test_merge_lines_keeps_file_order(spark):
    adjacency = spark.createDataFrame([(1, [5, None, 4], 1, 7), (1, [9], 0, 3), (2, [], 0, 1)],
                                      "id bigint, adjacent array<bigint>, block int, line_no bigint")
    got = sorted(rows(graph.merge_lines(adjacency)))
    assert got == [(1, [9, 5, 4], 2), (2, [], 1)]


def test_partition_balance_adds_up(spark):
    edges = _edges(spark, [(1, 2), (2, 3), (3, 1), (1, 9), (5, 6), (6, 6)])
    state = graph.bfs_partition(edges, _ids(spark, [1, 5]), max_depth=1)
    got = {r[0]: tuple(r[1:]) for r in rows(graph.partition_balance(state, edges))}
    # 1 reaches 2 and 9; 5 reaches 6; 3 is unreached.
    assert got[1][:1] == (3,) and got[5][:1] == (2,) and got[-1][:1] == (1,)
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-12
    assert got[1][2:4] == (2, 1) and got[-1][2:4] == (0, 1) and got[5][2:] == (2, 0, 1.0)


def test_resume_ignores_an_uncommitted_round(spark, scratch):
    import os

    rnd = random.Random(8)
    pairs = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(120)]
    edges, seeds = _edges(spark, pairs), _ids(spark, [1, 2])
    full = rows(graph.bfs_partition(edges, seeds, max_depth=5))
    store = f"{scratch}/rounds"
    graph.bfs_partition(edges, seeds, max_depth=5, store_dir=store, stop_after=2)
    # A round-3 attempt that crashed before committing: no marker, unreadable content.
    crashed = os.path.join(store, "round=00003_crashed")
    os.makedirs(crashed)
    with open(os.path.join(crashed, "part-00000.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    assert_same_bag(rows(graph.bfs_partition(edges, seeds, max_depth=5, store_dir=store)), full)


def test_least_seeds_ignore_rows_with_a_missing_end(spark):
    edges = _edges(spark, [(1, None), (2, 3), (2, 4), (5, 6), (None, 7)])
    assert sorted(r[0] for r in graph.least_seeds(edges, 2).collect()) == [2, 5]


@pytest.mark.parametrize("parts", [1, 5])
def test_labels_do_not_depend_on_partitioning(spark, parts):
    rnd = random.Random(17)
    pairs = [(rnd.randrange(50), rnd.randrange(50)) for _ in range(100)]
    edges = _edges(spark, pairs).repartition(parts)
    got = rows(graph.bfs_partition(edges, _ids(spark, [3, 7]), max_depth=4))
    assert_same_bag(got, _python_bfs(pairs, [3, 7], [v for p in pairs for v in p], 4))


def test_smaller_depth_than_stored_and_reserved_seed(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(0,)], "id bigint")
    edges = store_out_edges(edges)
    graph.bfs_labels(edges, seeds, 5, store_dir=scratch + "/rounds")
    again = graph.bfs_labels(edges, seeds, 2, store_dir=scratch + "/rounds")
    assert sorted(tuple(r) for r in again.collect()) == [(0, 0, 0), (1, 0, 1), (2, 0, 2)]
    with pytest.raises(Exception, match="can't be a seed"):
        graph.bfs_labels(edges, spark.createDataFrame([(-1,)], "id bigint"), 2)

"""Property tests on random inputs: nearest-centroid assignment and BFS labels."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import clustering, graph
from tessera.operators.clustering import Centers
from tests.test_graph import _python_bfs

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

coordinate = st.integers(min_value=-6, max_value=6).map(float)


@SLOW
@given(points=st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=30),
       centers=st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=6, unique=True),
       tie=st.sampled_from(["first", "last"]))
def test_assignment_matches_brute_force(spark, points, centers, tie):
    table = Centers.from_rows([(i, cx, cy) for i, (cx, cy) in enumerate(centers)])
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "point_id bigint, x double, y double")
    got = dict((r[0], r[1]) for r in clustering.assign_nearest(df, table, tie=tie).select("point_id", "cid").collect())
    for i, (x, y) in enumerate(points):
        d = [(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centers]
        best = min(d)
        ties = [c for c, v in enumerate(d) if v == best]
        assert got[i] == (ties[0] if tie == "first" else ties[-1])


@SLOW
@given(edges=st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=40),
       seeds=st.lists(st.integers(0, 15), min_size=1, max_size=4),
       depth=st.integers(0, 4))
def test_bfs_matches_python(spark, edges, seeds, depth):
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    s = spark.createDataFrame([(i,) for i in seeds], "id bigint")
    vertices = sorted({v for pair in edges for v in pair} | set(seeds))
    v = spark.createDataFrame([(i,) for i in vertices], "id bigint")
    got = sorted(tuple(r) for r in graph.bfs_partition(e, s, v, max_depth=depth).collect())
    assert got == sorted(_python_bfs(edges, seeds, vertices, depth))

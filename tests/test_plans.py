"""Physical plan shapes: pruning, pushdown, and where the shuffles are."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import clustering, degree, graph
from tessera.operators.clustering import Centers
from tessera.operators.out_edges import store_out_edges
from tessera.plans.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_in_degree_scans_one_column_and_aggregates_before_the_shuffle(spark, tables):
    plan = _plan(degree.in_degree(load(spark, tables, "edge_list")))
    assert "ReadSchema: struct<dst:bigint>" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_kmeans_partials_shuffle_only_partial_sums(spark, tables):
    centers = Centers.from_rows([(i, float(i), float(i)) for i in range(10)])
    plan = _plan(clustering.kmeans_partials(load(spark, tables, "points"), centers))
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert "IsNotNull(x)" in plan and "IsNotNull(y)" in plan
    assert plan.count("Exchange") == 1
    exchange, udf = plan.index("Exchange"), plan.index("ArrowEvalPython")
    # The tree prints parents first: the single exchange sits above the UDF and the partial aggregate.
    assert exchange < udf and "partial_sum" in plan[exchange:]


def test_small_frontier_is_broadcast_and_edges_are_not_shuffled(spark):
    edges = store_out_edges(spark.range(100).selectExpr("id as src", "id + 1 as dst"))
    frontier = spark.range(1).selectExpr("id", "id as seed", "0 as depth")
    plan = _plan(graph.expand_frontier(frontier, edges, frontier, 1))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Offers and visited markers are reduced by one aggregation, not an anti-join.
    assert "LeftAnti" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_large_frontier_is_shuffled_to_the_edges(spark):
    edges = store_out_edges(spark.range(100).selectExpr("id as src", "id + 1 as dst"))
    frontier = spark.range(1).selectExpr("id", "id as seed", "0 as depth")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(graph.expand_frontier(frontier, edges, frontier, 1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    # The tree prints what feeds an operator below it: no exchange stands over the scan of the edges.
    above = plan[:plan.index("out_edges_")].split("SortMergeJoin")[1]
    assert above.count("Exchange") == 1 and "Bucketed: true" in plan[plan.index("out_edges_"):]


def test_split_sources_send_along_every_edge(spark):
    rows = [(1, i) for i in range(50)] + [(2, 3), (2, 3)]
    edges = store_out_edges(spark.createDataFrame(rows, "src bigint, dst bigint"), together=20)
    assert [tuple(r) for r in edges.split.collect()] == [(1, 3)] and edges.table.select("src", "part").distinct().count() == 4
    sent = edges.follow(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, label string"))
    assert sorted((r.label, r.src, r.dst) for r in sent.collect()) == sorted(("a" if s == 1 else "b", s, d) for s, d in rows)


def test_edge_cut_collapses_targets_before_the_second_join(spark):
    edges = spark.createDataFrame([(1, 42)] * 50 + [(2, 42)] * 50, "src bigint, dst bigint")
    state = spark.createDataFrame([(1, 1, 0), (2, 2, 0), (42, 1, 1)], "id bigint, seed bigint, depth int")
    cut = graph.edge_cut(edges, state)
    assert sorted(tuple(r) for r in cut.collect()) == [(1, 1, 50), (2, 1, 50)]
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over (src_seed, dst) sits below the join on dst.
    assert plan.rindex("Aggregate") > plan.index("Join")


def test_seed_per_block_limits_rows_before_the_shuffle(spark):
    adjacency = spark.createDataFrame([(i, [i + 1], i % 3, i) for i in range(60)],
                                      "id bigint, adjacent array<bigint>, block int, line_no bigint")
    plan = _plan(graph.first_line_seeds(adjacency, 5, per_block=True).where(F.col("id") >= 0))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_spark_chooses_the_join_by_size(spark):
    from tessera.operators import relational

    left = spark.range(50).selectExpr("id % 3 as k", "id as v")
    right = spark.range(2).selectExpr("id as k", "cast(id as string) as name")
    small = relational.equi_join(left, right, "k", "k", ["l.v", "r.name"])
    assert "BroadcastHashJoin" in _plan(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = relational.equi_join(left, right, "k", "k", ["l.v", "r.name"])
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_distance_lists_have_one_plan_for_any_number_of_centroids(spark, tables):
    points = load(spark, tables, "points")
    lengths = []
    for k in (3, 300):
        plan = _plan(clustering.distance_lists(points, Centers.from_rows([(i, float(i), float(i)) for i in range(k)])))
        assert "BroadcastNestedLoopJoin" in plan and "SortMergeJoin" not in plan
        lengths.append(plan.count("\n"))
    assert lengths[0] == lengths[1]

"""Costs and centroids on a weighted set against those on all points."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering
from tessera.operators.coreset import weighted_kmeans, weighted_sample
from tessera.plans.tables import load
from tessera.sources.centroids import centroid_set


def test_a_sample_stands_for_all_points(spark, data_root):
    tables = f"{data_root}/sf0.1"
    points, sets = load(spark, tables, "points"), load(spark, tables, "centroid_sets")
    sample = weighted_sample(points, 20_000).persist()
    total = points.where("abs(x) < double('inf') and abs(y) < double('inf')").count()
    assert sample.count() <= 20_000 < total
    assert sample.agg(F.sum("weight")).first()[0] == pytest.approx(total, rel=0.05)
    costs = {r.set_name: r.cost for r in clustering.clustering_cost(points, sets).collect()}
    for name, cost in costs.items():
        centers = clustering.Centers.collect(centroid_set(sets, name))
        near = clustering.assign_nearest(sample, centers, distance="d")
        assert near.agg(F.sum(F.col("weight") * F.col("d"))).first()[0] == pytest.approx(cost, rel=0.05)
        weights = {r.cid: r.weight for r in near.groupBy("cid").agg(F.sum("weight").alias("weight")).collect()}
        for r in clustering.cluster_sizes(points, centers).where(F.col("n") >= total / 20).collect():
            assert weights[r.cid] == pytest.approx(r.n, rel=0.2)
    grid = centroid_set(sets, "grid")
    fits = weighted_kmeans(sample, grid), clustering.kmeans(points, grid, 5)
    small, whole = [clustering.clustering_cost(points, f.select(F.lit("f").alias("set_name"), "cid", "cx", "cy")).first().cost
                    for f in fits]
    assert small == pytest.approx(whole, rel=0.05)


def test_small_and_odd_sets(spark):
    points = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 0.0)],
                                   "x double, y double")
    assert [tuple(r) for r in weighted_sample(points).collect()] == [(1.0, 2.0, 1.0)] * 2
    assert weighted_sample(points.limit(0)).collect() == []
    same = spark.range(2000).select(F.lit(3.0).alias("x"), F.lit(4.0).alias("y"))
    sample = weighted_sample(same, 500)
    assert sample.count() <= 500 and sample.agg(F.sum("weight")).first()[0] == pytest.approx(2000, rel=0.2)

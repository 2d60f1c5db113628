"""In-degree ranking, top-k, histogram and the approximate sketches."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import degree, sketches
from tessera.plans import degree_jobs
from tests.helpers import duck, rows


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_in_degree_counts_loops_repeats_and_null_target(spark):
    edges = _edges(spark, [(1, 2), (1, 2), (2, 2), (None, 3), (4, None), (5, 3), (6, 7)])
    ranked = rows(degree.in_degree_ranking(edges))
    assert ranked == [(2, 3), (3, 2), (7, 1), (None, 0)]
    assert rows(degree.top_k(degree.in_degree(edges), 2)) == [(1, 2, 3), (2, 3, 2)]
    assert sorted(rows(degree.degree_histogram(degree.in_degree(edges)))) == [(1, 1), (2, 1), (3, 1)]


def test_top_k_is_a_prefix_of_larger_k(spark, tables):
    edges = degree_jobs.load(spark, tables, "edge_list")
    counts = degree.in_degree(edges)
    small, large = rows(degree.top_k(counts, 10)), rows(degree.top_k(counts, 50))
    assert small == large[:10]


def test_ranking_order_is_by_count_then_node(spark, tables):
    got = rows(degree_jobs.in_degree_ranking(spark, tables).orderBy(F.col("cnt").desc(), F.col("node").asc_nulls_last()))
    expected = duck(tables).execute(degree_jobs.IN_DEGREE_RANKING_SQL).fetchall()
    assert got == [tuple(r) for r in expected]


def test_heavy_hitters_guarantees_on_skewed_input(spark):
    rnd = random.Random(1)
    items = [42] * 3000 + [7] * 900 + [rnd.randrange(100000) for _ in range(26000)] + [None] * 50
    df = spark.createDataFrame([(i,) for i in items], "item bigint").repartition(6)
    phi, eps = 0.02, 0.005
    got = dict(rows(sketches.heavy_hitters(df, phi, eps)))
    true = Counter(i for i in items if i is not None)
    n = sum(true.values())
    for item, c in true.items():
        if c >= phi * n:
            assert item in got
    for item, est in got.items():
        assert true[item] >= (phi - eps) * n
        assert true[item] - eps * n <= est <= true[item]
    assert len(got) <= 1 / (phi - eps)


def test_distinct_estimate_within_two_percent(spark, tables):
    got = rows(degree_jobs.distinct_nodes_approx(spark, tables))[0][0]
    exact = duck(tables).execute(
        "SELECT count(*) FROM (SELECT src FROM edge_list WHERE src IS NOT NULL "
        "UNION SELECT dst FROM edge_list WHERE dst IS NOT NULL)").fetchone()[0]
    assert abs(got - exact) <= 0.02 * exact


def test_heavy_hitters_job_against_exact_counts(spark, tables):
    got = dict(rows(degree_jobs.in_degree_heavy_hitters_approx(spark, tables)))
    exact = dict(duck(tables).execute(
        "SELECT dst, count(*) FROM edge_list WHERE dst IS NOT NULL GROUP BY dst").fetchall())
    n = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] - 0.001 * n <= v <= exact[k] and exact[k] >= 0.009 * n for k, v in got.items())


def test_ranking_job_returns_rows_in_rank_order(spark, tables):
    got = rows(degree_jobs.in_degree_ranking(spark, tables))
    keys = [(-c, n is None, n if n is not None else 0) for n, c in got]
    assert keys == sorted(keys)


def test_heavy_hitters_with_a_key_holding_a_third_of_all_rows(spark):
    rnd = random.Random(5)
    items = [42] * 10000 + [rnd.randrange(50000) for _ in range(20000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item bigint").repartition(8)
    got = dict(rows(sketches.heavy_hitters(df, 0.05, 0.01)))
    assert set(got) == {42}
    assert 10000 - 0.01 * 30000 <= got[42] <= 10000

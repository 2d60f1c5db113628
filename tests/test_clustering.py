"""K-means operators against a plain-Python Lloyd's algorithm, plus invariants."""

from __future__ import annotations

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering
from tessera.operators.clustering import Centers
from tests.helpers import assert_same_bag, rows


def _nearest(x, y, centers, tie="first", squared=True):
    best = None
    for cid, cx, cy in sorted(centers):
        d = (x - cx) * (x - cx) + (y - cy) * (y - cy)
        if not squared:
            d = math.sqrt(d)
        if best is None or d < best[0] or (tie == "last" and d == best[0]):
            best = (d, cid)
    return best[1]


def _lloyd(points, centers, steps, tie="first", squared=True):
    valid = [(x, y) for x, y in points if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
    counts = {}
    for _ in range(steps):
        groups = {}
        for x, y in valid:
            groups.setdefault(_nearest(x, y, centers, tie, squared), []).append((x, y))
        centers = [(c, sum(p[0] for p in g) / len(g), sum(p[1] for p in g) / len(g)) for c, g in groups.items()]
        counts = {c: len(g) for c, g in groups.items()}
    return sorted((c, x, y, counts[c]) for c, x, y in centers)


def _points(spark, pts):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "point_id bigint, x double, y double")


def _centroids(spark, cs):
    return spark.createDataFrame(cs, "cid int, cx double, cy double")


def test_ties_first_and_last(spark):
    # (1, 0) is equally near to both centroids.
    pts = _points(spark, [(1.0, 0.0), (0.1, 0.0), (None, 1.0), (float("nan"), 1.0)])
    cs = _centroids(spark, [(0, 0.0, 0.0), (1, 2.0, 0.0)])
    first = dict(rows(clustering.assign_nearest(pts, cs, tie="first").select("point_id", "cid")))
    last = dict(rows(clustering.assign_nearest(pts, cs, tie="last").select("point_id", "cid")))
    assert first == {0: 0, 1: 0, 2: None, 3: None}
    assert last == {0: 1, 1: 0, 2: None, 3: None}


def test_empty_set_is_rejected(spark):
    with pytest.raises(ValueError):
        Centers.collect(_centroids(spark, []))


def test_fewer_steps_than_stored_equal_a_fresh_run(spark, scratch):
    pts = _points(spark, [(float(i % 7), float(i % 5)) for i in range(40)])
    cs = _centroids(spark, [(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 0.0, 1.0)])
    clustering.kmeans(pts, cs, steps=4, store_dir=scratch + "/steps")
    again = clustering.kmeans(pts, cs, steps=1, store_dir=scratch + "/steps")
    assert sorted(rows(again)) == sorted(rows(clustering.kmeans(pts, cs, steps=1)))


def test_seeded_fit_ends_when_no_point_moves(spark):
    pts = _points(spark, [(float(i * i % 101), float(i * 7 % 53)) for i in range(300)])
    fitted = clustering.fit_spread_seeding(pts, 6, max_iter=1)
    step = clustering.kmeans_step(pts, fitted.select("cid", "cx", "cy"), squared=False)
    moved = dict((r[0], r[1:3]) for r in rows(step.select("cid", "cx", "cy")))
    assert all(moved[r[0]] == pytest.approx(r[1:3]) for r in rows(fitted))


def test_step_keep_empty_and_drop(spark):
    pts = _points(spark, [(0.0, 0.0), (1.0, 1.0), (10.0, 10.0)])
    cs = _centroids(spark, [(0, 0.0, 0.0), (1, 10.0, 10.0), (2, 1000.0, 1000.0)])
    dropped = rows(clustering.kmeans_step(pts, cs).orderBy("cid"))
    assert dropped == [(0, 0.5, 0.5, 2), (1, 10.0, 10.0, 1)]
    kept = rows(clustering.kmeans_step(pts, cs, keep_empty=True).orderBy("cid"))
    assert kept[:2] == dropped and kept[2][0] == 2 and kept[2][3] == 0
    assert math.isnan(kept[2][1]) and math.isnan(kept[2][2])
    sizes = rows(clustering.cluster_sizes(pts, cs).orderBy("cid"))
    assert sizes == [(0, 2), (1, 1), (2, 0)]


def test_partials_merge_for_any_split(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(0, 30), rnd.uniform(0, 30)) for _ in range(400)]
    df = _points(spark, pts).withColumn("part", F.col("point_id") % 3)
    cs = Centers.from_rows([(i, rnd.uniform(0, 30), rnd.uniform(0, 30)) for i in range(7)])
    whole = rows(clustering.kmeans_step(df, cs, keep_empty=True))
    parts = clustering.kmeans_partials(df, cs, by=("part",))
    merged = rows(clustering.merge_partials(parts, cs.to_frame(spark)))
    assert_same_bag(merged, whole)


@pytest.mark.parametrize("tie,squared", [("first", True), ("last", False)])
def test_fixed_steps_match_python_lloyd(spark, tie, squared):
    rnd = random.Random(11)
    # Whole numbers keep every sum exact, so each step can be compared bit for bit.
    pts = [(float(rnd.randint(0, 40)), float(rnd.randint(0, 40))) for _ in range(300)] + [(None, 1.0)]
    start = [(i, float(4 * i), float(40 - 4 * i)) for i in range(6)]
    got = rows(clustering.kmeans(_points(spark, pts), Centers.from_rows(start), steps=4, tie=tie,
                                 squared=squared).drop("steps_run"))
    assert_same_bag(got, _lloyd(pts, start, 4, tie, squared))


def test_resume_gives_the_uninterrupted_result(spark, scratch):
    rnd = random.Random(3)
    pts = _points(spark, [(rnd.uniform(0, 20), rnd.uniform(0, 20)) for _ in range(300)])
    start = Centers.from_rows([(i, float(i * 3), float(i * 2)) for i in range(5)])
    full = rows(clustering.kmeans(pts, start, steps=5))
    clustering.kmeans(pts, start, steps=5, store_dir=scratch, stop_after=2)
    resumed = rows(clustering.kmeans(pts, start, steps=5, store_dir=scratch))
    assert_same_bag(resumed, full)
    assert len(spark.read.parquet(scratch).select("step").distinct().collect()) == 5


def test_until_stable_stops_when_nothing_moves(spark, scratch):
    pts = _points(spark, [(0.0, 0.0), (0.0, 1.0), (10.0, 10.0), (10.0, 11.0)])
    start = Centers.from_rows([(0, 0.0, 0.0), (1, 10.0, 10.0)])
    got = rows(clustering.kmeans(pts, start, steps=50, squared=True, until_stable=True, store_dir=scratch))
    assert got == [(0, 0.0, 0.5, 2, 2), (1, 10.0, 10.5, 2, 2)]


def test_cost_and_distance_lists(spark):
    pts = _points(spark, [(0.0, 0.0), (3.0, 4.0), (None, 1.0), (float("nan"), 0.0)])
    sets = spark.createDataFrame([("a", 0, 0.0, 0.0), ("b", 0, 0.0, 0.0), ("b", 1, 3.0, 4.0)],
                                 "set_name string, cid int, cx double, cy double")
    cost = dict((r[0], (r[1], r[2])) for r in rows(clustering.clustering_cost(pts, sets)))
    assert cost == {"a": (2, 25.0), "b": (2, 0.0)}
    lists = rows(clustering.distance_lists(pts, Centers.from_rows([(1, 3.0, 4.0), (0, 0.0, 0.0)]))
                 .orderBy("point_id").select("distances"))
    assert [tuple(d) for d in lists[1][0]] == [(5.0, 0.0, 0.0), (0.0, 3.0, 4.0)]
    assert lists[2][0][0]["distance"] is None
    assert math.isnan(lists[3][0][0]["distance"])


def test_distance_lists_of_one_small_file_occupy_every_core(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_CELLS_PER_CHUNK", 7)
    rnd = random.Random(4)
    pts = [(rnd.uniform(-9, 9), rnd.uniform(-9, 9)) for _ in range(400)] + [(math.inf, 0.0), (None, math.nan)]
    centers = [(i, rnd.uniform(-9, 9), rnd.uniform(-9, 9)) for i in range(3)]
    lists = clustering.distance_lists(_points(spark, pts).coalesce(1), Centers.from_rows(centers))
    got = lists.select("point_id", "distances", F.spark_partition_id().alias("task")).orderBy("point_id").collect()
    assert len({r.task for r in got}) >= 2 * spark.sparkContext.defaultParallelism
    assert [[tuple(d) for d in r.distances] for r in got] == [
        [(None if x is None else math.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), cx, cy) for _, cx, cy in centers]
        for x, y in pts]


def test_sampled_step_with_full_fraction_is_the_exact_step(spark):
    rnd = random.Random(9)
    pts = _points(spark, [(rnd.uniform(0, 10), rnd.uniform(0, 10)) for _ in range(200)])
    cs = Centers.from_rows([(0, 2.0, 2.0), (1, 8.0, 8.0)])
    sampled = rows(clustering.sampled_step(pts, cs, fraction=1.0).drop("n_est"))
    assert_same_bag(sampled, rows(clustering.kmeans_step(pts, cs)))
    half = rows(clustering.sampled_step(pts, cs, fraction=0.5, seed=1))
    assert 0 < sum(r[3] for r in half) < 200


def test_spread_seeding_fit_recovers_separated_blobs(spark):
    rnd = random.Random(4)
    truth = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0), (50.0, 50.0)]
    pts = [(cx + rnd.gauss(0, 0.5), cy + rnd.gauss(0, 0.5)) for cx, cy in truth for _ in range(100)]
    fitted = rows(clustering.fit_spread_seeding(_points(spark, pts + [(None, 1.0)]), k=4, seed=3))
    assert sum(r[3] for r in fitted) == 400
    for cx, cy in truth:
        assert min((r[1] - cx) ** 2 + (r[2] - cy) ** 2 for r in fitted) < 0.5


def test_cost_per_step_never_rises(spark, scratch):
    rnd = random.Random(21)
    pts = _points(spark, [(rnd.uniform(0, 30), rnd.uniform(0, 30)) for _ in range(300)] + [(None, 2.0)])
    start = Centers.from_rows([(i, float(3 * i), float(3 * i)) for i in range(6)])
    clustering.kmeans(pts, start, steps=4, squared=True, store_dir=scratch)
    got = sorted(rows(clustering.cost_per_step(pts, scratch)))
    assert [r[0] for r in got] == [1, 2, 3, 4] and {r[1] for r in got} == {300}
    costs = [r[2] for r in got]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_nearest_agrees_with_a_plain_search(spark):
    rnd = random.Random(2)
    where = [(rnd.uniform(0, 10), rnd.uniform(0, 10)) for _ in range(200)]
    centers = [(i, rnd.uniform(0, 10), rnd.uniform(0, 10)) for i in range(40)]
    found = dict(rows(clustering.assign_nearest(_points(spark, where), Centers.from_rows(centers)).select("point_id", "cid")))
    assert found == {p: min(centers, key=lambda c: (x - c[1]) ** 2 + (y - c[2]) ** 2)[0] for p, (x, y) in enumerate(where)}



def test_close_centroids_stay_separate_clusters(spark):
    # x values differ by less than 1: each centroid keeps its own points.
    pts = _points(spark, [(0.1, 0.0), (0.2, 0.0), (0.7, 0.0), (0.8, 0.0)])
    cs = Centers.from_rows([(0, 0.0, 0.0), (1, 0.9, 0.0)])
    got = sorted(rows(clustering.kmeans_step(pts, cs)))
    assert [(r[0], r[3]) for r in got] == [(0, 2), (1, 2)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rnd = random.Random(13)
    # Whole numbers keep sums exact whatever the order of addition.
    pts = [(float(rnd.randint(0, 30)), float(rnd.randint(0, 30))) for _ in range(250)]
    df = _points(spark, pts).repartition(parts)
    start = Centers.from_rows([(i, float(5 * i), float(30 - 5 * i)) for i in range(6)])
    got = rows(clustering.kmeans(df, start, steps=3).drop("steps_run"))
    assert_same_bag(got, _lloyd(pts, start.rows(), 3, "first", False))


def test_quality_of_small_clusterings(spark):
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 3.0), (0.0, 5.0), (0.0, 5.0), (None, 1.0), (float("inf"), 1.0)],
                                   "x double, y double")
    centers = Centers.from_rows([(4, 0.0, 0.0), (7, 0.0, 10.0), (9, 90.0, 0.0)])
    found = {r.cid: tuple(r)[1:] for r in clustering.cluster_quality(points, centers).collect()}
    assert found[4] == pytest.approx((4, 13 / 4, 5.0, (1 + 4 / 7 + 0 + 0) / 4))
    assert found[7] == found[9] == (0, None, None, None)
    single = clustering.cluster_quality(points, Centers.from_rows([(1, 0.0, 1.0)])).collect()
    assert tuple(single[0]) == (1, 4, 2.75, 4.0, None)


def plain_drift(points, centers, steps):
    out = []
    for day in sorted({t.date() for _, _, t in points}):
        of_day = [(x, y) for x, y, t in points if t.date() == day]
        before = dict(centers)
        for _ in range(steps):
            groups = {c: [] for c in centers}
            for x, y in of_day:
                groups[min(centers, key=lambda c: (math.dist((x, y), centers[c]), c))].append((x, y))
            centers = {c: (sum(x for x, _ in g) / len(g), sum(y for _, y in g) / len(g)) if g else centers[c]
                       for c, g in groups.items()}
        out += [(day, c, *centers[c], len(groups[c]), math.dist(centers[c], before[c])) for c in centers]
    return out


def test_daily_drift_matches_a_plain_loop_and_goes_on_without_earlier_points(spark, scratch):
    start, random_places = dt.datetime(1969, 12, 30, 23, 30), random.Random(3)
    points = [(random_places.random() * 9, random_places.random() * 9, start + dt.timedelta(hours=5 * i)) for i in range(60)]
    points = [p for p in points if p[2].date() != dt.date(1970, 1, 4)]
    centers = {1: (0.0, 0.0), 2: (9.0, 9.0), 5: (3.0, 8.0), 6: (500.0, 500.0)}
    first = Centers.from_rows([(c, *place) for c, place in centers.items()])

    def table(rows):
        odd = [(None, 1.0, start), (float("nan"), 1.0, start), (1.0, float("inf"), start)]
        return spark.createDataFrame(rows + odd, "x double, y double, taken_at timestamp")

    expected = plain_drift(points, centers, 3)
    assert_same_bag(rows(clustering.daily_drift(table(points), first, f"{scratch}/whole", 3)), expected)
    earlier = [p for p in points if p[2].date() < dt.date(1970, 1, 3)]
    clustering.daily_drift(table(earlier), first, f"{scratch}/parts", 3)
    later = table([p for p in points if p not in earlier])
    for _ in range(2):
        assert_same_bag(rows(clustering.daily_drift(later, first, f"{scratch}/parts", 3)), expected)
    with pytest.raises(ValueError, match="steps"):
        clustering.daily_drift(later, first, f"{scratch}/parts", 4)
    assert clustering.daily_drift(table([]), first, f"{scratch}/none").collect() == []


def test_nearest_search_holds_few_distances_at_once():
    x, centers = np.linspace(0, 99, 10_000), Centers.from_rows([(i, float(i), 0.0) for i in range(100)])
    tracemalloc.start()
    found, _ = clustering._nearest_kernel(x, np.zeros_like(x), centers, False, True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.abs(found - x) <= 0.5 + 1e-9).all()
    assert peak < 2_000_000


def test_steps_compare_every_point_only_when_no_cluster_changed_its_size(spark, monkeypatch):
    compared, moved = [], clustering._moved
    monkeypatch.setattr(clustering, "_moved", lambda *args: compared.append(moved(*args)) or compared[-1])
    pts = _points(spark, [(v, 0.0) for v in (0.0, 1.0, 2.0, 3.0, 10.0, 11.0)])
    start = Centers.from_rows([(0, 0.0, 0.0), (1, 1.0, 0.0)])
    got = rows(clustering.kmeans(pts, start, steps=50, squared=True, until_stable=True))
    assert got == [(0, 1.5, 0.0, 4, 4), (1, 10.5, 0.0, 2, 4)]
    assert compared == [0]

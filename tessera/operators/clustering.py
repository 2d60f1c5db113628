"""K-means from caller-supplied centroids.

Shape of the work at scale: the points are the big side and the centroids are small
(k rows). Each step therefore

1. broadcasts the k centroids to an Arrow-batched pandas UDF,
2. assigns every point to its nearest centroid with a vectorised NumPy arg-min
   (no shuffle of the points, no points x centroids cross join),
3. partially aggregates ``(sum_x, sum_y, n)`` per centroid inside each task, so the
   shuffle carries at most k rows per task, and
4. brings the k new centroids to the driver for the next step.

Ties: ``tie='first'`` gives the least cid among equally near centroids, ``tie='last'``
the greatest. ``squared=True`` compares ``dx*dx + dy*dy``; ``squared=False`` compares
its square root, which can make two slightly different squares equal.
Rows whose x or y is NULL or NaN get a NULL cid and are left out of every mean.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite_point, is_valid_point
from tessera.session import new_work_dir, ship_package
from tessera.sources.storage import attempt_folder, bind_store, checksum, child_names, committed_units

# Distance cells evaluated at once per task: a rows x k matrix that fits the processor's cache.
_CELLS_PER_CHUNK = 1 << 15

# Tasks per core where each row costs much more than its bytes suggest.
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Centers:
    """A bounded centroid set held on the driver, ordered by ``cid``."""

    cid: np.ndarray
    cx: np.ndarray
    cy: np.ndarray

    @classmethod
    def from_rows(cls, rows) -> "Centers":
        rows = sorted(rows, key=lambda r: r[0])
        cids = [int(r[0]) for r in rows]
        if len(set(cids)) != len(cids):
            raise ValueError("centroid ids must be unique")
        return cls(np.array(cids, dtype=np.int64),
                   np.array([float(r[1]) for r in rows], dtype=np.float64),
                   np.array([float(r[2]) for r in rows], dtype=np.float64))

    @classmethod
    def collect(cls, centroids: "DataFrame | Centers") -> "Centers":
        """Bring ``cid, cx, cy`` to the driver, refusing an empty set."""
        if isinstance(centroids, Centers):
            return centroids
        rows = centroids.select("cid", "cx", "cy").collect()
        if not rows:
            raise ValueError("the centroid set is empty")
        return cls.from_rows([(r[0], r[1], r[2]) for r in rows])

    def __len__(self) -> int:
        return len(self.cid)

    def rows(self) -> list[tuple[int, float, float]]:
        return [(int(c), float(x), float(y)) for c, x, y in zip(self.cid, self.cx, self.cy)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), "cid int, cx double, cy double")


def _nearest_kernel(x: np.ndarray, y: np.ndarray, centers: Centers, last: bool, squared: bool):
    """Arg-min over centroids for arrays of points; returns (index, distance)."""
    k = len(centers)
    n = len(x)
    idx = np.zeros(n, dtype=np.int64)
    best = np.empty(n, dtype=np.float64)
    step = max(1, _CELLS_PER_CHUNK // k)
    for s in range(0, n, step):
        e = min(n, s + step)
        d = x[s:e, None] - centers.cx
        d *= d
        dy = y[s:e, None] - centers.cy
        dy *= dy
        d += dy
        if not squared:
            np.sqrt(d, out=d)
        j = (k - 1 - np.argmin(d[:, ::-1], axis=1)) if last else np.argmin(d, axis=1)
        idx[s:e] = j
        best[s:e] = d[np.arange(e - s), j]
    return idx, best


def _shipped(centers: "Centers"):
    """A zero-argument accessor for ``centers``, which each executor receives once."""
    ship_package(SparkSession.active())
    handle = SparkContext.getOrCreate().broadcast(centers)
    return lambda: handle.value


def nearest(x: Column | str, y: Column | str, centers: Centers, tie: str = "first",
            squared: bool = True) -> Column:
    """``struct<cid:int, dist:double>`` of the nearest centroid; NULL fields for invalid points."""
    if tie not in ("first", "last"):
        raise ValueError("tie must be 'first' or 'last'")
    last = tie == "last"
    shipped = _shipped(centers)

    @F.pandas_udf("cid int, dist double")
    def nearest_centroid(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        local = shipped()
        xa = xs.to_numpy(dtype=np.float64, na_value=np.nan)
        ya = ys.to_numpy(dtype=np.float64, na_value=np.nan)
        idx, best = _nearest_kernel(xa, ya, local, last, squared)
        bad = np.isnan(xa) | np.isnan(ya)
        cid = pd.array(local.cid[idx], dtype="Int32")
        cid[bad] = pd.NA
        dist = pd.array(best, dtype="Float64")
        dist[bad] = pd.NA
        return pd.DataFrame({"cid": cid, "dist": dist})

    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return nearest_centroid(xc, yc)


def assign_nearest(points: DataFrame, centroids: DataFrame | Centers, tie: str = "first",
                   squared: bool = True, x: str = "x", y: str = "y", cid: str = "cid",
                   distance: str | None = None) -> DataFrame:
    """Add the nearest centroid's id (and optionally its distance) to every point row."""
    centers = Centers.collect(centroids)
    out = points.withColumn("_nearest", nearest(x, y, centers, tie, squared))
    out = out.withColumn(cid, F.col("_nearest.cid"))
    if distance:
        out = out.withColumn(distance, F.col("_nearest.dist"))
    return out.drop("_nearest")


def kmeans_partials(points: DataFrame, centroids: DataFrame | Centers, by: tuple[str, ...] = (),
                    tie: str = "first", squared: bool = True, x: str = "x", y: str = "y") -> DataFrame:
    """Mergeable partial sums of one assignment step: ``*by, cid, sum_x, sum_y, n``.

    Only groups with at least one point appear. Partial sums of disjoint portions of the
    points add up to the partial sums of their union.
    """
    valid = points.where(is_valid_point(x, y)).select(*by, x, y)
    assigned = assign_nearest(valid, centroids, tie, squared, x, y)
    return assigned.groupBy(*by, "cid").agg(
        F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"), F.count(F.lit(1)).alias("n"))


def merge_partials(partials: DataFrame, centroids: DataFrame | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Add up partial sums per centroid and divide: ``*by, cid, cx, cy, n``.

    With ``centroids`` every centroid of the set gets a row (n = 0 and NaN means when it
    attracted no point); without it only centroids with points appear.
    """
    totals = partials.groupBy(*by, "cid").agg(
        F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"), F.sum("n").alias("n"))
    if centroids is not None:
        totals = centroids.select("cid").distinct().join(totals, "cid", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")

    def mean(total: str) -> Column:
        return F.when(n > 0, F.col(total) / n).otherwise(F.lit(float("nan")))

    return totals.select(*by, F.col("cid").cast("int").alias("cid"),
                         mean("sum_x").alias("cx"), mean("sum_y").alias("cy"), n.alias("n"))


def kmeans_step(points: DataFrame, centroids: DataFrame | Centers, tie: str = "first",
                squared: bool = True, keep_empty: bool = False, by: tuple[str, ...] = (),
                x: str = "x", y: str = "y") -> DataFrame:
    """One Lloyd step: ``*by, cid, cx, cy, n``.

    ``keep_empty=False`` drops centroids without points (k may shrink);
    ``keep_empty=True`` keeps them with n = 0 and NaN coordinates.
    """
    centers = Centers.collect(centroids)
    partials = kmeans_partials(points, centers, by, tie, squared, x, y)
    if keep_empty:
        if by:
            raise ValueError("keep_empty is only defined for a single group")
        return merge_partials(partials, centers.to_frame(points.sparkSession))
    return merge_partials(partials, None, by)


def cluster_sizes(points: DataFrame, centroids: DataFrame | Centers, tie: str = "first",
                  squared: bool = True, x: str = "x", y: str = "y") -> DataFrame:
    """Points per centroid, every centroid listed: ``cid, n``."""
    centers = Centers.collect(centroids)
    counts = kmeans_partials(points, centers, (), tie, squared, x, y).select("cid", "n")
    return (centers.to_frame(points.sparkSession).select("cid").join(counts, "cid", "left")
            .select("cid", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _moved(points: DataFrame, centers: Centers, previous: Centers, tie: str, squared: bool) -> int:
    """How many valid points have another nearest centroid than they had among the ``previous`` ones."""
    last = tie == "last"
    now_centers, before_centers = _shipped(centers), _shipped(previous)

    @F.pandas_udf("boolean")
    def changed(xs: pd.Series, ys: pd.Series) -> pd.Series:
        xa = xs.to_numpy(dtype=np.float64, na_value=np.nan)
        ya = ys.to_numpy(dtype=np.float64, na_value=np.nan)
        current, earlier = now_centers(), before_centers()
        now = current.cid[_nearest_kernel(xa, ya, current, last, squared)[0]]
        return pd.Series(now != earlier.cid[_nearest_kernel(xa, ya, earlier, last, squared)[0]])

    return points.where(changed("x", "y")).count()


def _step_totals(points: DataFrame, centers: Centers, tie: str, squared: bool) -> list:
    """Sums per centroid for one step over valid points."""
    assigned = points.withColumn("cid", nearest("x", "y", centers, tie, squared).getField("cid"))
    return assigned.groupBy("cid").agg(F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
                                       F.count(F.lit(1)).alias("n")).collect()


_STEP_SCHEMA = "cid int, cx double, cy double, n bigint, moved bigint"


def _store_step(spark: SparkSession, store_dir: str, step: int, rows: list, moved: int | None) -> None:
    """Write a finished step's centroids (and how many points moved in it, if they were compared) as one file."""
    frame = spark.createDataFrame([(*r, moved) for r in rows], _STEP_SCHEMA)
    frame.coalesce(1).write.mode("errorifexists").parquet(attempt_folder(store_dir, "step=", step))


def _load_step(spark: SparkSession, path: str) -> tuple[list, int | None]:
    rows = spark.read.schema(_STEP_SCHEMA).parquet(path).collect()
    moved = rows[0]["moved"] if rows else None
    return sorted([(r["cid"], r["cx"], r["cy"], r["n"]) for r in rows]), moved


def kmeans(points: DataFrame, centroids: DataFrame | Centers, steps: int = 5, tie: str = "first",
           squared: bool = False, until_stable: bool = False, store_dir: str | None = None,
           stop_after: int | None = None, x: str = "x", y: str = "y") -> DataFrame:
    """Iterate Lloyd steps from the given centroids: ``cid, cx, cy, n, steps_run``.

    * ``steps`` steps run (``until_stable=False``), or at most ``steps`` with an early stop
      after a step ``s >= 2`` in which no point changed its centroid (``until_stable=True``).
    * Centroids without points are dropped for all later steps.
    * The valid points are persisted once; each step reads them, never the source again.
    * With ``store_dir`` the centroids of every finished step are written to
      ``{store_dir}/step=NNNNN_<attempt>``; a later call with the same folder continues
      after the last committed step, so a stopped run never repeats or skips a step. Fewer
      ``steps`` than are stored give the centroids of that earlier step. A folder that holds
      steps over other points, from other centroids or by other rules raises an error.
    * ``stop_after`` ends the call after that step (used to stop and later resume a run).
    """
    spark = points.sparkSession
    centers = Centers.collect(centroids)
    previous: Centers | None = None
    counts: dict[int, int] = {}
    done = 0
    stable = False
    if store_dir is not None:
        bind_store(spark, store_dir, {
            "points": checksum(points.where(is_valid_point(x, y)).select(x, y)),
            "centroids": str(centers.rows()), "tie": tie, "squared": str(squared)})
        finished = committed_units(spark, store_dir, "step=")
        if finished:
            if sorted(finished) != list(range(1, len(finished) + 1)):
                raise ValueError(f"steps in {store_dir} are not contiguous: {sorted(finished)}")
            done = min(max(finished), steps)
        if done:
            last, moved = _load_step(spark, finished[done])
            previous = Centers.from_rows(_load_step(spark, finished[done - 1])[0]) if done >= 2 else centers
            centers = Centers.from_rows(last)
            counts = {r[0]: r[3] for r in last}
            # A resumed run must not step past a stop an earlier attempt already reached.
            stable = until_stable and moved == 0
    valid = (points.where(is_valid_point(x, y)).select(F.col(x).alias("x"), F.col(y).alias("y"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    step = done
    try:
        while step < steps and not stable:
            if stop_after is not None and step >= stop_after:
                break
            step += 1
            rows = _step_totals(valid, centers, tie, squared)
            new_rows = sorted((int(r["cid"]), r["sum_x"] / r["n"], r["sum_y"] / r["n"], int(r["n"]))
                              for r in rows if r["cid"] is not None)
            if not new_rows:
                raise ValueError("no valid point to cluster")
            # A cluster that grew or shrank shows that points moved; only equal sizes need a look at every point.
            sizes, moved = {r[0]: r[3] for r in new_rows}, None
            if until_stable and step >= 2 and sizes == counts:
                moved = _moved(valid, centers, previous, tie, squared)
            previous, centers, counts = centers, Centers.from_rows(new_rows), sizes
            if store_dir is not None:
                _store_step(spark, store_dir, step, new_rows, moved)
            stable = moved == 0
    finally:
        valid.unpersist()
    result = [(c, x_, y_, counts.get(c, 0), step) for c, x_, y_ in centers.rows()]
    return spark.createDataFrame(result, "cid int, cx double, cy double, n bigint, steps_run int")


def _min_distance_kernel(centers_list: list[Centers]):
    shipped = [_shipped(c) for c in centers_list]

    @F.pandas_udf("array<double>")
    def least_squared_distances(xs: pd.Series, ys: pd.Series) -> pd.Series:
        xa = xs.to_numpy(dtype=np.float64, na_value=np.nan)
        ya = ys.to_numpy(dtype=np.float64, na_value=np.nan)
        cols = [_nearest_kernel(xa, ya, get(), False, True)[1] for get in shipped]
        return pd.Series(list(np.stack(cols, axis=1)))

    return least_squared_distances


def clustering_cost(points: DataFrame, centroid_sets: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Per named set: valid point count and the sum of least squared distances.

    One scan of the points evaluates every set; the per-task partial sums are the only
    data that crosses the network.
    """
    rows = (centroid_sets.select("set_name", "cid", "cx", "cy").dropDuplicates(["set_name", "cid"])
            .collect())
    names = sorted({r["set_name"] for r in rows})
    sets = [Centers.from_rows([(r["cid"], r["cx"], r["cy"]) for r in rows if r["set_name"] == s])
            for s in names]
    valid = points.where(is_valid_point(x, y)).select(x, y)
    dists = valid.select(_min_distance_kernel(sets)(x, y).alias("d"))
    totals = dists.agg(F.count(F.lit(1)).alias("points"),
                       *[F.sum(F.col("d")[i]).alias(f"c{i}") for i in range(len(names))])
    pairs = F.array(*[F.struct(F.lit(s).alias("set_name"), F.col(f"c{i}").alias("cost"))
                      for i, s in enumerate(names)])
    return (totals.select("points", F.explode(pairs).alias("p"))
            .select("p.set_name", F.col("points").cast("bigint").alias("points"),
                    F.col("p.cost").cast("double").alias("cost")))


def _distances(x: Column, y: Column, centers: Centers) -> Column:
    """``array<double>``: the distance to each centroid, NULL where a coordinate is NULL."""
    shipped = _shipped(centers)

    @F.arrow_udf("array<double>")
    def distances(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local = shipped()
        k = len(local)
        step = max(1, _CELLS_PER_CHUNK // k)
        for xs, ys in batches:
            missing = (xs.is_null().to_numpy(zero_copy_only=False) | ys.is_null().to_numpy(zero_copy_only=False))
            xa, ya = xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)
            for s in range(0, len(xa), step):
                d = xa[s:s + step, None] - local.cx
                d *= d
                dy = ya[s:s + step, None] - local.cy
                dy *= dy
                d += dy
                np.sqrt(d, out=d)
                values = pa.array(d.ravel(), mask=np.repeat(missing[s:s + step], k))
                yield pa.ListArray.from_arrays(np.arange(len(d) + 1, dtype=np.int32) * k, values)

    return distances(x.cast("double"), y.cast("double"))


def distance_lists(points: DataFrame, centroids: DataFrame | Centers, x: str = "x",
                   y: str = "y") -> DataFrame:
    """Add ``distances``: per centroid in ascending cid, ``struct(distance, cx, cy)``.

    All centroids travel as one broadcast row, so the plan is the same for any number of them. A list is
    far larger than its point, so the points are first dealt evenly over several tasks per core; files of
    points are too small to make enough. NULL coordinates give NULL distances and NaN gives NaN.
    """
    centers = Centers.collect(centroids)
    spark, column = points.sparkSession, "centroid list"
    listed = spark.createDataFrame(pa.table({"cx": [centers.cx], "cy": [centers.cy]}))
    dealt = points.repartition(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return (dealt.withColumn("distances", _distances(F.col(x), F.col(y), centers))
            .crossJoin(F.broadcast(listed.select(F.struct("cx", "cy").alias(column))))
            .withColumn("distances", F.arrays_zip(F.col("distances").alias("distance"), F.col(column)["cx"].alias("cx"),
                                                  F.col(column)["cy"].alias("cy")))
            .drop(column))


def sampled_step(points: DataFrame, centroids: DataFrame | Centers, fraction: float, seed: int = 42,
                 tie: str = "first", squared: bool = True, x: str = "x", y: str = "y") -> DataFrame:
    """Estimate one step from a Bernoulli sample: ``cid, cx, cy, n, n_est``.

    Each task samples its own rows (no shuffle, no global count), so the cost of the step
    falls with ``fraction``. ``n`` is the sampled count and ``n_est = n / fraction`` the
    estimated full count; means are unbiased for clusters that the sample hits.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = points.where(is_valid_point(x, y)).sample(withReplacement=False, fraction=fraction, seed=seed)
    step = kmeans_step(sample, centroids, tie=tie, squared=squared, x=x, y=y)
    return step.withColumn("n_est", F.col("n") / F.lit(fraction))


def fit_spread_seeding(points: DataFrame, k: int, seed: int = 42, max_iter: int = 50, tol: float = 1e-6,
                       x: str = "x", y: str = "y") -> DataFrame:
    """Fit k centroids with randomized spread-out seeding (k-means||), then Lloyd to convergence.

    Uses Spark ML's distributed k-means, whose initialisation oversamples candidate centres
    in a few passes and reclusters the weighted candidates on the driver, so the number of
    passes does not grow with k. After ``max_iter`` of its steps at most, steps go on until no
    point changes its centroid. Returns ``cid, cx, cy, n`` over the valid points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    valid = points.where(is_valid_point(x, y)).select(x, y)
    features = VectorAssembler(inputCols=[x, y], outputCol="features").transform(valid)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||").fit(features)
    fitted = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    return kmeans(points, Centers.from_rows(fitted), steps=sys.maxsize, until_stable=True, x=x, y=y).drop("steps_run")


def _two_nearest(x: str, y: str, centers: Centers) -> Column:
    """``struct<cid, nearest, second>``: the nearest centroid and the distances to it and to the next one."""
    shipped = _shipped(centers)

    @F.pandas_udf("cid int, nearest double, second double")
    def two_nearest(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        local, parts = shipped(), []
        rows = max(1, _CELLS_PER_CHUNK // len(local))
        for start in range(0, len(xs), rows):
            dx = xs.to_numpy()[start:start + rows, None] - local.cx
            dy = ys.to_numpy()[start:start + rows, None] - local.cy
            distance = np.sqrt(dx * dx + dy * dy)
            each, first = np.arange(len(distance)), np.argmin(distance, axis=1)
            nearest = distance[each, first]
            distance[each, first] = np.inf
            parts.append(pd.DataFrame({"cid": local.cid[first].astype(np.int32), "nearest": nearest,
                                       "second": distance.min(axis=1)}))
        return pd.concat(parts) if parts else pd.DataFrame({"cid": [], "nearest": [], "second": []})

    return two_nearest(x, y)


def cluster_quality(points: DataFrame, centroids: DataFrame | Centers, x: str = "x", y: str = "y") -> DataFrame:
    """How tight each cluster is and how far from its neighbours, one row per centroid.

    ``n`` points have the centroid as their nearest (least cid on ties), ``mean_distance`` and ``max_distance``
    from it. ``separation`` is the mean of (b - a) / b, where a is a point's distance to its
    centroid and b that to the next one: near 1 for clusters far apart, 0 for points halfway between two.
    It is NULL with a single centroid. Centroids without points have n = 0 and NULLs.
    """
    centers = Centers.collect(centroids)
    found = points.where(is_finite_point(x, y)).select(_two_nearest(x, y, centers).alias("d")).select("d.*")
    margin = F.when(F.col("second") > 0, (F.col("second") - F.col("nearest")) / F.col("second")).otherwise(0.0)
    measured = found.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"), F.avg("nearest").alias("mean_distance"), F.max("nearest").alias("max_distance"),
        F.avg(F.when(F.lit(len(centers) > 1), margin)).alias("separation"))
    return (centers.to_frame(points.sparkSession).select("cid").join(measured, "cid", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))


_DAY_SCHEMA = "day date, cid int, cx double, cy double, n bigint, moved double"


def daily_drift(points: DataFrame, centroids: DataFrame | Centers, store_dir: str, steps: int = 5, x: str = "x",
                y: str = "y", time: str = "taken_at") -> DataFrame:
    """Centroids that each UTC day's points refit from those of the day before: ``day, cid, cx, cy, n, moved``.

    A day runs ``steps`` steps over its own points. A centroid without points stays where it is, with n = 0.
    ``moved`` is the distance between its places at the start and the end of the day. Days without points
    have no rows.

    Every finished day is stored in ``store_dir``. A later call goes on from the last stored day and only needs
    the points of later days; points that come late for a stored day are left out. A folder of a run with other
    starting centroids or steps raises an error.
    """
    spark, centers = points.sparkSession, Centers.collect(centroids)
    bind_store(spark, store_dir, {"centroids": str(centers.rows()), "steps": str(steps)})
    stored = committed_units(spark, store_dir, "day=")
    new = points.where(is_finite_point(x, y) & F.col(time).isNotNull())
    epoch = dt.date(1970, 1, 1).toordinal()
    if stored:
        last = max(stored)
        new = new.where(F.col(time) >= F.timestamp_seconds(F.lit((last + 1 - epoch) * 86400)))
        centers = Centers.collect(spark.read.schema(_DAY_SCHEMA).parquet(stored[last]))
    # Ranges over the places too, so that a day with most of the points is spread over many tasks.
    by_day, day = new_work_dir(spark, "points-by-day"), F.floor(F.unix_seconds(time) / 86400) + epoch
    (new.select(F.col(x).alias("x"), F.col(y).alias("y"), day.cast("int").alias("day"))
     .repartitionByRange("day", "x", "y").write.partitionBy("day").parquet(by_day))
    for number in sorted(int(name[4:]) for name in child_names(spark, by_day) if name.startswith("day=")):
        of_day = spark.read.schema("x double, y double").parquet(f"{by_day}/day={number}").persist()
        before, counts = centers, {}
        for _ in range(steps):
            sums = {r["cid"]: r for r in _step_totals(of_day, centers, "first", False)}
            counts = {c: r["n"] for c, r in sums.items()}
            centers = Centers.from_rows([
                (c, sums[c]["sum_x"] / counts[c], sums[c]["sum_y"] / counts[c]) if c in sums else (c, cx, cy)
                for c, cx, cy in centers.rows()])
        of_day.unpersist()
        moved = np.hypot(centers.cx - before.cx, centers.cy - before.cy)
        rows = [(dt.date.fromordinal(number), *row, counts.get(row[0], 0), float(m)) for row, m in zip(centers.rows(), moved)]
        path = attempt_folder(store_dir, "day=", number)
        spark.createDataFrame(rows, _DAY_SCHEMA).coalesce(1).write.parquet(path)
        stored[number] = path
    return spark.read.schema(_DAY_SCHEMA).parquet(*stored.values()) if stored else spark.createDataFrame([], _DAY_SCHEMA)


def stored_steps(spark: SparkSession, store_dir: str) -> DataFrame:
    """Centroids of every committed step of a stored run: ``step, cid, cx, cy, n``."""
    frames = [spark.read.schema(_STEP_SCHEMA).parquet(path).select(F.lit(step).alias("step"), "cid", "cx", "cy", "n")
              for step, path in sorted(committed_units(spark, store_dir, "step=").items())]
    if not frames:
        return spark.createDataFrame([], "step int, cid int, cx double, cy double, n bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cost_per_step(points: DataFrame, store_dir: str, x: str = "x", y: str = "y") -> DataFrame:
    """``step, points, cost`` for the centroids stored after each step of a run.

    Every step's centroid set is evaluated in the same single scan of the points, as the
    named sets of ``clustering_cost`` are.
    """
    steps = stored_steps(points.sparkSession, store_dir).select(
        F.col("step").cast("string").alias("set_name"), "cid", "cx", "cy")
    return (clustering_cost(points, steps, x, y)
            .select(F.col("set_name").cast("int").alias("step"), "points", "cost"))

"""K-means jobs over the point measurements and the named centroid sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite_point
from tessera.functions.text import delimited_line, tuple_line
from tessera.operators import clustering, coreset, quality
from tessera.operators.clustering import Centers
from tessera.plans.tables import SCHEMAS, load
from tessera.session import new_work_dir, table_path
from tessera.sources.centroids import centroid_set
from tessera.sources.delimited import write_lines

DEFAULT_CUT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "points")


def _centers(spark: SparkSession, tables_dir: str, set_name: str, max_cid: int | None = None) -> Centers:
    return Centers.collect(centroid_set(load(spark, tables_dir, "centroid_sets"), set_name, max_cid))


def _local(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a result of at most k rows once, so writing and returning it agree."""
    return spark.createDataFrame(df.collect(), df.schema)


def nearest_centroid(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                     tie: str = "first") -> DataFrame:
    """Every point row with the cid of its nearest centroid (NULL for NULL/NaN coordinates)."""
    points = _points(spark, tables_dir).select("point_id", "x", "y")
    return clustering.assign_nearest(points, _centers(spark, tables_dir, set_name), tie=tie, squared=True)


_VALID = "x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"
_SQ = "(p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)"


def _assign_sql(set_filter: str, distance: str, cid_order: str, points: str = "points",
                keep_invalid: bool = False, extra: str = "") -> str:
    where = "" if keep_invalid else f"WHERE {_VALID}"
    return f"""
SELECT p.*, (SELECT c.cid FROM centroid_sets c WHERE {set_filter}
             ORDER BY {distance}, c.cid {cid_order} LIMIT 1) AS cid{extra}
FROM (SELECT * FROM {points} {where}) p"""


NEAREST_CENTROID_SQL = f"""
SELECT point_id, x, y,
       CASE WHEN x IS NULL OR y IS NULL OR isnan(x) OR isnan(y) THEN NULL ELSE cid END AS cid
FROM ({_assign_sql("c.set_name = 'grid'", _SQ, "ASC", keep_invalid=True)})
"""


def kmeans_partials_by_source(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Per device and centroid: ``sum_x, sum_y, n`` of one assignment step (least cid ties)."""
    return clustering.kmeans_partials(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                                      by=("source",), tie="first", squared=True)


KMEANS_PARTIALS_BY_SOURCE_SQL = f"""
SELECT source, cid, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n
FROM ({_assign_sql("c.set_name = 'grid'", _SQ, "ASC")})
GROUP BY source, cid
"""


def kmeans_cluster_sizes(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Points nearest to each centroid of the set, zero for centroids with none."""
    return clustering.cluster_sizes(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                                    tie="first", squared=True)


KMEANS_CLUSTER_SIZES_SQL = f"""
SELECT c.cid, count(a.cid) AS n
FROM (SELECT DISTINCT cid FROM centroid_sets WHERE set_name = 'grid') c
LEFT JOIN ({_assign_sql("c.set_name = 'grid'", _SQ, "ASC")}) a ON a.cid = c.cid
GROUP BY c.cid
"""


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every centroid set: valid points and their total least squared distance."""
    return clustering.clustering_cost(_points(spark, tables_dir), load(spark, tables_dir, "centroid_sets"))


KMEANS_COST_SQL = f"""
SELECT s.set_name,
       (SELECT count(*) FROM points WHERE {_VALID}) AS points,
       (SELECT sum(d) FROM (SELECT (SELECT min({_SQ}) FROM centroid_sets c WHERE c.set_name = s.set_name) AS d
                            FROM (SELECT * FROM points WHERE {_VALID}) p)) AS cost
FROM (SELECT DISTINCT set_name FROM centroid_sets) s
"""


def kmeans_step_per_source(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """One independent k-means step for each device's points from the same centroid set."""
    return clustering.kmeans_step(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                                  tie="first", squared=True, by=("source",))


KMEANS_STEP_PER_SOURCE_SQL = f"""
SELECT source, cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, count(*) AS n
FROM ({_assign_sql("c.set_name = 'grid'", _SQ, "ASC")})
GROUP BY source, cid
"""


def point_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: the records clustering leaves out (NULL/NaN) or counts twice (repeats)."""
    return quality.point_quality(_points(spark, tables_dir))


POINT_QUALITY_REPORT_SQL = """
SELECT source, count(*) AS row_count, count(DISTINCT point_id) AS distinct_ids,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_xy,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND (isnan(x) OR isnan(y))) AS nan_xy,
       min(taken_at) AS first_at, max(taken_at) AS last_at
FROM points GROUP BY source
"""


def kmeans_step_job(spark: SparkSession, points_path: str, centroids_path: str, out_path: str,
                    set_name: str = "grid", max_centroids: int = 100) -> DataFrame:
    """One step from the set's first ``max_centroids`` centroids; writes ``cx,cy`` lines.

    Distances are Euclidean (square root), ties go to the greatest cid, and centroids
    without points are dropped.
    """
    points = spark.read.schema(SCHEMAS["points"]).parquet(points_path)
    sets = spark.read.schema(SCHEMAS["centroid_sets"]).parquet(centroids_path)
    centers = Centers.collect(centroid_set(sets, set_name, max_cid=max_centroids))
    result = _local(spark, clustering.kmeans_step(points, centers, tie="last", squared=False))
    write_lines(result.orderBy("cid"), out_path, delimited_line(["cx", "cy"]))
    return result


def kmeans_step(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                out_path: str | None = None) -> DataFrame:
    return kmeans_step_job(spark, table_path(tables_dir, "points"), table_path(tables_dir, "centroid_sets"),
                           out_path or new_work_dir(spark, "kmeans-step"), set_name)


_ROOT = f"sqrt({_SQ})"

KMEANS_STEP_JOB_SQL = f"""
SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, count(*) AS n
FROM ({_assign_sql("c.set_name = 'grid' AND c.cid < 100", _ROOT, "DESC")})
GROUP BY cid
"""


def kmeans_partial_sums_job(spark: SparkSession, points_path: str, centroids_path: str, out_path: str,
                            set_name: str = "grid", portions: int = 4) -> DataFrame:
    """One step through mergeable sums: per-portion partials, then a merge keeping every centroid.

    The points are split into ``portions`` by a hash of their id; each portion's partial
    sums are computed independently and the merge adds them up, which gives the same
    means for any split. Writes one ``cx,cy`` line per centroid (NaN for empty ones).
    """
    points = spark.read.schema(SCHEMAS["points"]).parquet(points_path)
    sets = spark.read.schema(SCHEMAS["centroid_sets"]).parquet(centroids_path)
    centers = Centers.collect(centroid_set(sets, set_name))
    portion = F.pmod(F.xxhash64("point_id"), F.lit(portions))
    partials = clustering.kmeans_partials(points.withColumn("portion", portion), centers,
                                          by=("portion",), tie="last", squared=True)
    merged = _local(spark, clustering.merge_partials(partials, centers.to_frame(spark)))
    write_lines(merged.orderBy("cid"), out_path, delimited_line(["cx", "cy"]))
    return merged


def kmeans_partial_sums(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                        out_path: str | None = None) -> DataFrame:
    return kmeans_partial_sums_job(spark, table_path(tables_dir, "points"), table_path(tables_dir, "centroid_sets"),
                                   out_path or new_work_dir(spark, "kmeans-partials"), set_name)


KMEANS_PARTIAL_SUMS_JOB_SQL = f"""
SELECT c.cid,
       CASE WHEN count(a.cid) > 0 THEN sum(a.x) / count(a.cid) ELSE 'NaN'::DOUBLE END AS cx,
       CASE WHEN count(a.cid) > 0 THEN sum(a.y) / count(a.cid) ELSE 'NaN'::DOUBLE END AS cy,
       count(a.cid) AS n
FROM (SELECT DISTINCT cid FROM centroid_sets WHERE set_name = 'grid') c
LEFT JOIN ({_assign_sql("c.set_name = 'grid'", _SQ, "DESC")}) a ON a.cid = c.cid
GROUP BY c.cid
"""


def kmeans_merge_partials(spark: SparkSession, tables_dir: str, set_name: str = "grid",
                          cut: dt.datetime = DEFAULT_CUT, store_dir: str | None = None) -> DataFrame:
    """Store partial sums of the points before ``cut`` and after it, then merge the stored tables.

    The merge reads only the two small partial-sum tables, never the points again, which
    is how a new portion of points is folded into an earlier result.
    """
    store = store_dir or new_work_dir(spark, "kmeans-portions")
    points = _points(spark, tables_dir)
    centers = _centers(spark, tables_dir, set_name)
    before = F.col("taken_at") < F.lit(cut)
    for name, portion in (("earlier", points.where(before)), ("later", points.where(~before))):
        clustering.kmeans_partials(portion, centers, tie="last", squared=True) \
            .write.mode("errorifexists").parquet(f"{store}/{name}")
    stored = spark.read.parquet(f"{store}/earlier", f"{store}/later")
    return clustering.merge_partials(stored, centers.to_frame(spark))


KMEANS_MERGE_PARTIALS_SQL = KMEANS_PARTIAL_SUMS_JOB_SQL


def kmeans_five_steps(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5,
                      out_path: str | None = None) -> DataFrame:
    """A fixed number of k-means steps (Euclidean, least cid ties); writes ``(cx,cy)`` lines."""
    result = clustering.kmeans(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                               steps=steps, tie="first", squared=False).drop("steps_run")
    write_lines(result.orderBy("cid"), out_path or new_work_dir(spark, "kmeans-steps"), tuple_line(["cx", "cy"]))
    return result


def _steps_ctes(steps: int, distance: str, cid_order: str, set_filter: str = "set_name = 'grid'") -> list[str]:
    """CTEs ``c0`` .. ``c{steps}`` of chained Lloyd steps over the valid points ``p``."""
    parts = [f"c0 AS (SELECT cid, cx, cy, 0 AS n FROM centroid_sets WHERE {set_filter})",
             f"p AS (SELECT x, y FROM points WHERE {_VALID})"]
    for i in range(1, steps + 1):
        parts.append(f"""a{i} AS (SELECT p.x, p.y, (SELECT c.cid FROM c{i - 1} c
                 ORDER BY {distance}, c.cid {cid_order} LIMIT 1) AS cid FROM p)""")
        parts.append(f"""c{i} AS (SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, count(*) AS n
                 FROM a{i} GROUP BY cid)""")
    return parts


def _steps_sql(steps: int, distance: str, cid_order: str, set_filter: str = "set_name = 'grid'") -> str:
    """Chained SQL for a fixed number of Lloyd steps; empty centroids drop out."""
    parts = _steps_ctes(steps, distance, cid_order, set_filter)
    return "WITH " + ",\n".join(parts) + f"\nSELECT cid, cx, cy, n FROM c{steps}"


KMEANS_FIVE_STEPS_SQL = _steps_sql(5, _ROOT, "ASC")
KMEANS_RESUME_SQL = KMEANS_FIVE_STEPS_SQL


def _until_stable_sql(max_steps: int, set_filter: str = "set_name = 'grid'") -> str:
    """Chained SQL for steps until no point moves (after a step of at least 2) or ``max_steps``."""
    parts = [f"c0 AS (SELECT cid, cx, cy FROM centroid_sets WHERE {set_filter})",
             f"p AS (SELECT row_number() OVER () AS rid, x, y FROM points WHERE {_VALID})"]
    for i in range(1, max_steps + 1):
        parts.append(f"""a{i} AS (SELECT p.rid, p.x, p.y, (SELECT c.cid FROM c{i - 1} c
                 ORDER BY {_SQ}, c.cid LIMIT 1) AS cid FROM p)""")
        parts.append(f"""c{i} AS (SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, count(*) AS n
                 FROM a{i} GROUP BY cid)""")
    moves = " UNION ALL ".join(
        f"SELECT {i} AS step, count(*) FILTER (WHERE a.cid <> b.cid) AS moved "
        f"FROM a{i} a JOIN a{i - 1} b ON a.rid = b.rid" for i in range(2, max_steps + 1))
    parts.append(f"stop AS (SELECT coalesce(min(step) FILTER (WHERE moved = 0), {max_steps}) AS s FROM ({moves}))")
    finals = " UNION ALL ".join(f"SELECT {i} AS step, cid, cx, cy, n FROM c{i}" for i in range(1, max_steps + 1))
    parts.append(f"finals AS ({finals})")
    return ("WITH " + ",\n".join(parts) +
            "\nSELECT cid, cx, cy, n, CAST(step AS INTEGER) AS steps_run FROM finals WHERE step = (SELECT s FROM stop)")


KMEANS_UNTIL_STABLE_SQL = _until_stable_sql(50)


def kmeans_until_stable(spark: SparkSession, tables_dir: str, set_name: str = "grid", max_steps: int = 50,
                        store_dir: str | None = None) -> DataFrame:
    """Steps until no point changes its centroid (or ``max_steps``), centroids stored per step."""
    return clustering.kmeans(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                             steps=max_steps, tie="first", squared=True, until_stable=True,
                             store_dir=store_dir or new_work_dir(spark, "kmeans-stable"))


def kmeans_resume(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5,
                  stop_after: int = 2, store_dir: str | None = None) -> DataFrame:
    """A fixed-step run stopped after ``stop_after`` steps and resumed from its stored centroids."""
    store = store_dir or new_work_dir(spark, "kmeans-resume")
    points = _points(spark, tables_dir)
    centers = _centers(spark, tables_dir, set_name)
    clustering.kmeans(points, centers, steps=steps, tie="first", squared=False, store_dir=store,
                      stop_after=stop_after)
    return clustering.kmeans(points, centers, steps=steps, tie="first", squared=False,
                             store_dir=store).drop("steps_run")


def centroid_distance_lists(spark: SparkSession, tables_dir: str, set_name: str = "grid") -> DataFrame:
    """Every point row with its distances to all centroids of the set, in ascending cid."""
    points = _points(spark, tables_dir).select("point_id", "x", "y")
    return clustering.distance_lists(points, _centers(spark, tables_dir, set_name))


def kmeans_sample_step(spark: SparkSession, tables_dir: str, set_name: str = "grid", fraction: float = 0.1,
                       seed: int = 42) -> DataFrame:
    """One k-means step estimated from a ``fraction`` sample of the valid points."""
    return clustering.sampled_step(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                                   fraction, seed)


def kmeans_plus_plus_fit(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """k centroids fitted to all valid points without given starting centroids."""
    return clustering.fit_spread_seeding(_points(spark, tables_dir), k, seed)


def kmeans_cost_per_step(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5,
                         store_dir: str | None = None) -> DataFrame:
    """Clustering cost after every step of a stored fixed-step run (Euclidean, least cid ties)."""
    store = store_dir or new_work_dir(spark, "kmeans-cost-steps")
    points = _points(spark, tables_dir)
    clustering.kmeans(points, _centers(spark, tables_dir, set_name), steps=steps, tie="first", squared=False,
                      store_dir=store)
    return clustering.cost_per_step(points, store)


def _cost_per_step_sql(steps: int) -> str:
    parts = _steps_ctes(steps, _ROOT, "ASC")
    costs = " UNION ALL ".join(
        f"SELECT {i} AS step, (SELECT count(*) FROM p) AS points, "
        f"(SELECT sum((SELECT min({_SQ}) FROM c{i} c)) FROM p) AS cost" for i in range(1, steps + 1))
    return "WITH " + ",\n".join(parts) + f"\nSELECT CAST(step AS INTEGER) AS step, points, cost FROM ({costs})"


KMEANS_COST_PER_STEP_SQL = _cost_per_step_sql(5)

CENTROID_DISTANCE_LISTS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, point_id, x, y FROM points),
c AS (SELECT cid, cx, cy FROM centroid_sets WHERE set_name = 'grid')
SELECT any_value(p.point_id) AS point_id, any_value(p.x) AS x, any_value(p.y) AS y,
       list({{'distance': sqrt({_SQ}), 'cx': c.cx, 'cy': c.cy}} ORDER BY c.cid) AS distances
FROM p CROSS JOIN c
GROUP BY p.rid
"""


def kmeans_cluster_quality(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5) -> DataFrame:
    """How tight the clusters are after ``steps`` steps and how well they are separated."""
    points = _points(spark, tables_dir).where(is_finite_point())
    return clustering.cluster_quality(points, clustering.kmeans(points, _centers(spark, tables_dir, set_name), steps))


KMEANS_CLUSTER_QUALITY_SQL = f"""
WITH c AS MATERIALIZED (SELECT cid, cx, cy FROM ({KMEANS_FIVE_STEPS_SQL})),
p AS (SELECT row_number() OVER () AS i, x, y FROM points WHERE isfinite(x) AND isfinite(y)),
d AS (SELECT i, c.cid, {_ROOT} AS d, row_number() OVER (PARTITION BY i ORDER BY {_ROOT}, c.cid) AS place
      FROM p CROSS JOIN c),
n AS (SELECT max(cid) FILTER (place = 1) AS cid, max(d) FILTER (place = 1) AS a, max(d) FILTER (place = 2) AS b
      FROM d WHERE place <= 2 GROUP BY i)
SELECT c.cid, count(n.cid) AS n, avg(a) AS mean_distance, max(a) AS max_distance,
       avg(CASE WHEN b > 0 THEN (b - a) / b WHEN b = 0 THEN 0 END) AS separation
FROM c LEFT JOIN n ON n.cid = c.cid GROUP BY c.cid
"""


def kmeans_daily_drift(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5,
                       store_dir: str | None = None) -> DataFrame:
    """Every day's centroids, refitted from those of the day before, and how far each moved."""
    return clustering.daily_drift(_points(spark, tables_dir), _centers(spark, tables_dir, set_name),
                                  store_dir or new_work_dir(spark, "daily-centroids"), steps)


def kmeans_coreset_fit(spark: SparkSession, tables_dir: str, size: int = 20_000) -> DataFrame:
    """At most about ``size`` weighted points that stand for all points in k-means."""
    return coreset.weighted_sample(_points(spark, tables_dir), size)


def weighted_centroids(spark: SparkSession, tables_dir: str, set_name: str = "grid", steps: int = 5) -> DataFrame:
    """Centroids fitted from a named starting set on the weighted points alone."""
    return coreset.weighted_kmeans(kmeans_coreset_fit(spark, tables_dir), _centers(spark, tables_dir, set_name), steps)

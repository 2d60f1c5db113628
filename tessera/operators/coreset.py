"""A small weighted set of points that stands for all of them in k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite_point
from tessera.operators.clustering import Centers, assign_nearest
from tessera.session import new_work_dir

#: Rough centres that tell dense places from remote ones.
ROUGH_CENTRES = 50


def weighted_sample(points: DataFrame, size: int = 20_000, seed: int = 42, x: str = "x", y: str = "y") -> DataFrame:
    """``x, y, weight``: at most about ``size`` of the points, each standing for ``weight`` of them.

    A point is drawn with a chance that is the mean of three shares: one that is equal for all points, its share
    of all squared distances to a few rough centres, and an equal share among the points of its own
    centre. Remote points and small remote groups, which decide costs, are thus likely to be there, and
    each weight is one over the chance. The cost of any centroids on the sample is then an unbiased
    estimate of their cost on all points; its error falls with the square root of ``size``. The number
    drawn varies, so 5 % of the size is kept free; it is smaller where small groups are drawn whole. Up to
    that many points are all returned, with weight 1.

    Rows whose coordinates aren't finite numbers are left out, repeated rows count again, and an empty
    table gives no rows. Points are read three times and never shuffled.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    valid = points.where(is_finite_point(x, y)).select(F.col(x).alias("x"), F.col(y).alias("y"))
    total, wanted = valid.count(), int(size * 0.95)
    if total <= wanted:
        return valid.withColumn("weight", F.lit(1.0))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        valid.sample(min(1.0, 50 * size / total), seed))
    model = KMeans(k=ROUGH_CENTRES, seed=seed, maxIter=2).fit(features)
    rough = Centers.from_rows([(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())])
    measured = assign_nearest(valid, rough, distance="cost")
    # One row per rough centre.
    groups = measured.groupBy("cid").agg(F.count(F.lit(1)).alias("members"), F.sum("cost").alias("costs")).collect()
    costs = sum(g["costs"] for g in groups)
    remote = F.col("cost") / costs if costs else F.lit(1 / total)
    members = spark.createDataFrame([(g["cid"], g["members"]) for g in groups], "cid int, members bigint")
    chance = F.least(F.lit(1.0), (remote + 1 / total + 1 / (len(groups) * F.col("members"))) * (wanted / 3))
    path = new_work_dir(spark, "weighted-points")
    (measured.join(F.broadcast(members), "cid").withColumn("chance", chance).where(F.rand(seed) < F.col("chance"))
     .select("x", "y", (1 / F.col("chance")).alias("weight")).write.parquet(path))
    return spark.read.schema("x double, y double, weight double").parquet(path)


def weighted_kmeans(sample: DataFrame, centroids: DataFrame | Centers, steps: int = 5) -> DataFrame:
    """``cid, cx, cy, weight`` after k-means steps on a weighted set alone; centroids without points are dropped."""
    centers, spark = Centers.collect(centroids), sample.sparkSession
    rows = [(*row, 0.0) for row in centers.rows()]
    for _ in range(steps):
        sums = (assign_nearest(sample, centers, squared=False).groupBy("cid")
                .agg(F.sum(F.col("x") * F.col("weight")).alias("x"), F.sum(F.col("y") * F.col("weight")).alias("y"),
                     F.sum("weight").alias("weight")).collect())
        if not sums:
            raise ValueError("the weighted set is empty")
        rows = sorted((r["cid"], r["x"] / r["weight"], r["y"] / r["weight"], r["weight"]) for r in sums)
        centers = Centers.from_rows(rows)
    return spark.createDataFrame(rows, "cid int, cx double, cy double, weight double")

"""One-pass validation reports over the input tables.

Each report ends in a single aggregation (per source, or one row), so only partial
aggregates and distinct values cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_quality(points: DataFrame) -> DataFrame:
    """Per source: rows, distinct ids, NULL and NaN coordinates, first and last time."""
    nulls = F.col("x").isNull() | F.col("y").isNull()
    nans = ~nulls & (F.isnan("x") | F.isnan("y"))
    return points.groupBy("source").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("point_id").alias("distinct_ids"),
        F.count(F.when(nulls, 1)).alias("null_xy"),
        F.count(F.when(nans, 1)).alias("nan_xy"),
        F.min("taken_at").alias("first_at"),
        F.max("taken_at").alias("last_at"),
    )


def edge_list_quality(edges: DataFrame) -> DataFrame:
    """One row: NULL endpoints, self-loops, distinct rows and edges, distinct nodes.

    Each edge row is expanded into its two endpoints (the first copy carries the row
    statistics), so one aggregation computes every figure.
    """
    src, dst = F.col("src"), F.col("dst")
    ends = edges.select(
        src, dst, "seen_at",
        F.explode(F.array(F.struct(src.alias("node"), F.lit(True).alias("first")),
                          F.struct(dst.alias("node"), F.lit(False).alias("first")))).alias("e"))
    first = F.col("e.first")
    return ends.agg(
        F.count(F.when(first, 1)).alias("row_count"),
        F.count(F.when(first & src.isNull(), 1)).alias("null_src"),
        F.count(F.when(first & dst.isNull(), 1)).alias("null_dst"),
        F.count(F.when(first & (src == dst), 1)).alias("self_loops"),
        # A struct is never NULL, so rows whose fields are NULL still count, NULLs equal.
        F.countDistinct(F.when(first, F.struct(src, dst, F.col("seen_at")))).alias("distinct_rows"),
        F.countDistinct(F.when(first & src.isNotNull() & dst.isNotNull(), F.struct(src, dst)))
        .alias("distinct_edges"),
        F.countDistinct(F.col("e.node")).alias("nodes"),
    )


def adjacency_quality(adjacency: DataFrame) -> DataFrame:
    """One row: lines, distinct ids, empty lines, NULL elements, self-loops, dangling targets.

    Line statistics and the per-value "is some line's id" / "is some list's element"
    flags are unioned into one frame and finished by a single aggregation.
    """
    lines = adjacency.select(
        F.lit("line").alias("part"),
        F.col("id"),
        F.size("adjacent").alias("n"),
        F.size(F.filter("adjacent", lambda e: e.isNull())).alias("nulls"),
        F.size(F.filter("adjacent", lambda e: e == F.col("id"))).alias("loops"),
        F.lit(None).cast("boolean").alias("dangling"),
    )
    values = (adjacency.select(F.col("id").alias("v"), F.lit(True).alias("is_id"), F.lit(False).alias("is_target"))
              .unionByName(adjacency.select(F.explode("adjacent").alias("v"), F.lit(False).alias("is_id"),
                                            F.lit(True).alias("is_target")))
              .where(F.col("v").isNotNull())
              .groupBy("v").agg(F.max("is_id").alias("is_id"), F.max("is_target").alias("is_target"))
              .select(F.lit("value").alias("part"), F.lit(None).cast("bigint").alias("id"),
                      F.lit(None).cast("int").alias("n"), F.lit(None).cast("int").alias("nulls"),
                      F.lit(None).cast("int").alias("loops"),
                      (F.col("is_target") & ~F.col("is_id")).alias("dangling")))
    is_line = F.col("part") == F.lit("line")
    return lines.unionByName(values).agg(
        F.count(F.when(is_line, 1)).alias("lines"),
        F.countDistinct(F.when(is_line, F.col("id"))).alias("distinct_ids"),
        F.count(F.when(is_line & (F.col("n") == 0), 1)).alias("empty_lines"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_elements"),
        F.coalesce(F.sum("loops"), F.lit(0)).cast("bigint").alias("self_loops"),
        F.count(F.when(F.col("dangling"), 1)).alias("dangling_targets"),
    )

"""In-degree ranking over edge lists.

Counting is a ``groupBy(dst)`` with map-side partial aggregation, so a hub node that is
the target of a large share of all edges costs one partial row per task before the
shuffle, not one row per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_degree(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """``node, cnt``: rows per distinct target, NULL included (its cnt counts non-nulls, so 0)."""
    return edges.groupBy(F.col(dst).alias("node")).agg(F.count(dst).alias("cnt"))


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Order ``node, cnt`` by cnt descending, then node ascending with NULL last."""
    return counts.orderBy(F.col("cnt").desc(), F.col("node").asc_nulls_last())


def in_degree_ranking(edges: DataFrame, dst: str = "dst") -> DataFrame:
    return rank_by_count(in_degree(edges, dst))


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` non-null nodes by (cnt desc, node asc): ``rank_no, node, cnt``.

    The limit is a top-k sort (each task keeps k rows), and the numbering then runs over
    at most k rows.
    """
    order = [F.col("cnt").desc(), F.col("node").asc()]
    top = counts.where(F.col("node").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "node", "cnt")


def degree_histogram(counts: DataFrame) -> DataFrame:
    """``cnt, nodes``: how many non-null nodes have each count."""
    return (counts.where(F.col("node").isNotNull())
            .groupBy("cnt").agg(F.count(F.lit(1)).alias("nodes")))


def list_in_degree(adjacency: DataFrame, adjacent: str = "adjacent") -> DataFrame:
    """``node, cnt`` over every non-null element of the neighbour lists."""
    targets = adjacency.select(F.explode(adjacent).alias("node")).where(F.col("node").isNotNull())
    return targets.groupBy("node").agg(F.count(F.lit(1)).alias("cnt"))

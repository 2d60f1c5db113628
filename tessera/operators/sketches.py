"""Approximate counting with memory that does not grow with the number of distinct keys.

* Distinct nodes: Spark's HyperLogLog++ aggregate; each task keeps a fixed-size register
  array and only those arrays are merged.
* Heavy hitters: Misra-Gries frequent-item summaries. Each task folds its Arrow batches
  into at most ``ceil(1/eps)`` counters; summaries are mergeable, so the tasks' counters
  are simply added up per item. Every estimate is a lower bound of the true count that
  falls short by at most ``N / (capacity + 1) <= eps * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package


def distinct_nodes_estimate(edges: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """``nodes_est``: estimated distinct non-null values over ``src`` and ``dst``."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return nodes.agg(F.approx_count_distinct("node", rsd=relative_error).cast("double").alias("nodes_est"))


def _reduce_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna().astype("int64")
            total += len(items)
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            counters = _reduce_counters(counters, capacity)
        out = pd.DataFrame({"item": pd.array(counters.index.to_numpy(), dtype="Int64"),
                            "cnt": counters.to_numpy(dtype="int64")})
        # The item-less row carries this task's number of non-null items (N).
        total_row = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "cnt": [total]})
        yield pd.concat([out, total_row], ignore_index=True)

    return summarize


def heavy_hitters(items: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """``item, est_cnt`` for items that may hold at least a ``phi`` share of non-null rows.

    Guarantees: every item with true count >= phi*N is reported; none with true count
    below (phi-eps)*N is; ``true - eps*N <= est_cnt <= true``.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    capacity = math.ceil(1 / eps)
    ship_package(items.sparkSession)
    summaries = items.select(F.col("item").cast("bigint")).mapInPandas(_summaries(capacity), "item bigint, cnt bigint")
    # At most capacity + 1 rows per task reach this aggregation.
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("cnt")).persist()
    try:
        total = merged.where(F.col("item").isNull()).select("cnt").first()
        n = int(total["cnt"]) if total is not None and total["cnt"] is not None else 0
        # Every reported item has a true count of at least (phi - eps) * N, so there are at
        # most 1 / (phi - eps) of them: a bounded result, materialised before releasing the cache.
        reported = (merged.where(F.col("item").isNotNull() & (F.col("cnt") >= F.lit((phi - eps) * n)))
                    .select("item", F.col("cnt").cast("bigint").alias("est_cnt")).collect())
    finally:
        merged.unpersist()
    return items.sparkSession.createDataFrame(reported, "item bigint, est_cnt bigint")

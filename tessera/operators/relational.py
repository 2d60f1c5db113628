"""Joins, grouped means, counts, bags and first-n selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              select: Sequence[Column | str]) -> DataFrame:
    """Inner many-to-many equi-join; NULL keys never match.

    Spark broadcasts a side whose size in bytes is below its own bound, known from the files or
    measured while the job runs. Larger sides are shuffled, and adaptive execution splits the
    partitions of skewed keys.
    """
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), "inner")
    return joined.select(*select)


def group_average(df: DataFrame, keys: Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Mean of the non-null values per key (NULL key included; NaN propagates)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def count_by(df: DataFrame, key: str, column: str | None = None, out: str = "size") -> DataFrame:
    """Rows per key, or non-null values of ``column`` per key."""
    counter = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(key).agg(counter.alias(out))


def group_bag(df: DataFrame, key: str, column: str, out: str = "adjacent") -> DataFrame:
    """Collect each group's non-null values of ``column`` into a sorted list.

    Building a list per key is the adjacency form itself; it is never used to count or
    average, which aggregate without materialising the group.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(column)).alias(out))


def first_n(df: DataFrame, n: int, order: Sequence[str], per: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``, overall or within each ``per`` group.

    Overall this is a top-k sort; per group, ``row_number() <= n`` over a window lets
    Spark apply the limit inside each task before the shuffle, so a large group still
    sends only n rows per task.
    """
    if per is None:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(per).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")

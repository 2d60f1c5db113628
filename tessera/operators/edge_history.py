"""A table of edges with their sightings, kept up to date from daily portions of an edge log.

Sightings of different days never coincide, so each day is summed up on its own and stored as
one folder. Merging a day again finds its folder and adds nothing, days can come in any order, and
a merge that was cut off leaves no trace, as readers only use finished folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import attempt_folder, committed_units

PREFIX = "day="
SCHEMA = "src bigint, dst bigint, first_seen timestamp, last_seen timestamp, sightings bigint"
#: Days are numbered from here on.
FIRST_DAY = dt.date(1970, 1, 1)
#: Stored rows that a task merges on average.
TOGETHER = 500_000


def merge_day(edges: DataFrame, day: dt.date, store_dir: str) -> bool:
    """Merge the rows of ``edges`` (``src, dst, seen_at``) seen on ``day`` (UTC); False if they already are.

    A day's portion has to be complete. Rows with a NULL are left out, and rows equal in all three
    columns are one sighting. A day without rows is stored as an empty portion.
    """
    spark, number = edges.sparkSession, (day - FIRST_DAY).days
    if number in committed_units(spark, store_dir, PREFIX, after=number - 1):
        return False
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    seen = edges.where((F.col("seen_at") >= F.lit(start)) & (F.col("seen_at") < F.lit(start + dt.timedelta(days=1)))
                       & F.col("src").isNotNull() & F.col("dst").isNotNull())
    (seen.select("src", "dst", "seen_at").distinct().groupBy("src", "dst")
     .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count("seen_at").alias("sightings"))
     .write.parquet(attempt_folder(store_dir, PREFIX, number)))
    return True


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per edge over all merged days: src, dst, first_seen, last_seen, sightings.

    Tasks become more, not larger, as the history grows.
    """
    days = list(committed_units(spark, store_dir, PREFIX).values())
    if not days:
        return spark.createDataFrame([], SCHEMA)
    stored = spark.read.schema(SCHEMA).parquet(*days)
    return (stored.repartition(stored.count() // TOGETHER + 1, "src", "dst").groupBy("src", "dst")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("sightings").alias("sightings")))

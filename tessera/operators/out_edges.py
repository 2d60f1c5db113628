"""Edges stored by source, for jobs that follow them in many rounds."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir

#: Edges of one source that stay together; a source with more is split over several buckets.
TOGETHER = 5_000_000


class OutEdges(NamedTuple):
    """A table of edges in buckets of their source, and the number of parts of split sources.

    Where ``split`` isn't None, each edge has a ``part``, and the parts of a source lie in different buckets.
    """

    table: DataFrame
    split: DataFrame | None

    def follow(self, rows: DataFrame) -> DataFrame:
        """Join ``rows``, which have a column ``id``, to the edges that leave it.

        Only the rows are shuffled; those of split sources are repeated for each part.
        """
        if self.split is None:
            return rows.join(self.table, F.col("id") == F.col("src"))
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        rows = (rows.join(self.split.withColumnRenamed("src", "id"), "id", "left")
                .withColumn("part", F.explode(parts)).drop("parts"))
        edges = self.table.withColumnRenamed("part", "edge part")
        return rows.join(edges, (F.col("id") == F.col("src")) & (F.col("part") == F.col("edge part"))).drop("part", "edge part")


def store_out_edges(edges: DataFrame, together: int = TOGETHER) -> OutEdges:
    """Write ``edges`` (``src``, ``dst`` and any other columns) once, in buckets of their source.

    Joins on the source then read each bucket where it is needed instead of shuffling all
    edges again. The table lies in the shared folder, its name in the session catalog.
    """
    spark = edges.sparkSession
    counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > together)
    path = new_work_dir(spark, "split-sources")
    counts.select("src", F.ceil(F.col("n") / together).cast("int").alias("parts")).write.parquet(path)
    split = spark.read.schema("src bigint, parts int").parquet(path)
    split = None if split.isEmpty() else split
    keys = ["src"]
    if split is not None:
        keys.append("part")
        edges = (edges.join(split, "src", "left")
                 .withColumn("part", F.pmod(F.hash("dst"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"out_edges_{uuid.uuid4().hex}"
    (edges.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", new_work_dir(spark, "graph-edges")).saveAsTable(name))
    return OutEdges(spark.table(name), split)

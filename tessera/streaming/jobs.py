"""Structured Streaming jobs over folders of arriving Parquet files.

Every job takes the folder it watches, an output location and a checkpoint location
(both on shared storage). Each call processes whatever has arrived and not been
processed yet (``availableNow``), then stops; calling again after a stop, a crash or new
arrivals continues from the checkpoint, so every input row is counted exactly once.
``max_files_per_trigger`` bounds the size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import is_valid_point
from tessera.operators.clustering import Centers, assign_nearest
from tessera.sources.raw_lines import invalid_lines, kind_counts, record_schema, valid_records, with_validity
from tessera.streaming.sinks import added_rows, batch_writer, committed_batches, compact, latest_rows, run_until_caught_up

EDGE_SCHEMA = "src bigint, dst bigint, seen_at timestamp"
POINT_SCHEMA = "point_id bigint, source string, x double, y double, taken_at timestamp"
READING_SCHEMA = "key int, value double"
LINE_SCHEMA = "path string, line_no bigint, line string"


def _stream(spark: SparkSession, source_dir: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def in_degree_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running in-degree per non-null target; returns the current ``node, cnt`` table."""
    edges = _stream(spark, source_dir, EDGE_SCHEMA, max_files_per_trigger)
    counts = edges.where(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("cnt"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)),
                        checkpoint_dir)
    compact(spark, out_dir, ["node"], "node bigint, cnt bigint")
    return latest_rows(spark, out_dir, ["node"], "node bigint, cnt bigint")


def hourly_in_degree_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming edges per node per UTC hour of ``seen_at``: ``window_start, node, cnt``.

    Each micro-batch is counted by itself and the stored counts are added up on reading. Nothing
    stays in memory between batches, and a record counts in its own hour however late it arrives.
    """
    schema, keys = "window_start timestamp, node bigint, cnt bigint", ["window_start", "node"]
    edges = _stream(spark, source_dir, EDGE_SCHEMA, max_files_per_trigger).where(F.col("dst").isNotNull())
    write = batch_writer(out_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("seen_at", "1 hour").alias("w"), F.col("dst").alias("node"))
                  .agg(F.count(F.lit(1)).alias("cnt")))
        write(counts.select(F.col("w.start").alias("window_start"), "node", "cnt"), batch_id)

    run_until_caught_up(edges.writeStream.foreachBatch(count), checkpoint_dir)
    compact(spark, out_dir, keys, schema, add=True)
    return added_rows(spark, out_dir, keys, schema)


def nearest_centroid_stream(spark: SparkSession, source_dir: str, centroids: DataFrame | Centers,
                            out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each arriving point with its nearest centroid (least cid on ties).

    The file sink commits each batch's files through its own log, so a restarted query
    neither duplicates nor loses rows. Returns the output table.
    """
    centers = Centers.collect(centroids)
    points = _stream(spark, source_dir, POINT_SCHEMA, max_files_per_trigger).select("point_id", "x", "y")
    assigned = assign_nearest(points, centers, tie="first", squared=True)
    run_until_caught_up(assigned.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                        checkpoint_dir)
    return spark.read.parquet(out_dir)


def kmeans_partials_stream(spark: SparkSession, source_dir: str, centroids: DataFrame | Centers,
                           out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ``cid, sum_x, sum_y, n`` per centroid of a fixed set (least cid on ties)."""
    centers = Centers.collect(centroids)
    points = _stream(spark, source_dir, POINT_SCHEMA, max_files_per_trigger)
    valid = points.where(is_valid_point("x", "y")).select("x", "y")
    sums = assign_nearest(valid, centers, tie="first", squared=True).groupBy("cid").agg(
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.count(F.lit(1)).alias("n"))
    run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)),
                        checkpoint_dir)
    compact(spark, out_dir, ["cid"], "cid int, sum_x double, sum_y double, n bigint")
    return latest_rows(spark, out_dir, ["cid"], "cid int, sum_x double, sum_y double, n bigint")


def grouped_average_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean per key from running sums and counts: ``key, mean``."""
    readings = _stream(spark, source_dir, READING_SCHEMA, max_files_per_trigger)
    sums = readings.groupBy("key").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)),
                        checkpoint_dir)
    compact(spark, out_dir, ["key"], "key int, total double, n bigint")
    latest = latest_rows(spark, out_dir, ["key"], "key int, total double, n bigint")
    return latest.select("key", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean"))


def _ingest_batch(out_dir: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Several outputs per micro-batch: keep the (bounded) batch so its files are read once.
        checked = with_validity(batch).persist()
        try:
            outputs = {f"records/{kind}": valid_records(checked, kind)
                       for (kind,) in checked.where("valid").select("kind").distinct().collect()}
            outputs |= {"quarantine": invalid_lines(checked), "counts": kind_counts(checked)}
            for name, rows in outputs.items():
                batch_writer(f"{out_dir}/{name}")(rows, batch_id)
        finally:
            checked.unpersist()

    return ingest


def raw_lines_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving lines: typed records per kind, invalid lines to quarantine.

    ``{out_dir}/records/{kind}`` is the typed table of a kind, ``{out_dir}/quarantine`` holds invalid
    lines and ``{out_dir}/counts`` the lines per kind. Each micro-batch attempt appends a folder
    ``batch=NNNNN_<attempt>`` to them. Readers (``ingested_records``, ``ingested_quarantine``) take the
    first committed attempt of every batch, so a replayed batch counts once.
    Returns ``kind, valid_lines, bad_lines`` over all batches.
    """
    lines = _stream(spark, source_dir, LINE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(lines.writeStream.foreachBatch(_ingest_batch(out_dir)), checkpoint_dir)
    counts = committed_batches(spark, f"{out_dir}/counts", "kind string, valid_lines bigint, bad_lines bigint")
    return counts.groupBy("kind").agg(F.sum("valid_lines").cast("bigint").alias("valid_lines"),
                                      F.sum("bad_lines").cast("bigint").alias("bad_lines"))


def ingested_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The typed table of one kind that an ingest stream keeps: ``path, line_no`` and the kind's fields."""
    return committed_batches(spark, f"{out_dir}/records/{kind}", record_schema(kind)).drop("batch")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines of an ingest stream: ``path, line_no, line, kind``."""
    schema = "path string, line_no bigint, line string, kind string"
    return committed_batches(spark, f"{out_dir}/quarantine", schema).drop("batch")

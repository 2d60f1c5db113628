"""Streaming jobs: results equal the batch answer whatever the batches, stops and restarts."""

from __future__ import annotations

import datetime as dt
import math

from tessera import streaming
from tessera.operators import clustering
from tessera.operators.clustering import Centers
from tests.helpers import assert_same_bag, rows


def _land(spark, folder, data, schema, files):
    spark.createDataFrame(data, schema).repartition(files).write.mode("append").parquet(folder)


T0 = dt.datetime(2026, 3, 5, 10, 30, tzinfo=dt.timezone.utc)


def test_in_degree_and_hourly_survive_restart(spark, scratch):
    edge_schema = "src bigint, dst bigint, seen_at timestamp"
    first = [(1, 2, T0), (1, 2, T0), (3, 2, T0 + dt.timedelta(hours=1)), (None, 4, T0), (5, None, T0)]
    late = [(6, 2, T0 - dt.timedelta(days=2)), (2, 2, T0), (7, 4, T0 + dt.timedelta(minutes=10))]
    src = f"{scratch}/in"
    _land(spark, src, first, edge_schema, 3)
    streaming.in_degree_stream(spark, src, f"{scratch}/deg", f"{scratch}/ck1", max_files_per_trigger=1)
    streaming.hourly_in_degree_stream(spark, src, f"{scratch}/hour", f"{scratch}/ck2", max_files_per_trigger=1)
    _land(spark, src, late, edge_schema, 2)
    degree = streaming.in_degree_stream(spark, src, f"{scratch}/deg", f"{scratch}/ck1", max_files_per_trigger=1)
    again = streaming.in_degree_stream(spark, src, f"{scratch}/deg", f"{scratch}/ck1")
    assert sorted(rows(degree)) == [(2, 5), (4, 2)] == sorted(rows(again))
    hourly = streaming.hourly_in_degree_stream(spark, src, f"{scratch}/hour", f"{scratch}/ck2")

    def h(days):
        return (T0 + dt.timedelta(days=days)).replace(minute=0, tzinfo=None)

    got = sorted((w.replace(tzinfo=None), n, c) for w, n, c in rows(hourly))
    assert got == sorted([(h(0), 2, 3), (h(0) + dt.timedelta(hours=1), 2, 1), (h(0), 4, 2), (h(-2), 2, 1)])


def test_points_streams_match_batch(spark, scratch):
    schema = "point_id bigint, source string, x double, y double, taken_at timestamp"
    pts = [(i, "d", float(i % 7), float(i % 5), T0) for i in range(40)] + [(99, None, None, 1.0, T0),
                                                                          (98, "d", float("nan"), 1.0, T0)]
    centers = Centers.from_rows([(0, 0.0, 0.0), (1, 6.0, 4.0), (2, 3.0, 2.0)])
    src = f"{scratch}/pts"
    _land(spark, src, pts[:20], schema, 2)
    streaming.nearest_centroid_stream(spark, src, centers, f"{scratch}/near", f"{scratch}/ck1", 1)
    streaming.kmeans_partials_stream(spark, src, centers, f"{scratch}/sums", f"{scratch}/ck2", 1)
    _land(spark, src, pts[20:], schema, 3)
    near = streaming.nearest_centroid_stream(spark, src, centers, f"{scratch}/near", f"{scratch}/ck1", 1)
    sums = streaming.kmeans_partials_stream(spark, src, centers, f"{scratch}/sums", f"{scratch}/ck2", 1)
    batch = spark.createDataFrame(pts, schema)
    assert_same_bag(rows(near.select("point_id", "x", "y", "cid")),
                    rows(clustering.assign_nearest(batch.select("point_id", "x", "y"), centers)))
    assert_same_bag(rows(sums.select("cid", "sum_x", "sum_y", "n")),
                    rows(clustering.kmeans_partials(batch, centers)))


def test_grouped_average_and_ingest_streams(spark, scratch):
    src = f"{scratch}/r"
    _land(spark, src, [(1, 1.0), (1, 3.0), (None, 2.0)], "key int, value double", 2)
    streaming.grouped_average_stream(spark, src, f"{scratch}/avg", f"{scratch}/ck", 1)
    _land(spark, src, [(1, None), (2, None), (3, float("nan")), (3, 1.0)], "key int, value double", 2)
    got = dict(rows(streaming.grouped_average_stream(spark, src, f"{scratch}/avg", f"{scratch}/ck", 1)))
    assert got[1] == 2.0 and got[None] == 2.0 and got[2] is None and math.isnan(got[3])

    lines = f"{scratch}/lines"
    # Made-up raw lines.
    _land(spark, lines, [("edges/a", 1, "1,2"), ("edges/a", 2, "1,x"), ("points/p", 1, "")],
          "path string, line_no bigint, line string", 2)
    streaming.raw_lines_ingest_stream(spark, lines, f"{scratch}/ingest", f"{scratch}/ck3", 1)
    _land(spark, lines, [("edges/a", 3, "3,4")], "path string, line_no bigint, line string", 1)
    counts = streaming.raw_lines_ingest_stream(spark, lines, f"{scratch}/ingest", f"{scratch}/ck3", 1)
    assert sorted(rows(counts)) == [("edges", 2, 1), ("points", 0, 1)]
    edges = streaming.ingested_records(spark, f"{scratch}/ingest", "edges")
    assert edges.columns == ["path", "line_no", "src", "dst"]
    assert sorted(rows(edges.select("src", "dst"))) == [(1, 2), (3, 4)]
    assert edges._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert rows(streaming.ingested_records(spark, f"{scratch}/ingest", "adjacency")) == []
    bad = streaming.ingested_quarantine(spark, f"{scratch}/ingest")
    assert sorted(rows(bad)) == [("edges/a", 2, "1,x", "edges"), ("points/p", 1, "", "points")]


def test_a_replayed_ingest_batch_counts_once(spark, scratch):
    from tessera.streaming.jobs import _ingest_batch

    # Made-up raw lines.
    batch = spark.createDataFrame([("adjacency/a", 1, "1,2,3"), ("edges/a", 1, "1"), ("other/a", 1, "1")],
                                  "path string, line_no bigint, line string")
    for _ in range(2):
        _ingest_batch(scratch)(batch, 0)
    assert rows(streaming.ingested_records(spark, scratch, "adjacency")) == [("adjacency/a", 1, 1, [2, 3])]
    assert sorted(r.kind for r in streaming.ingested_quarantine(spark, scratch).collect()) == ["edges", "other"]


def test_a_replayed_batch_counts_once(spark, scratch):
    from tessera.streaming.sinks import batch_writer, latest_rows

    out = f"{scratch}/versions"
    write = batch_writer(out)
    first = spark.createDataFrame([(1, 5), (2, 3)], "node bigint, cnt bigint")
    write(first, 0)
    write(spark.createDataFrame([(1, 7)], "node bigint, cnt bigint"), 1)
    # The same batch written again, as after a failure between the write and the commit log.
    write(spark.createDataFrame([(1, 7)], "node bigint, cnt bigint"), 1)
    assert sorted(rows(latest_rows(spark, out, ["node"], "node bigint, cnt bigint"))) == [(1, 7), (2, 3)]


def test_compaction_keeps_the_latest_rows(spark, scratch):
    from tessera.streaming.sinks import batch_writer, compact, latest_rows

    out = f"{scratch}/versions"
    schema = "node bigint, cnt bigint"
    write = batch_writer(out)
    for batch, data in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(3, 1), (None, 0)]]):
        write(spark.createDataFrame(data, schema), batch)
    assert not compact(spark, out, ["node"], schema, min_batches=5)
    assert compact(spark, out, ["node"], schema, min_batches=2)
    write(spark.createDataFrame([(2, 4)], schema), 3)
    expected = [(1, 2), (2, 4), (3, 1), (None, 0)]
    assert sorted(rows(latest_rows(spark, out, ["node"], schema)), key=repr) == sorted(expected, key=repr)
    assert compact(spark, out, ["node"], schema, min_batches=1)
    assert sorted(rows(latest_rows(spark, out, ["node"], schema)), key=repr) == sorted(expected, key=repr)

"""Daily merges of a small edge log in any order, repeated and cut off."""

from __future__ import annotations

import datetime as dt

from tessera.operators import edge_history
from tessera.sources.storage import attempt_folder


def at(day, hour):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_days_merge_once_in_any_order(spark, scratch):
    rows = [(1, 2, at(3, 0)), (1, 2, at(3, 0)), (1, 2, at(1, 23)), (2, 1, at(2, 5)), (5, 5, at(3, 9)), (1, 2, at(2, 0)),
            (None, 2, at(1, 1)), (1, None, at(1, 1))]
    edges, store = spark.createDataFrame(rows, "src bigint, dst bigint, seen_at timestamp"), f"{scratch}/history"
    assert edge_history.read_history(spark, store).count() == 0
    # What a merge that was cut off leaves: a folder without a commit marker.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        attempt_folder(store, edge_history.PREFIX, (dt.date(2026, 3, 3) - edge_history.FIRST_DAY).days))
    merged = [edge_history.merge_day(edges, dt.date(2026, 3, day), store) for day in (3, 1, 3, 2, 1, 9)]
    assert merged == [True, True, False, True, False, True]
    found = {(r.src, r.dst): (r.first_seen.timestamp(), r.last_seen.timestamp(), r.sightings)
             for r in edge_history.read_history(spark, store).collect()}
    assert found == {(1, 2): (at(1, 23).timestamp(), at(3, 0).timestamp(), 3),
                     (2, 1): (at(2, 5).timestamp(), at(2, 5).timestamp(), 1),
                     (5, 5): (at(3, 9).timestamp(), at(3, 9).timestamp(), 1)}


def test_longer_histories_are_merged_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(edge_history, "TOGETHER", 20)
    edges = spark.createDataFrame([(i, i + 1, at(3, 0)) for i in range(100)], "src bigint, dst bigint, seen_at timestamp")
    edge_history.merge_day(edges, dt.date(2026, 3, 3), f"{scratch}/history")
    found = edge_history.read_history(spark, f"{scratch}/history")
    assert found.rdd.getNumPartitions() == 6
    assert found.count() == 100

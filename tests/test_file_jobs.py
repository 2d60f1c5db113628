"""Jobs from text files to text files, on small files made up for these tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera.operators import clustering, graph
from tessera.plans import file_jobs


def put(folder: str, name: str, data: str) -> str:
    path = Path(folder, name)
    path.mkdir()
    (path / "part-0.txt").write_bytes(data.encode())
    return str(path)


def written(folder: str) -> list[str]:
    return [line for part in sorted(Path(folder).glob("part-*")) for line in part.read_text().splitlines()]


def test_kmeans_from_files(spark, scratch):
    points = put(scratch, "points", "﻿0,0\r\n2,0,more\r\n10,10\r\nx,1\r\n12,10\r\n\r\n,\r\nNaN,3\r\n")
    centroids = put(scratch, "centroids", "1,1\nbad\n9,9\n500,500\n")
    found = file_jobs.kmeans_files(spark, points, centroids, f"{scratch}/out", steps=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1.0, 0.0, 2), (1, 11.0, 10.0, 2)]
    assert written(f"{scratch}/out") == ["1.0,0.0", "11.0,10.0"]
    with pytest.raises(ValueError, match="no centroid line"):
        file_jobs.kmeans_files(spark, points, put(scratch, "none", "a,b\n"), f"{scratch}/unused")


def test_partition_from_files(spark, scratch):
    lines = put(scratch, "graph", "x,1\n-1,5\n7,8,-1,\r\n3\n8,9,z\n7,3\n")
    state = file_jobs.graph_partition_files(spark, lines, f"{scratch}/rounds", f"{scratch}/sizes", rounds=1, seeds=1)
    assert {tuple(r) for r in state.collect()} == {(7, 7, 0), (8, 7, 1), (3, 7, 1)}
    assert written(f"{scratch}/sizes") == ["7\t3"]


def test_average_from_files(spark, scratch):
    readings = put(scratch, "readings", "07,1\r\n7,2\r\nx,5\r\n8,\r\n\r\n")
    means = file_jobs.grouped_average_files(spark, readings, f"{scratch}/means")
    assert {tuple(r) for r in means.collect()} == {(7, 1.5), (None, 5.0), (8, None)}
    assert sorted(written(f"{scratch}/means")) == ["\t5.0", "7\t1.5", "8\t"]


def test_tables_loaded_from_files_replace_their_contents(spark, scratch):
    edges = put(scratch, "edges", "1,2\r\n2,2\r\n1,3\r\n4\r\n")
    for run in "ab":
        ranked = file_jobs.in_degree_files(spark, edges, f"{scratch}/{run}", "ranked_graph")
        assert [tuple(r) for r in ranked.collect()] == [(2, 2), (3, 1), (None, 0)]
    staff = put(scratch, "staff", 'Ada "A",07,Main St\r\n Bo,8,\r\n,7,x\r\nCy,none,y\r\n')
    units = put(scratch, "units", "Tools,7\r\nToys,9\r\n")
    pairs = file_jobs.employee_department_files(spark, staff, units, f"{scratch}/tables")
    assert {tuple(r) for r in pairs.collect()} == {('Ada "A"', "Tools"), (None, "Tools")}


def test_stored_steps_belong_to_one_run(spark, scratch):
    points = spark.createDataFrame([(0.0, 0.0), (4.0, 4.0)], "x double, y double")
    centers = clustering.Centers.from_rows([(0, 1.0, 1.0), (1, 3.0, 3.0)])
    clustering.kmeans(points, centers, 1, store_dir=f"{scratch}/steps")
    clustering.kmeans(points, centers, 2, store_dir=f"{scratch}/steps")
    with pytest.raises(ValueError, match="other points"):
        clustering.kmeans(points.limit(1), centers, 2, store_dir=f"{scratch}/steps")
    with pytest.raises(ValueError, match="other tie"):
        clustering.kmeans(points, centers, 2, tie="last", store_dir=f"{scratch}/steps")
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    seeds = edges.select(edges["src"].alias("id")).limit(1)
    graph.bfs_partition(edges, seeds, store_dir=f"{scratch}/rounds", stop_after=1)
    with pytest.raises(ValueError, match="other edges"):
        graph.bfs_partition(edges.union(edges), seeds, store_dir=f"{scratch}/rounds")

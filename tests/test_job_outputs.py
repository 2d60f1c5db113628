"""The text files the batch jobs write: line formats and order."""

from __future__ import annotations

import datetime as dt
import glob
import os

from tessera.plans import clustering_jobs, degree_jobs, graph_jobs, relational_jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _table(spark, folder, name, rows, schema):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_in_degree_lines_are_written_in_rank_order(spark, scratch):
    edges = _table(spark, scratch, "edge_list",
                   [(1, 9, T0), (2, 9, T0), (3, 8, T0), (8, 8, T0), (4, 7, T0), (5, None, T0), (None, 7, T0)],
                   "src bigint, dst bigint, seen_at timestamp")
    out = os.path.join(scratch, "ranking")
    degree_jobs.in_degree_job(spark, edges, out)
    assert _lines(out) == ["7,2", "8,2", "9,2", ",0"]


def test_grouped_average_lines(spark, scratch):
    readings = _table(spark, scratch, "readings",
                      [(-40, 0.25), (-40, -0.75), (1200, 8.5), (77, 10.0), (77, None), (None, -3.0), (0, None)],
                      "key int, value double")
    out = os.path.join(scratch, "averages")
    result = relational_jobs.grouped_average_job(spark, readings, out)
    assert sorted(_lines(out)) == sorted(["-40\t-0.25", "1200\t8.5", "77\t10.0", "\t-3.0", "0\t"])
    assert sorted(tuple(r) for r in result.collect() if r[0] is not None) == [(-40, -0.25), (0, None), (77, 10.0), (1200, 8.5)]


def test_join_lines(spark, scratch):
    # Made-up employee and department rows.
    employees = _table(spark, scratch, "employees",
                       [(" Zoë ", 14, "a, \"b\""), ("zoë", 14, None), ("Q" * 300, 0, ""), ("Lost", None, "x"), ("None", 99, "y")],
                       "name string, dno int, address string")
    departments = _table(spark, scratch, "departments", [("North", 14), ("South", 14), ("Root", 0), ("Empty", 5)], "name string, dno int")
    out = os.path.join(scratch, "pairs")
    relational_jobs.employee_department_job(spark, employees, departments, out)
    assert sorted(_lines(out)) == sorted(
        ["14\t Zoë  North", "14\t Zoë  South", "14\tzoë North", "14\tzoë South", "0\t" + "Q" * 300 + " Root"])


def test_kmeans_jobs_write_centroid_lines(spark, scratch):
    points = _table(spark, scratch, "points",
                    [(1, "d", 0.0, 0.0, T0), (2, "d", 2.0, 0.0, T0), (3, "d", 10.0, 10.0, T0),
                     (4, "d", None, 1.0, T0)],
                    "point_id bigint, source string, x double, y double, taken_at timestamp")
    sets = _table(spark, scratch, "centroid_sets",
                  [("grid", 0, 1.0, 1.0), ("grid", 1, 9.0, 9.0), ("grid", 2, 50.0, 50.0)],
                  "set_name string, cid int, cx double, cy double")
    step_out = os.path.join(scratch, "step")
    clustering_jobs.kmeans_step_job(spark, points, sets, step_out)
    assert _lines(step_out) == ["1.0,0.0", "10.0,10.0"]
    sums_out = os.path.join(scratch, "sums")
    clustering_jobs.kmeans_partial_sums_job(spark, points, sets, sums_out)
    assert _lines(sums_out) == ["1.0,0.0", "10.0,10.0", "NaN,NaN"]
    five_out = os.path.join(scratch, "five")
    clustering_jobs.kmeans_five_steps(spark, scratch, steps=2, out_path=five_out)
    assert _lines(five_out) == ["(1.0,0.0)", "(10.0,10.0)"]


def test_partition_jobs_write_size_lines(spark, scratch):
    graph = _table(spark, scratch, "adjacency",
                   [(5, [6, 7], 0, 1), (6, [8], 0, 2), (7, [], 1, 1), (9, [10], 1, 2)],
                   "id bigint, adjacent array<bigint>, block int, line_no bigint")
    out = os.path.join(scratch, "sizes")
    graph_jobs.graph_partition_job(spark, graph, os.path.join(scratch, "rounds"), out, rounds=8, seeds=1)
    # 10 is only listed, never reached, so it is no vertex; 9 is a line id nobody reaches.
    assert _lines(out) == ["-1\t1", "5\t4"]
    block_out = os.path.join(scratch, "blocks")
    graph_jobs.block_seed_partition_job(spark, graph, block_out, rounds=6, seeds_per_block=1)
    assert sorted(_lines(block_out)) == ["(-1,1)", "(5,3)", "(7,1)"]


def test_command_line_runs_a_job(spark, scratch):
    from tessera.__main__ import main

    edges = _table(spark, scratch, "edge_list", [(1, 2, T0), (3, 2, T0), (2, 3, T0)],
                   "src bigint, dst bigint, seen_at timestamp")
    out = os.path.join(scratch, "cli-ranking")
    main(["in-degree", edges, out])
    assert _lines(out) == ["2,2", "3,1"]

"""Batch jobs that read text files and write text files.

Every input may be a file, a folder or a glob on any storage that Spark reads. A byte-order
mark at the start of a file and a carriage return at the end of a line are no data, so files
from any system read alike. Outputs go to new locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import is_valid_point
from tessera.functions.text import delimited_line
from tessera.operators import clustering, degree, graph, relational
from tessera.operators.clustering import Centers
from tessera.session import cut_lineage
from tessera.sources.delimited import parse_lines, write_delimited, write_lines
from tessera.sources.raw_lines import FILE_ORDER, LAYOUTS, parse_adjacency, plain_lines
from tessera.sources.tables import create_delimited_table, drop_table, load_files


def kmeans_files(spark: SparkSession, points: str, centroids: str, out: str, steps: int = 5,
                 store_dir: str | None = None) -> DataFrame:
    """Move the centroids of one text location over the points of another for ``steps`` steps.

    Lines are ``x,y``; those without two finite numbers are left out and further fields are
    ignored. Centroids are numbered in file order. Writes a ``cx,cy`` line per final centroid
    and returns ``cid, cx, cy, n``. With ``store_dir`` a stopped run continues where it was.
    """
    start = (parse_lines(plain_lines(spark, centroids), LAYOUTS["centroids"], keep=FILE_ORDER)
             .where(is_valid_point("x", "y")).orderBy(*FILE_ORDER).collect())
    if not start:
        raise ValueError(f"no centroid line in {centroids}")
    centers = Centers.from_rows([(i, r["x"], r["y"]) for i, r in enumerate(start)])
    rows = parse_lines(plain_lines(spark, points), LAYOUTS["points"])
    final = clustering.kmeans(rows, centers, steps, store_dir=store_dir).drop("steps_run")
    write_lines(final.orderBy("cid"), out, delimited_line(["cx", "cy"]))
    return final


def graph_partition_files(spark: SparkSession, lines: str, snapshots: str, out: str, rounds: int = 8,
                          seeds: int = 10) -> DataFrame:
    """Partition the graph of ``id,n1,n2,...`` lines from the ids of its first ``seeds`` lines.

    Fields that are no id (an integer other than -1) are left out, and so are lines that start
    with one. Every round's newly labelled vertices are stored in ``snapshots``. Writes
    ``seed<TAB>size`` lines and returns ``id, seed, depth``.
    """
    adjacency = parse_adjacency(plain_lines(spark, lines), keep=FILE_ORDER).where(F.col("id") != graph.UNASSIGNED)
    edges = graph.adjacency_edges(adjacency).where(F.col("dst") != graph.UNASSIGNED)
    first = graph.first_line_seeds(adjacency, seeds, order=FILE_ORDER)
    state = cut_lineage(graph.bfs_partition(edges, first, adjacency.select("id"), rounds, snapshots))
    write_lines(graph.partition_sizes(state).orderBy("seed"), out, delimited_line(["seed", "size"], "\t"))
    return state


def grouped_average_files(spark: SparkSession, readings: str, out: str) -> DataFrame:
    """Mean per key of ``key,value`` lines; writes ``key<TAB>mean`` lines and returns ``key, mean``."""
    rows = parse_lines(plain_lines(spark, readings), LAYOUTS["readings"])
    means = cut_lineage(relational.group_average(rows, ["key"], "value"))
    write_delimited(means, out, sep="\t")
    return means


def _loaded(spark: SparkSession, table: str, schema: str, location: str, files: str) -> None:
    drop_table(spark, table)
    create_delimited_table(spark, table, schema, location)
    load_files(spark, table, files)


def in_degree_files(spark: SparkSession, edges: str, location: str, table: str = "Graph") -> DataFrame:
    """Load edge files into a named table, replacing it, and rank its nodes by incoming edges.

    The table (``id, node``) keeps its data at the new ``location``. Returns ``node, cnt``.
    """
    _loaded(spark, table, "id BIGINT, node BIGINT", location, edges)
    return degree.in_degree_ranking(spark.table(table), "node")


def employee_department_files(spark: SparkSession, employees: str, departments: str, location: str) -> DataFrame:
    """Load both kinds of files into the tables Employee and Department and join them by number.

    The tables are replaced and keep their data below the new ``location``. Returns ``ename, dname``.
    """
    _loaded(spark, "Employee", "name STRING, dno INT, address STRING", f"{location}/employee", employees)
    _loaded(spark, "Department", "name STRING, dno INT", f"{location}/department", departments)
    return relational.equi_join(spark.table("Employee"), spark.table("Department"), "dno", "dno",
                                [F.col("l.name").alias("ename"), F.col("r.name").alias("dname")])

"""Command-line entry point for the batch jobs, e.g. under ``spark-submit``::

    spark-submit --py-files tessera.zip tessera/__main__.py in-degree EDGES OUT
    python -m tessera kmeans-step POINTS CENTROIDS OUT --set-name grid

Jobs read Parquet tables with fixed schemas, those named ``*-files`` text files; all write text
lines to a new output location; the session (master, ``spark.checkpoint.dir`` and the rest) comes from the
environment or ``spark-submit``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tessera.plans import clustering_jobs, degree_jobs, file_jobs, graph_jobs, relational_jobs
from tessera.sources.delimited import write_delimited


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("in-degree", help="rank nodes by incoming edges; writes node,cnt lines")
    p.add_argument("edges")
    p.add_argument("out")

    p = jobs.add_parser("kmeans-step", help="one k-means step; writes cx,cy lines")
    p.add_argument("points")
    p.add_argument("centroids")
    p.add_argument("out")
    p.add_argument("--set-name", default="grid")
    p.add_argument("--max-centroids", type=int, default=100)

    p = jobs.add_parser("kmeans-partials", help="one step through mergeable sums; writes cx,cy lines")
    p.add_argument("points")
    p.add_argument("centroids")
    p.add_argument("out")
    p.add_argument("--set-name", default="grid")
    p.add_argument("--portions", type=int, default=4)

    p = jobs.add_parser("grouped-average", help="mean value per key; writes key<TAB>mean lines")
    p.add_argument("readings")
    p.add_argument("out")

    p = jobs.add_parser("join", help="employees with departments; writes dno<TAB>ename dname lines")
    p.add_argument("employees")
    p.add_argument("departments")
    p.add_argument("out")

    p = jobs.add_parser("graph-partition", help="BFS partitioning from the first lines; writes seed<TAB>size lines")
    p.add_argument("graph")
    p.add_argument("snapshots")
    p.add_argument("out")
    p.add_argument("--rounds", type=int, default=8)
    p.add_argument("--seeds", type=int, default=10)

    p = jobs.add_parser("block-partition", help="BFS partitioning from the first lines of every block; "
                                                "writes (seed,size) lines")
    p.add_argument("graph")
    p.add_argument("out")
    p.add_argument("--rounds", type=int, default=6)
    p.add_argument("--seeds-per-block", type=int, default=5)

    p = jobs.add_parser("kmeans-files", help="k-means from x,y lines of points and centroids; writes cx,cy lines")
    p.add_argument("points")
    p.add_argument("centroids")
    p.add_argument("out")
    p.add_argument("--steps", type=int, default=5)
    p.add_argument("--store", help="folder of finished steps, from which a stopped run continues")

    p = jobs.add_parser("graph-partition-files", help="BFS partitioning of id,n1,n2,... lines; "
                                                      "writes seed<TAB>size lines")
    p.add_argument("graph")
    p.add_argument("snapshots")
    p.add_argument("out")
    p.add_argument("--rounds", type=int, default=8)
    p.add_argument("--seeds", type=int, default=10)

    p = jobs.add_parser("grouped-average-files", help="mean per key of key,value lines; writes key<TAB>mean lines")
    p.add_argument("readings")
    p.add_argument("out")

    p = jobs.add_parser("in-degree-files", help="load src,dst lines into the table Graph; writes ranked node,cnt lines")
    p.add_argument("edges")
    p.add_argument("table_location")
    p.add_argument("out")

    p = jobs.add_parser("join-files", help="load employee and department lines into tables; writes ename,dname lines")
    p.add_argument("employees")
    p.add_argument("departments")
    p.add_argument("table_location")
    p.add_argument("out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    if args.job == "in-degree":
        degree_jobs.in_degree_job(spark, args.edges, args.out)
    elif args.job == "kmeans-step":
        clustering_jobs.kmeans_step_job(spark, args.points, args.centroids, args.out, args.set_name,
                                        args.max_centroids)
    elif args.job == "kmeans-partials":
        clustering_jobs.kmeans_partial_sums_job(spark, args.points, args.centroids, args.out, args.set_name,
                                                args.portions)
    elif args.job == "grouped-average":
        relational_jobs.grouped_average_job(spark, args.readings, args.out)
    elif args.job == "join":
        relational_jobs.employee_department_job(spark, args.employees, args.departments, args.out)
    elif args.job == "graph-partition":
        graph_jobs.graph_partition_job(spark, args.graph, args.snapshots, args.out, args.rounds, args.seeds)
    elif args.job == "block-partition":
        graph_jobs.block_seed_partition_job(spark, args.graph, args.out, args.rounds, args.seeds_per_block)
    elif args.job == "kmeans-files":
        file_jobs.kmeans_files(spark, args.points, args.centroids, args.out, args.steps, args.store)
    elif args.job == "graph-partition-files":
        file_jobs.graph_partition_files(spark, args.graph, args.snapshots, args.out, args.rounds, args.seeds)
    elif args.job == "grouped-average-files":
        file_jobs.grouped_average_files(spark, args.readings, args.out)
    elif args.job == "in-degree-files":
        write_delimited(file_jobs.in_degree_files(spark, args.edges, args.table_location), args.out)
    elif args.job == "join-files":
        write_delimited(file_jobs.employee_department_files(spark, args.employees, args.departments,
                                                            args.table_location), args.out)


if __name__ == "__main__":
    main()

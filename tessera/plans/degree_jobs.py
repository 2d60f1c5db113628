"""In-degree jobs over the edge log and the adjacency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import degree, quality, sketches
from tessera.plans.tables import SCHEMAS, load
from tessera.session import cut_lineage, new_work_dir, table_path
from tessera.sources.delimited import write_delimited
from tessera.sources.tables import replace_table


def in_degree_job(spark: SparkSession, edges_path: str, out_path: str) -> DataFrame:
    """Read edges (Parquet, fixed schema), write ``node,cnt`` lines in rank order.

    The edges are counted once, into a stored table of a row per node; the lines and the
    returned ranking both come from it.
    """
    edges = spark.read.schema(SCHEMAS["edge_list"]).parquet(edges_path).select("dst")
    ranking = degree.rank_by_count(cut_lineage(degree.in_degree(edges)))
    write_delimited(ranking, out_path, sep=",")
    return ranking


def in_degree_ranking(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Incoming edges per node of the edge log, most first (NULL target counted as 0)."""
    out = out_path or new_work_dir(spark, "in-degree")
    return in_degree_job(spark, table_path(tables_dir, "edge_list"), out)


IN_DEGREE_RANKING_SQL = """
SELECT dst AS node, count(dst) AS cnt
FROM edge_list
GROUP BY dst
ORDER BY cnt DESC, node ASC NULLS LAST
"""


def in_degree_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k non-null nodes with the most incoming edges, numbered 1..k."""
    edges = load(spark, tables_dir, "edge_list")
    return degree.top_k(degree.in_degree(edges), k)


IN_DEGREE_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, node ASC) AS INTEGER) AS rank_no, node, cnt
FROM (SELECT dst AS node, count(*) AS cnt FROM edge_list WHERE dst IS NOT NULL GROUP BY dst)
QUALIFY rank_no <= 100
"""


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each in-degree."""
    edges = load(spark, tables_dir, "edge_list")
    return degree.degree_histogram(degree.in_degree(edges))


IN_DEGREE_HISTOGRAM_SQL = """
SELECT cnt, count(*) AS nodes
FROM (SELECT dst, count(*) AS cnt FROM edge_list WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY cnt
"""


def in_degree_table_query(spark: SparkSession, tables_dir: str, table: str = "edge_table",
                          location: str | None = None) -> DataFrame:
    """In-degree ranking through a named comma-delimited table reloaded with overwrite."""
    edges = load(spark, tables_dir, "edge_list").select(F.col("src").alias("id"), F.col("dst").alias("node"))
    replace_table(spark, table, "id BIGINT, node BIGINT", location or new_work_dir(spark, table), edges)
    return spark.sql(f"""
        SELECT node, count(node) AS cnt FROM {table}
        GROUP BY node ORDER BY cnt DESC, node ASC NULLS LAST""")


def in_degree_of_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the adjacency graph ranked by how often lists point to them."""
    return degree.rank_by_count(degree.list_in_degree(load(spark, tables_dir, "adjacency")))


IN_DEGREE_OF_ADJACENCY_SQL = """
SELECT node, count(*) AS cnt
FROM (SELECT unnest(adjacent) AS node FROM adjacency)
WHERE node IS NOT NULL
GROUP BY node
ORDER BY cnt DESC, node
"""


def edge_list_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation report on the edge log."""
    return quality.edge_list_quality(load(spark, tables_dir, "edge_list"))


EDGE_LIST_QUALITY_REPORT_SQL = """
SELECT
  count(*) AS row_count,
  count(*) FILTER (WHERE src IS NULL) AS null_src,
  count(*) FILTER (WHERE dst IS NULL) AS null_dst,
  count(*) FILTER (WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst, seen_at FROM edge_list)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edge_list
                         WHERE src IS NOT NULL AND dst IS NOT NULL)) AS distinct_edges,
  (SELECT count(*) FROM (SELECT src AS n FROM edge_list WHERE src IS NOT NULL
                         UNION SELECT dst FROM edge_list WHERE dst IS NOT NULL)) AS nodes
FROM edge_list
"""


def distinct_nodes_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct endpoints of the edge log."""
    return sketches.distinct_nodes_estimate(load(spark, tables_dir, "edge_list"), relative_error)


def in_degree_heavy_hitters_approx(spark: SparkSession, tables_dir: str, phi: float = 0.01,
                                   eps: float = 0.001) -> DataFrame:
    """Nodes receiving at least a ``phi`` share of all edges, from mergeable summaries."""
    edges = load(spark, tables_dir, "edge_list")
    return sketches.heavy_hitters(edges.select(F.col("dst").alias("item")), phi, eps).withColumnRenamed(
        "item", "node")

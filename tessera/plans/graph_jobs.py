"""Graph partitioning and adjacency jobs.

Adjacency graphs: edges run from each line's id to every non-null listed neighbour
(repeated lines of an id add their edges together); the vertices are the line ids plus
everything reached. Seeds are the ids of the first lines in file order (block, then
line number), overall or per block.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import delimited_line, tuple_line
from tessera.operators import edge_history, graph, quality, ranking, relational, spread, structure
from tessera.plans.tables import SCHEMAS, load
from tessera.session import cut_lineage, new_work_dir, table_path
from tessera.sources.delimited import write_lines


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "adjacency")


def _line_ids(adjacency: DataFrame) -> DataFrame:
    return adjacency.where(F.col("id").isNotNull()).select("id").distinct()


def partition_adjacency(adjacency: DataFrame, seeds: int = 10, rounds: int | None = 8,
                        per_block: bool = False, store_dir: str | None = None,
                        stop_after: int | None = None) -> DataFrame:
    """``id, seed, depth`` for every vertex of an adjacency graph."""
    edges = graph.adjacency_edges(adjacency)
    seed_ids = graph.first_line_seeds(adjacency, seeds, per_block=per_block)
    return graph.bfs_partition(edges, seed_ids, _line_ids(adjacency), max_depth=rounds,
                               store_dir=store_dir, stop_after=stop_after)


def graph_seeds(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Initial state: the first n lines' ids own themselves at depth 0, others unassigned."""
    adjacency = _adjacency(spark, tables_dir)
    return graph.initial_state(_line_ids(adjacency), graph.first_line_seeds(adjacency, n))


FIRST_LINE_SEEDS_SQL = "(SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY block, line_no LIMIT {n}))"

GRAPH_SEEDS_SQL = f"""
SELECT v.id, CASE WHEN s.id IS NULL THEN -1 ELSE v.id END AS seed,
       CASE WHEN s.id IS NULL THEN NULL ELSE 0 END::INTEGER AS depth
FROM (SELECT DISTINCT id FROM adjacency) v LEFT JOIN {FIRST_LINE_SEEDS_SQL.format(n=10)} s ON v.id = s.id
"""


def bfs_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state after one breadth-first round from the first 10 lines' ids."""
    return partition_adjacency(_adjacency(spark, tables_dir), seeds=10, rounds=1)


_ADJACENCY_EDGES_SQL = """SELECT DISTINCT id AS src, e AS dst
    FROM (SELECT id, unnest(adjacent) AS e FROM adjacency) WHERE e IS NOT NULL"""


def bfs_partition_sql(seeds_sql: str, rounds: int, edges_sql: str = _ADJACENCY_EDGES_SQL,
             vertices_sql: str = "SELECT id FROM adjacency") -> str:
    """Recursive SQL for the least (depth, seed) label of every vertex within ``rounds`` hops."""
    return f"""
WITH RECURSIVE
edges AS ({edges_sql}),
seeds AS {seeds_sql},
reach(id, seed, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, r.seed, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.depth < {rounds}
),
nearest AS (SELECT id, min(depth) AS depth FROM reach GROUP BY id),
best AS (SELECT r.id, min(r.seed) AS seed, n.depth FROM reach r
         JOIN nearest n ON r.id = n.id AND r.depth = n.depth GROUP BY r.id, n.depth),
vertices AS ({vertices_sql} UNION SELECT id FROM best)
SELECT v.id, coalesce(b.seed, -1) AS seed, b.depth::INTEGER AS depth
FROM vertices v LEFT JOIN best b ON v.id = b.id
"""


BFS_ONE_ROUND_SQL = bfs_partition_sql(FIRST_LINE_SEEDS_SQL.format(n=10), 1)
GRAPH_PARTITION_JOB_SQL = bfs_partition_sql(FIRST_LINE_SEEDS_SQL.format(n=10), 8)


def graph_partition_job(spark: SparkSession, graph_path: str, snapshot_dir: str, out_path: str,
                        rounds: int = 8, seeds: int = 10) -> DataFrame:
    """Partition from the first ``seeds`` lines within ``rounds`` hops.

    Every round's newly labelled vertices are written under ``snapshot_dir`` and read
    back for the next round; ``seed<TAB>size`` lines go to ``out_path``.
    """
    adjacency = spark.read.schema(SCHEMAS["adjacency"]).parquet(graph_path)
    state = cut_lineage(partition_adjacency(adjacency, seeds, rounds, store_dir=snapshot_dir))
    write_lines(graph.partition_sizes(state).orderBy("seed"), out_path, delimited_line(["seed", "size"], "\t"))
    return state


def graph_partition(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    return graph_partition_job(spark, table_path(tables_dir, "adjacency"), new_work_dir(spark, "bfs-rounds"),
                               new_work_dir(spark, "partition-sizes"), rounds)


def partition_sizes(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Vertices per seed of the 10-seed, 8-hop partitioning; writes ``seed<TAB>size`` lines."""
    state = partition_adjacency(_adjacency(spark, tables_dir), 10, 8)
    sizes = cut_lineage(graph.partition_sizes(state))
    write_lines(sizes.orderBy("seed"), out_path or new_work_dir(spark, "partition-sizes"),
                delimited_line(["seed", "size"], "\t"))
    return sizes.orderBy("seed")


PARTITION_SIZES_SQL = f"""
SELECT seed, count(*) AS size FROM ({GRAPH_PARTITION_JOB_SQL}) GROUP BY seed
"""


def partition_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per depth of the 10-seed, 8-hop partitioning (NULL: unreached)."""
    return graph.depth_profile(partition_adjacency(_adjacency(spark, tables_dir), 10, 8))


PARTITION_DEPTH_PROFILE_SQL = f"""
SELECT depth, count(*) AS vertices FROM ({GRAPH_PARTITION_JOB_SQL}) GROUP BY depth
"""


def partition_edge_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges inside and between the partitions of the 10-seed, 8-hop partitioning."""
    adjacency = _adjacency(spark, tables_dir)
    state = cut_lineage(partition_adjacency(adjacency, 10, 8))
    return graph.edge_cut(graph.adjacency_edges(adjacency), state)


PARTITION_EDGE_CUT_SQL = f"""
WITH state AS ({GRAPH_PARTITION_JOB_SQL}),
e AS (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency)
SELECT coalesce(s1.seed, -1) AS src_seed, coalesce(s2.seed, -1) AS dst_seed, count(*) AS edges
FROM e LEFT JOIN state s1 ON e.src = s1.id LEFT JOIN state s2 ON e.dst = s2.id
WHERE e.dst IS NOT NULL
GROUP BY 1, 2
"""


def graph_partition_resume(spark: SparkSession, tables_dir: str, stop_after: int = 3,
                           snapshot_dir: str | None = None) -> DataFrame:
    """A run stopped after round ``stop_after`` and restarted from its stored rounds."""
    store = snapshot_dir or new_work_dir(spark, "bfs-resume")
    adjacency = _adjacency(spark, tables_dir)
    partition_adjacency(adjacency, 10, 8, store_dir=store, stop_after=stop_after)
    return partition_adjacency(adjacency, 10, 8, store_dir=store)


GRAPH_PARTITION_RESUME_SQL = GRAPH_PARTITION_JOB_SQL


def graph_partition_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitioning from the first 10 lines' ids with no hop limit."""
    return partition_adjacency(_adjacency(spark, tables_dir), 10, None)


def block_seed_partition_job(spark: SparkSession, graph_path: str, out_path: str, rounds: int = 6,
                             seeds_per_block: int = 5) -> DataFrame:
    """Partition from the first lines of every block within ``rounds`` hops.

    Reads the adjacency table at ``graph_path`` and writes one ``(seed,size)`` line per
    seed, ``-1`` included, to ``out_path``; returns ``id, seed`` for every vertex.
    """
    adjacency = spark.read.schema(SCHEMAS["adjacency"]).parquet(graph_path)
    state = cut_lineage(partition_adjacency(adjacency, seeds_per_block, rounds, per_block=True)
                        .select("id", "seed"))
    write_lines(graph.partition_sizes(state), out_path, tuple_line(["seed", "size"]))
    return state


def graph_partition_block_seeds(spark: SparkSession, tables_dir: str, rounds: int = 6,
                                out_path: str | None = None) -> DataFrame:
    """Partitioning from the first 5 lines of every block within ``rounds`` hops; ``(seed,size)`` lines."""
    return block_seed_partition_job(spark, table_path(tables_dir, "adjacency"),
                                    out_path or new_work_dir(spark, "block-partition"), rounds)


BLOCK_SEEDS_SQL = """(SELECT DISTINCT id FROM adjacency
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY line_no) <= 5)"""

GRAPH_PARTITION_BLOCK_SEEDS_SQL = f"SELECT id, seed FROM ({bfs_partition_sql(BLOCK_SEEDS_SQL, 6)})"


def block_seed_partition_sizes(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Vertices per seed of the per-block-seeded, 6-hop partitioning, also written as ``(seed,size)`` lines."""
    return graph.partition_sizes(graph_partition_block_seeds(spark, tables_dir, out_path=out_path))


BLOCK_SEED_PARTITION_SIZES_SQL = f"""
SELECT seed, count(*) AS size FROM ({bfs_partition_sql(BLOCK_SEEDS_SQL, 6)}) GROUP BY seed
"""


def edge_graph_partition(spark: SparkSession, tables_dir: str, seeds: int = 10, rounds: int = 8,
                         snapshot_dir: str | None = None) -> DataFrame:
    """Partition the edge-log graph from its ``seeds`` least source ids within ``rounds`` hops."""
    edges = load(spark, tables_dir, "edge_list").select("src", "dst")
    return graph.bfs_partition(edges, graph.least_seeds(edges, seeds), None, rounds,
                               store_dir=snapshot_dir or new_work_dir(spark, "edge-bfs-rounds"))


EDGE_GRAPH_PARTITION_SQL = bfs_partition_sql(
    "(SELECT DISTINCT src AS id FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL ORDER BY id LIMIT 10)", 8,
    edges_sql="SELECT DISTINCT src, dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL",
    vertices_sql="SELECT src AS id FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL "
                 "UNION SELECT dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL")


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``src, dst`` row per non-null list element."""
    return graph.adjacency_edges(_adjacency(spark, tables_dir))


ADJACENCY_TO_EDGES_SQL = """
SELECT src, dst FROM (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency) WHERE dst IS NOT NULL
"""


def edges_to_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge log grouped into adjacency form with sorted target lists."""
    edges = load(spark, tables_dir, "edge_list").where(F.col("src").isNotNull())
    return relational.group_bag(edges, "src", "dst").withColumnRenamed("src", "id")


EDGES_TO_ADJACENCY_SQL = """
SELECT src AS id, list_sort(coalesce(list(dst) FILTER (WHERE dst IS NOT NULL), []::BIGINT[])) AS adjacent
FROM edge_list WHERE src IS NOT NULL GROUP BY src
"""


def adjacency_merge_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per vertex with the neighbours of all its lines in file order; written as Parquet."""
    out = out_path or new_work_dir(spark, "merged-adjacency")
    graph.merge_lines(_adjacency(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


ADJACENCY_MERGE_LINES_SQL = """
SELECT id,
       coalesce(list(e ORDER BY block, line_no, pos) FILTER (WHERE e IS NOT NULL), []::BIGINT[]) AS adjacent,
       count(DISTINCT (block, line_no)) AS lines
FROM (SELECT id, block, line_no, unnest(CASE WHEN len(adjacent) = 0 THEN [NULL] ELSE adjacent END) AS e,
             unnest(CASE WHEN len(adjacent) = 0 THEN [NULL] ELSE range(len(adjacent)) END) AS pos
      FROM adjacency)
GROUP BY id
"""


def adjacency_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation report on the adjacency graph."""
    return quality.adjacency_quality(_adjacency(spark, tables_dir))


ADJACENCY_QUALITY_REPORT_SQL = """
SELECT
  count(*) AS lines,
  count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE len(adjacent) = 0) AS empty_lines,
  CAST(coalesce(sum(len(list_filter(adjacent, lambda e: e IS NULL))), 0) AS BIGINT) AS null_elements,
  CAST(coalesce(sum(len(list_filter(adjacent, lambda e: e = id))), 0) AS BIGINT) AS self_loops,
  (SELECT count(*) FROM (SELECT DISTINCT e FROM (SELECT unnest(adjacent) AS e FROM adjacency)
                         WHERE e IS NOT NULL AND e NOT IN (SELECT id FROM adjacency WHERE id IS NOT NULL)))
    AS dangling_targets
FROM adjacency
"""


def partition_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed of the 10-seed, 8-hop partitioning: size, share and internal-edge ratio."""
    adjacency = _adjacency(spark, tables_dir)
    state = cut_lineage(partition_adjacency(adjacency, 10, 8))
    return graph.partition_balance(state, graph.adjacency_edges(adjacency))


PARTITION_BALANCE_REPORT_SQL = f"""
WITH sizes AS ({PARTITION_SIZES_SQL}),
cut AS ({PARTITION_EDGE_CUT_SQL})
SELECT s.seed, s.size, s.size / sum(s.size) OVER () AS share,
       CAST(coalesce(sum(c.edges) FILTER (WHERE c.src_seed = c.dst_seed), 0) AS BIGINT) AS internal_edges,
       CAST(coalesce(sum(c.edges) FILTER (WHERE c.src_seed <> c.dst_seed), 0) AS BIGINT) AS outgoing_edges,
       CASE WHEN coalesce(sum(c.edges), 0) > 0
            THEN coalesce(sum(c.edges) FILTER (WHERE c.src_seed = c.dst_seed), 0) / sum(c.edges) END AS internal_ratio
FROM sizes s LEFT JOIN cut c ON c.src_seed = s.seed
GROUP BY s.seed, s.size
"""


def graph_partition_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each partition of the 10-seed, 8-hop partitioning as its own graph and list what each holds."""
    adjacency = _adjacency(spark, tables_dir)
    state = cut_lineage(partition_adjacency(adjacency, 10, 8))
    return graph.export_partitions(graph.graph_edges(graph.adjacency_edges(adjacency)), state,
                                   out_path or new_work_dir(spark, "partition-graphs"))


GRAPH_PARTITION_EXPORT_SQL = f"""
WITH state AS ({GRAPH_PARTITION_JOB_SQL}),
e AS (SELECT seed, src, dst FROM (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency) JOIN state ON state.id = src
      WHERE dst IS NOT NULL)
SELECT seed, id, bool_or(owned) AS owned, CAST(sum(n) AS BIGINT) AS out_edges
FROM (SELECT seed, id, true AS owned, 0 AS n FROM state UNION ALL SELECT seed, src, true, 1 FROM e
      UNION ALL SELECT seed, dst, false, 0 FROM e)
GROUP BY seed, id
"""


def page_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Nodes of the edge log by the importance of the nodes that point to them."""
    return ranking.page_rank(load(spark, tables_dir, "edge_list"), damping, rounds)


def reach_within_hops(spark: SparkSession, tables_dir: str, hops: int = 3) -> DataFrame:
    """About how many nodes each node of the edge log can reach within a few hops."""
    return spread.reach_within_hops(load(spark, tables_dir, "edge_list"), hops)


def earliest_arrival(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """When something that begins at one node could first have reached the others along the edge log."""
    return spread.earliest_arrival(load(spark, tables_dir, "edge_list"), start)


def _edges_and_vertices(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The listed edges, and every vertex that has a line or is listed."""
    adjacency = _adjacency(spark, tables_dir)
    edges = graph.graph_edges(graph.adjacency_edges(adjacency))
    return edges, _line_ids(adjacency).union(edges.select("dst"))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of vertices that can all reach each other, named by their least vertex."""
    return structure.strong_components(*_edges_and_vertices(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours and triangles of every vertex, and how closely its neighbours are linked."""
    return structure.triangle_counts(*_edges_and_vertices(spark, tables_dir))


TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT id AS a, unnest(adjacent) AS b FROM adjacency),
n AS (SELECT a, b FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b),
v AS (SELECT a AS id FROM (SELECT id AS a FROM adjacency UNION SELECT b FROM e) WHERE a IS NOT NULL),
d AS (SELECT a, count(*) AS neighbours FROM n GROUP BY a),
t AS (SELECT x.a, count(*) AS triangles FROM n x JOIN n y ON y.a = x.a AND x.b < y.b
      JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours >= 2 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS closeness
FROM v LEFT JOIN d ON d.a = v.id LEFT JOIN t ON t.a = v.id
"""


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every vertex lies in the densely linked core of the graph."""
    return structure.core_numbers(*_edges_and_vertices(spark, tables_dir))


def edge_history_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the edge log day by day into a stored table: first, last and number of sightings per edge."""
    edges, store = load(spark, tables_dir, "edge_list"), store_dir or new_work_dir(spark, "edge-history")
    day = F.floor(F.unix_micros("seen_at") / (86_400 * 1_000_000)).cast("int")
    for row in edges.where("seen_at IS NOT NULL").select(day.alias("day")).distinct().orderBy("day").collect():
        edge_history.merge_day(edges, edge_history.FIRST_DAY + dt.timedelta(days=row["day"]), store)
    return edge_history.read_history(spark, store)


EDGE_HISTORY_MERGE_SQL = """
SELECT src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT seen_at) AS sightings
FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""

"""Graph partitioning by depth-limited multi-source breadth-first search.

Every vertex takes the seed that reaches it along directed edges in the fewest hops
(its depth); among equally near seeds the least seed id wins; a label never changes once
set. Unreached vertices get seed ``-1`` and depth NULL.

Plan per round ``d`` (frontier = vertices first labelled in round ``d-1``):

* ``frontier JOIN edges ON id = src`` - only the frontier sends messages, never the
  whole labelled set. Spark broadcasts a frontier whose files are small enough; otherwise
  the frontier is shuffled to the edges, which are stored in buckets of their source.
* ``GROUP BY dst -> min(seed)`` with map-side partial aggregation, so a hub target that
  receives a large share of all messages costs one row per task before the shuffle.
* The offers are unioned with "already labelled" markers of the visited set and reduced
  in the same aggregation, which drops vertices labelled in earlier rounds with a single
  shuffle by id (the visited set is never broadcast to every executor).
* The new layer is written as a Parquet round in the shared folder, which cuts the
  lineage so a lost executor costs one round, and its row count ends the loop early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.out_edges import OutEdges, store_out_edges
from tessera.session import new_work_dir
from tessera.sources.storage import attempt_folder, bind_store, checksum, committed_units

UNASSIGNED = -1


def adjacency_edges(adjacency: DataFrame, id_col: str = "id", adjacent: str = "adjacent") -> DataFrame:
    """One ``src, dst`` row per non-null list element (a bag: repeats and loops kept)."""
    return (adjacency.select(F.col(id_col).alias("src"), F.explode(adjacent).alias("dst"))
            .where(F.col("dst").isNotNull()))


def graph_edges(edges: DataFrame) -> DataFrame:
    """Directed edges with both endpoints present; repeats stay, as they change no label."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def first_line_seeds(adjacency: DataFrame, n: int, per_block: bool = False,
                     order: Sequence[str] = ("block", "line_no")) -> DataFrame:
    """Seed ids: the ids of the first ``n`` lines in file order, overall or per block.

    Overall this is a top-n sort. Per block, ``row_number() <= n`` lets Spark apply the
    limit within each task before the shuffle, so a huge block ships n rows per task.
    A repeated id is one seed.
    """
    if per_block:
        w = Window.partitionBy(order[0]).orderBy(*order[1:])
        firsts = adjacency.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    else:
        firsts = adjacency.orderBy(*order).limit(n)
    return firsts.where(F.col("id").isNotNull()).select("id").distinct()


def least_seeds(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` least distinct source ids of edges whose two ends are both present."""
    usable = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return usable.select(F.col("src").alias("id")).distinct().orderBy("id").limit(n)


def initial_state(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """``id, seed, depth``: seeds own themselves at depth 0, every other vertex is unassigned."""
    s = seeds.select(F.col("id"), _seed_id().alias("seed"), F.lit(0).alias("depth")).distinct()
    return (vertices.select("id").distinct().join(s, "id", "full_outer")
            .select("id", F.coalesce("seed", F.lit(UNASSIGNED)).cast("bigint").alias("seed"),
                    F.col("depth").cast("int").alias("depth")))


def expand_frontier(frontier: DataFrame, edges: OutEdges, visited: DataFrame, depth: int) -> DataFrame:
    """One round: vertices first reached from ``frontier``, labelled with the least seed.

    Offers and "already labelled" markers for the visited vertices are unioned and reduced
    per id in one aggregation, so the visited set is shuffled once by id and never
    broadcast (a broadcast would copy it to every executor); partial aggregation still
    collapses the offers to a hub target inside each task.
    """
    messages = (edges.follow(frontier.select("id", "seed"))
                .select(F.col("dst").alias("id"), "seed", F.lit(False).alias("seen")))
    seen = visited.select("id", F.lit(None).cast("bigint").alias("seed"), F.lit(True).alias("seen"))
    reduced = messages.unionByName(seen).groupBy("id").agg(
        F.min("seed").alias("seed"), F.max("seen").alias("seen"))
    return reduced.where(~F.col("seen")).select("id", "seed", F.lit(depth).cast("int").alias("depth"))


def _seed_id() -> F.Column:
    """The seeds' own ids; an id that stands for "unreached" in the results stops the job."""
    reserved = F.raise_error(F.lit(f"{UNASSIGNED} marks unreached vertices and can't be a seed"))
    return F.when(F.col("id") == UNASSIGNED, reserved.cast("bigint")).otherwise(F.col("id")).cast("bigint")


def _seed_layer(seeds: DataFrame) -> DataFrame:
    return (seeds.where(F.col("id").isNotNull()).select("id").distinct()
            .select(F.col("id").cast("bigint").alias("id"), _seed_id().alias("seed"),
                    F.lit(0).alias("depth")))


class _Layers:
    """Finished BFS layers as committed Parquet folders ``round=NNNNN_<attempt>``.

    Writing a layer cuts the lineage (later rounds read it back), makes every round
    resumable, and yields the layer's row count from the same job through observed
    metrics, so a round costs one write and no separate count. Each attempt writes a new
    folder and nothing is ever deleted; readers use the first committed attempt per round.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.paths: dict[int, str] = {}

    def committed(self) -> list[int]:
        self.paths = committed_units(self.spark, self.store_dir, "round=")
        return sorted(self.paths)

    def keep(self, layer: DataFrame, depth: int) -> tuple[DataFrame, int]:
        observed = Observation(f"bfs_round_{depth}")
        path = attempt_folder(self.store_dir, "round=", depth)
        layer.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.paths[depth] = path
        return self.read(depth), int(observed.get["rows"])

    def read(self, *depths: int) -> DataFrame:
        """The given layers as one scan, however many they are."""
        return self.spark.read.schema("id bigint, seed bigint, depth int").parquet(*[self.paths[d] for d in depths])


def bfs_labels(edges: OutEdges, seeds: DataFrame, max_depth: int | None = 8,
               store_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Labelled vertices ``id, seed, depth`` of a multi-source BFS (unreached ones absent).

    ``edges`` are stored pairs without NULLs (see ``graph_edges``, ``store_out_edges``).
    ``max_depth=None`` runs until no new vertex is reached.
    Every finished round is written to ``{store_dir}/round=NNNNN_<attempt>`` (the vertices first
    labelled in that round) and read back for the next one; ``store_dir`` defaults to a
    fresh folder below ``spark.checkpoint.dir``. A later call with the same folder
    continues after the last committed round, so a stopped run never repeats or skips a
    round; a smaller ``max_depth`` than is stored gives the labels up to it. A folder that holds
    rounds of other edges or seeds raises an error. ``stop_after`` ends the call after that round.
    """
    spark = edges.table.sparkSession
    if store_dir is not None:
        bind_store(spark, store_dir, {"edges": checksum(edges.table.select("src", "dst")),
                                      "seeds": checksum(_seed_layer(seeds).select("id"))})
    layers = _Layers(spark, store_dir or new_work_dir(spark, "bfs-rounds"))
    done = layers.committed()
    if done and done != list(range(len(done))):
        raise ValueError(f"rounds in {store_dir} are not contiguous: {done}")
    if not done:
        found = layers.keep(_seed_layer(seeds), 0)[1]
        done = [0]
    else:
        found = layers.read(done[-1]).count()
    depth = done[-1]
    while found > 0 and (max_depth is None or depth < max_depth):
        if stop_after is not None and depth >= stop_after:
            break
        frontier, visited = layers.read(depth), layers.read(*range(depth + 1))
        depth += 1
        found = layers.keep(expand_frontier(frontier, edges, visited, depth), depth)[1]
    return layers.read(*range(1 + (depth if max_depth is None else min(depth, max_depth))))


def label_vertices(vertices: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per vertex (given ids plus every labelled one): ``id, seed, depth``."""
    return (vertices.select("id").distinct().join(labelled, "id", "full_outer")
            .select("id", F.coalesce("seed", F.lit(UNASSIGNED)).cast("bigint").alias("seed"),
                    F.col("depth").cast("int").alias("depth")))


def bfs_partition(edges: DataFrame, seeds: DataFrame, vertices: DataFrame | None = None,
                  max_depth: int | None = 8, store_dir: str | None = None,
                  stop_after: int | None = None) -> DataFrame:
    """Partition a directed graph from ``seeds``: ``id, seed, depth`` for every vertex.

    ``edges`` is any bag of ``src, dst`` rows (those with NULLs are left out);
    ``vertices`` defaults to every edge endpoint. Vertices reached but not listed are
    added, so the result covers the listed ids plus everything reached.
    """
    stored = store_out_edges(graph_edges(edges))
    labelled, clean = bfs_labels(stored, seeds, max_depth, store_dir, stop_after), stored.table
    if vertices is None:
        vertices = clean.select(F.col("src").alias("id")).unionByName(clean.select(F.col("dst").alias("id")))
    return label_vertices(vertices, labelled)


def partition_sizes(state: DataFrame) -> DataFrame:
    """``seed, size``: vertices per seed, the ``-1`` bucket included."""
    return state.groupBy("seed").agg(F.count(F.lit(1)).alias("size"))


def depth_profile(state: DataFrame) -> DataFrame:
    """``depth, vertices``: vertices per depth, NULL for unreached."""
    return state.groupBy("depth").agg(F.count(F.lit(1)).alias("vertices"))


def edge_cut(edges: DataFrame, state: DataFrame) -> DataFrame:
    """``src_seed, dst_seed, edges`` over a bag of edges; targets with no state count as -1.

    Edges are first collapsed to ``(src_seed, dst, count)`` - at most one row per seed
    and target - so a hub target that receives a large share of all edges reaches the
    second join as a handful of rows instead of millions.
    """
    seeds = state.select(F.col("id"), F.col("seed"))
    by_src = (edges.join(seeds.withColumnRenamed("id", "src").withColumnRenamed("seed", "src_seed"), "src", "left")
              .groupBy("src_seed", "dst").agg(F.count(F.lit(1)).alias("edges")))
    both = by_src.join(seeds.withColumnRenamed("id", "dst").withColumnRenamed("seed", "dst_seed"), "dst", "left")
    return (both.groupBy(F.coalesce("src_seed", F.lit(UNASSIGNED)).cast("bigint").alias("src_seed"),
                         F.coalesce("dst_seed", F.lit(UNASSIGNED)).cast("bigint").alias("dst_seed"))
            .agg(F.sum("edges").cast("bigint").alias("edges")))


def export_partitions(edges: DataFrame, state: DataFrame, out_dir: str) -> DataFrame:
    """Write each partition as a graph of its own; returns ``seed, id, owned, out_edges``.

    ``{out_dir}/edges/seed=S`` gets the edges that leave the vertices of seed S, repeats included.
    ``{out_dir}/vertices/seed=S`` gets those vertices (``owned``) and copies of the outside vertices that
    the edges point to, with the number of edges leaving them there. ``edges`` have no NULLs, and every source
    has a row in ``state``.
    """
    spark = edges.sparkSession
    (edges.join(state.select(F.col("id").alias("src"), "seed"), "src").select("src", "dst", "seed")
     .write.partitionBy("seed").parquet(f"{out_dir}/edges"))
    written = spark.read.schema("src bigint, dst bigint, seed bigint").parquet(f"{out_dir}/edges")
    ends = F.array(F.struct(F.col("src").alias("id"), F.lit(True).alias("owned"), F.lit(1).alias("out_edges")),
                   F.struct(F.col("dst").alias("id"), F.lit(False).alias("owned"), F.lit(0).alias("out_edges")))
    held = written.select("seed", F.inline(ends)).union(state.select("seed", "id", F.lit(True), F.lit(0)))
    (held.groupBy("seed", "id").agg(F.max("owned").alias("owned"), F.sum("out_edges").alias("out_edges"))
     .write.partitionBy("seed").parquet(f"{out_dir}/vertices"))
    return (spark.read.schema("id bigint, owned boolean, out_edges bigint, seed bigint").parquet(f"{out_dir}/vertices")
            .select("seed", "id", "owned", "out_edges"))


def merge_lines(adjacency: DataFrame) -> DataFrame:
    """One row per id: all non-null neighbours of its lines in file order, and its line count.

    Lines are shuffled whole and sorted by (block, line_no) within each id.
    """
    line = F.struct("block", "line_no", F.filter(F.coalesce("adjacent", F.array().cast("array<bigint>")),
                                                 lambda v: v.isNotNull()).alias("found"))
    merged = adjacency.groupBy("id").agg(F.sort_array(F.collect_list(line)).alias("items"))
    places = F.transform("items", lambda s: F.struct(s["block"], s["line_no"]))
    return merged.select("id", F.flatten(F.transform("items", lambda s: s["found"])).alias("adjacent"),
                         F.size(F.array_distinct(places)).cast("bigint").alias("lines"))


def partition_balance(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Per seed (``-1`` included): size, share of all vertices, and how its out-edges split.

    ``internal_edges`` join two vertices of the seed, ``outgoing_edges`` leave it;
    ``internal_ratio`` is internal over all edges starting in the seed (NULL without any).
    Built from the partition sizes and the edge cut, both already aggregated per seed.
    """
    sizes = partition_sizes(state)
    cut = edge_cut(edges, state).groupBy(F.col("src_seed").alias("seed")).agg(
        F.sum(F.when(F.col("src_seed") == F.col("dst_seed"), F.col("edges")).otherwise(0)).alias("internal_edges"),
        F.sum(F.when(F.col("src_seed") != F.col("dst_seed"), F.col("edges")).otherwise(0)).alias("outgoing_edges"))
    # One number: the vertex count, aggregated in parallel and used as a literal.
    vertices = sizes.agg(F.sum("size")).first()[0] or 0
    total = F.lit(vertices).cast("double")
    internal = F.coalesce("internal_edges", F.lit(0)).cast("bigint")
    outgoing = F.coalesce("outgoing_edges", F.lit(0)).cast("bigint")
    return (sizes.join(cut, "seed", "left")
            .select("seed", "size", (F.col("size") / total).alias("share"),
                    internal.alias("internal_edges"), outgoing.alias("outgoing_edges"),
                    F.when(internal + outgoing > 0, internal / (internal + outgoing)).alias("internal_ratio")))

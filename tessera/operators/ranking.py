"""Importance of the nodes of a directed graph."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.operators.graph import graph_edges
from tessera.session import new_work_dir, ship_package

#: Nodes whose scores are kept and sent together.
BLOCK_NODES = 100_000
#: Edges that leave a block and are followed by one task; a block with more is dealt to several.
TASK_EDGES = 4_000_000


def _kept(df: DataFrame, purpose: str, measure: F.Column) -> tuple[DataFrame, float]:
    """``df`` written to the shared folder and read back, and an aggregate seen in the same write."""
    seen, path = Observation(purpose), new_work_dir(df.sparkSession, purpose)
    df.observe(seen, measure.alias("value")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["value"] or 0


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes: first the first byte of each, then the second; like bytes compress well side by side."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _passing(base: float, damping: float):
    """What the nodes of a block send to each other block: the places of the receivers there, and a sum for each."""

    def passed(links: pa.Table, scores: pa.Table) -> pa.Table:
        if not links.num_rows:
            return pa.table({"to": pa.array([], pa.int32()), "gaps": pa.array([], pa.binary()), "sums": pa.array([], pa.binary())})
        to, place, degree = (links[c].combine_chunks().flatten().to_numpy() for c in ("to_place", "place", "links"))
        score = np.zeros(place.max(initial=-1) + 1)
        for data in scores["received"].to_pylist():
            received = unpacked(data, "<f8")[:len(score)]
            score[:len(received)] = received
        ends = np.cumsum(links["to_place"].combine_chunks().value_lengths().to_numpy())
        new = np.diff(to, prepend=-1) != 0
        new[ends[:-1]] = True
        first = np.flatnonzero(new)
        sums = np.add.reduceat((base + damping * score[place]) / degree, first)
        cuts = np.searchsorted(first, ends[:-1])
        gaps = [packed(np.diff(p, prepend=0).astype("<u4")) for p in np.split(to[first], cuts)]
        return pa.table({"to": links["to"], "gaps": pa.array(gaps, pa.binary()),
                         "sums": pa.array([packed(s) for s in np.split(sums, cuts)], pa.binary())})

    return passed


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each node of a block receives, by its place."""
    received = np.zeros(BLOCK_NODES)
    for batch in batches:
        for gaps, sums in zip(batch["gaps"].to_pylist(), batch["sums"].to_pylist()):
            places = np.cumsum(unpacked(gaps, "<u4"), dtype=np.int64)
            if places[-1] >= len(received):
                received = np.pad(received, (0, int(places[-1])))
            received[places] += unpacked(sums, "<f8")
    received = np.trim_zeros(received, "b")
    yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "received": [packed(received)],
                                      "total": [float(received.sum())]})


def _by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, data in zip(batch["block"].to_pylist(), batch["received"].to_pylist()):
            received = unpacked(data, "<f8")
            yield pa.RecordBatch.from_pydict({"block": np.full(len(received), block, np.int32),
                                              "place": np.arange(len(received), dtype=np.int32), "received": received})


def _in_buckets(df: DataFrame, purpose: str, buckets: int) -> tuple[str, str]:
    """Name and path of a new table in buckets of ``block, part``; joins of two such tables shuffle neither."""
    name, path = f"{purpose}_{uuid.uuid4().hex}", new_work_dir(df.sparkSession, purpose.replace("_", "-"))
    df.write.bucketBy(buckets, "block", "part").sortBy("block", "part").option("path", path).saveAsTable(name)
    return name, path


def _store_links(pairs: DataFrame, nodes: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame, int]:
    """The edges between each two blocks as one row, in buckets of the block they leave; the parts of each block; the buckets.

    Edges to nodes that pass nothing on are rows of their own, ``final``.
    """
    spark = pairs.sparkSession
    parts, _ = _kept(nodes.groupBy("block").agg(F.ceil(F.greatest(F.sum("links"), F.lit(1)) / TASK_EDGES).cast("int").alias("parts"))
                     .where("parts IS NOT NULL"), "rank-parts", F.count(F.lit(1)))
    ends = nodes.select(F.col("node").alias("dst"), F.col("block").alias("to"), F.col("place").alias("to_place"),
                        F.col("links").isNull().alias("final"))
    edge = F.struct("to_place", "place", "links")
    links = (pairs.join(nodes.withColumnRenamed("node", "src"), "src").join(ends, "dst")
             .groupBy("block", "to", "final").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
             .join(F.broadcast(parts), "block")
             .select("block", F.pmod("to", "parts").alias("part"), "to", "final", "edges.to_place", "edges.place", "edges.links"))
    buckets = min(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name, _ = _in_buckets(links.repartition(buckets, "block", "part"), "rank_links", buckets)
    return spark.table(name), parts, buckets


def page_rank(edges: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """``node, score`` after ``rounds`` rounds in which every node passes its score along its edges.

    Repeated ``src, dst`` rows are one edge, self-loops count, and rows with a NULL are left out.
    A node without outgoing edges shares its score among all nodes, so scores always sum to 1.
    An empty graph has no rows.

    Nodes are dealt to blocks and have a place there. In each round a block adds up what it has for
    each node of another block and sends these sums as one row, so that hardly more than a number
    for each edge is shuffled. Nodes without outgoing edges get theirs in the last round alone.
    What the nodes receive is stored, so that neither the plan nor a lost executor's work grows
    with the rounds.
    """
    spark = edges.sparkSession
    ship_package(spark)
    pairs, _ = _kept(graph_edges(edges).distinct(), "rank-pairs", F.count(F.lit(1)))
    degrees = pairs.groupBy(F.col("src").alias("node")).agg(F.count("dst").cast("int").alias("links"))
    ends = pairs.select(F.col("dst").alias("node")).distinct()
    nodes, total = _kept(degrees.join(ends, "node", "full"), "rank-nodes", F.count(F.lit(1)))
    total = max(total, 1)
    blocks = -(-total // BLOCK_NODES)
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    nodes, _ = _kept(nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")).withColumn("place", place),
                     "rank-places", F.count(F.lit(1)))
    links, parts, buckets = _store_links(pairs, nodes, blocks)
    senders = nodes.where("links > 0").count()
    schema = "block int, part int, received binary, total double"
    scores, names, received = spark.createDataFrame([], schema), [], spark.createDataFrame([], schema)
    base, passed = 1 / total, 0.0
    for i in range(rounds):
        followed = links if i == rounds - 1 else links.where("NOT final")
        sent = (followed.groupBy("block", "part").cogroup(scores.groupBy("block", "part"))
                .applyInArrow(_passing(base, damping), "to int, gaps binary, sums binary"))
        # What isn't held by nodes with outgoing edges is shared by all.
        shared = max(0.0, 1.0 - base * senders - damping * passed)
        base = (1 - damping + damping * shared) / total
        added = (sent.groupBy("to").applyInArrow(_add_up, "block int, received binary, total double")
                 .join(F.broadcast(parts), "block")
                 .select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "received", "total"))
        name, path = _in_buckets(added, "rank_scores", buckets)
        names.append(name)
        scores, received = spark.table(name), spark.read.schema(schema).parquet(path)
        passed = received.where("part = 0").agg(F.sum("total")).first()[0] or 0.0
    for name in names:  # the files stay
        spark.sql(f"DROP TABLE {name}")
    received = received.where("part = 0").select("block", "received").mapInArrow(_by_place, "block int, place int, received double")
    return (nodes.join(received, ["block", "place"], "left")
            .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("score")))

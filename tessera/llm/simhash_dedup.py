"""Near-duplicate documents by SimHash, linked through a binary trie of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.components import connected_components
from tessera.session import ship_package

BITS = 64
#: Fingerprints below a pair of trie nodes that one task compares; larger pairs are split.
PAIR_ROWS = 4096
#: Levels of the trie by which such a pair is split at once.
LEVELS = 4
#: Below this many combinations two trie nodes are compared directly.
LEAF = 64


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over word shingles: bit i is set if it is in more than half of their hashes."""
    import xxhash

    words = text.encode().lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(run, 42) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the 64-bit fingerprint (as a signed long) of every whole text; null is empty."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(hashed, "doc_id bigint, fingerprint bigint"))


def node_runs(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the 1-branch of each trie node begins; a node is a run of sorted fingerprints."""
    low, high = low.copy(), high.copy()
    mask = np.uint64(1 << bit)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] & mask) != 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted fingerprint arrays that differ in at most ``distance`` bits.

    Both tries are walked together from the root. A pair of nodes carries the bits in which
    their prefixes differ and is dropped as soon as these exceed ``distance``.
    """
    pairs = np.array([[0, len(left), 0, len(right), 0]])
    for bit in range(BITS - 1, -2, -1):
        a0, a1, b0, b1, differ = pairs.T
        alive = (a0 < a1) & (b0 < b1) & (differ <= distance)
        small = alive & (((a1 - a0) * (b1 - b0) <= LEAF) | (bit < 0))
        for chunk in np.array_split(pairs[small], 1 + int(small.sum()) * LEAF // 4_000_000):
            a0, a1, b0, b1, _ = chunk.T
            width, size = b1 - b0, (a1 - a0) * (b1 - b0)
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(width, size)
            i, j = np.repeat(a0, size) + at // width, np.repeat(b0, size) + at % width
            near = np.bitwise_count(left[i] ^ right[j]) <= distance
            yield i[near], j[near]
        pairs = pairs[alive & ~small]
        if bit < 0 or not len(pairs):
            return
        a0, a1, b0, b1, differ = pairs.T
        a, b = node_runs(left, a0, a1, bit), node_runs(right, b0, b1, bit)
        pairs = np.concatenate([np.stack(p, 1) for p in (
            (a0, a, b0, b, differ), (a, a1, b, b1, differ), (a0, a, b, b1, differ + 1), (a, a1, b0, b, differ + 1))])


def forest(values: np.ndarray, distance: int, flipped: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the fingerprints of one node pair connect, one per value at most."""
    values = np.unique(values)
    if flipped:  # two nodes: the one whose highest differing prefix bit is 0, and its partner
        one = (values & np.uint64(1 << (flipped.bit_length() - 1))) != 0
        sides = np.flatnonzero(~one), np.flatnonzero(one)
    else:
        sides = np.arange(len(values)), np.arange(len(values))
    found = [(sides[0][i], sides[1][j]) for i, j in close_pairs(values[sides[0]], values[sides[1]], distance)]
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    root = np.arange(len(values))
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root != root[root]).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[root[linked]], values[linked]


def flips(bits: int, most: int) -> list[int]:
    """All patterns of ``bits`` bits with at most ``most`` set."""
    return [sum(1 << b for b in at) for n in range(most + 1) for at in combinations(range(bits), n)]


def links_within(values: DataFrame, distance: int, pair_rows: int = PAIR_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``values`` within ``distance`` bits.

    The trie joins itself from the root. A row stands for a fingerprint below one node of a
    pair; ``flipped`` holds the prefix bits in which the pair's nodes differ, so a fingerprint
    and ``flipped`` name the pair. Pairs with more than ``pair_rows`` rows go down LEVELS more
    levels, each fingerprint meeting only the partners that its remaining bits allow, and pairs
    that have lost one side are dropped. The rest of each walk runs within a task.
    """
    ship_package(values.sparkSession)
    rows = values.select(F.col("fingerprint"), F.lit(0).cast("bigint").alias("flipped"))
    ready, depth = [], 0
    while depth < BITS:
        depth += LEVELS
        patterns = F.array(*[F.lit(p).cast("bigint") for p in flips(LEVELS, distance)])
        split = (rows.select("fingerprint", F.col("flipped").alias("above"), F.explode(patterns).alias("here"))
                 .where(F.bit_count("above") + F.bit_count("here") <= distance)
                 .select("fingerprint", F.col("above").bitwiseOR(F.shiftleft("here", BITS - depth)).alias("flipped")))
        split = split.withColumn("node", node_of(F.col("fingerprint"), F.col("flipped"), depth))
        own = F.shiftrightunsigned("fingerprint", BITS - depth)
        sizes = stored(split.groupBy("node", "flipped")
                       .agg(F.count("*").alias("n"), F.min(own).alias("low"), F.max(own).alias("high"))
                       .where("flipped = 0 and n > 1 or low <> high").drop("low", "high"), "trie-nodes")
        split = stored(split.join(sizes, ["node", "flipped"]), "trie-pairs")
        ready.append(split.where(F.col("n") <= pair_rows))
        rows = split.where(F.col("n") > pair_rows).select("fingerprint", "flipped")
        if rows.isEmpty():
            break
    else:
        ready.append(split.where(F.col("n") > pair_rows))

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = forest(values, distance, key[1].as_py() & (1 << BITS) - 1)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    found = [part.groupBy("node", "flipped").applyInArrow(linked, "a bigint, b bigint") for part in ready]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def node_of(fingerprint: Column, flipped: Column, depth: int) -> Column:
    """The lower prefix of the node pair that a fingerprint belongs to."""
    own = F.shiftrightunsigned(fingerprint, BITS - depth)
    return F.least(own, own.bitwiseXOR(F.shiftrightunsigned(flipped, BITS - depth)))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: its SimHash and the smallest doc_id that links lead to.

    Fingerprints cover shingles of ``shingle`` words of the whole text, repeats included, with
    A-Z lower-cased; a shorter text is one shingle, and a text without words (null included)
    has fingerprint zero. Documents are linked when their fingerprints differ in at most
    ``distance`` bits. Columns: doc_id, fingerprint (16 hex digits), component_id. Repeated rows
    are returned as often as they come, rows without a doc_id take part but never name a
    component unless no other row is in it, and other columns are ignored.

    Equal fingerprints are merged first, so groups of exact copies cost one trie entry.
    """
    hashed = stored(fingerprints(docs, shingle), "fingerprints")
    classes = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    reached = connected_components(links_within(classes, distance))
    named = classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = stored(named.join(lowest, "component").select("fingerprint", "component_id"), "document-classes")
    return hashed.join(answer, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

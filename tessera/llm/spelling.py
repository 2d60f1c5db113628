"""Spelling variants: words that one inserted, deleted or replaced character turns into another word.

Two words differ by a single edit exactly if the length of their common prefix plus that of their
common suffix reaches the longer length minus one. Words are only compared within tiles: a word is
cut into four segments, and two words a single edit apart agree outside the segment that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.word_runs import cut_words, joined_bytes, over_chunks

SEGMENTS = 4
#: Words of a tile; larger blocks are split into tiles, each pair of which is compared on its own.
TILE = 1024
#: Code points compared at once.
CELLS = 4_000_000


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased UTF-8 belong to a letter a-z or U+00C0 to U+00FF."""
    wide = data == 0xC3  # the first byte of U+00C0 to U+00FF, and of nothing else
    inside = (data >= ord("a")) & (data <= ord("z")) | wide
    inside[1:] |= wide[:-1]
    return inside


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """word, n: the runs of letters A-Z, a-z and U+00C0 to U+00FF in all whole texts, with A-Z lower-cased.

    Keeps words of at least ``shortest`` characters that occur ``least`` times or more.
    """
    def count(texts: list[str]) -> pa.RecordBatch:
        data = joined_bytes(texts)
        found = cut_words(data, letters(data))[0].value_counts()
        found = found.filter(pc.greater_equal(pc.utf8_length(found.field("values")), shortest))
        return pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    return (over_chunks(docs, ["text"], count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def tiles(words: DataFrame, tile: int) -> DataFrame:
    """Each word in every tile in which it can meet a word one edit away, sorted by tile.

    In a block are words of ``size`` letters and of one less that agree outside one segment, which
    begins at ``start``. Blocks of more than ``tile`` words are split by a hash, and every pair of
    parts (``low``, ``high``) makes a tile.
    """
    rows = (words.select("word", "n", F.char_length("word").alias("length"))
            .select("*", F.explode(F.array("length", F.col("length") + 1)).alias("size"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))
            .withColumn("start", F.expr(f"int(size * segment / {SEGMENTS})"))
            .withColumn("stop", F.expr(f"int(size * (segment + 1) / {SEGMENTS})"))
            .where("start < stop")
            .withColumn("block", F.xxhash64("size", "start", F.expr("left(word, start)"), F.expr("right(word, size - stop)"))))
    blocks = rows.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / tile).cast("int")
    return (rows.join(blocks, "block").withColumn("parts", parts)
            .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                    "word", "n", "length", "size", "start", "stop")
            .repartition("block", "low", "high").sortWithinPartitions("block", "low", "high"))


def agreement(points: np.ndarray, first: np.ndarray, step: int, lengths: np.ndarray, width: int) -> np.ndarray:
    """How many code points pairs of words share from ``first`` on, forwards or backwards.

    ``first`` and ``lengths`` have a row for each word of a pair. Words are padded to ``width``.
    """
    place = np.arange(width)
    left, right = (np.where(place < n[:, None], points[np.clip(f[:, None] + step * place, 0, len(points) - 1)], pad)
                   for f, n, pad in zip(first, lengths, (-1, -2)))
    return np.argmin(np.column_stack([left == right, np.zeros(len(left), bool)]), axis=1)


def near_pairs(t: dict[str, np.ndarray], points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that share a tile and whose words are a single edit apart."""
    key = np.stack([t["block"], t["low"], t["high"]])
    tile = np.cumsum(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
    at = np.cumsum(t["length"]) - t["length"]
    later = np.searchsorted(tile, tile, "right") - np.arange(len(tile)) - 1
    before = np.cumsum(later) - later
    most = max(1, CELLS // int(t["size"].max()))
    for begin in range(0, int(later.sum()), most):
        pair = np.arange(begin, min(begin + most, int(later.sum())))
        i = np.searchsorted(before + later, pair, "right")
        j = i + 1 + pair - before[i]
        size, lengths = t["size"][i], np.stack([t["length"][i], t["length"][j]])
        fits = ((lengths.max(0) == size) & (t["size"][j] == size) & (t["start"][i] == t["start"][j])
                & ((t["low"][i] == t["high"][i]) | (t["part"][i] != t["part"][j])))
        i, j, size, lengths = i[fits], j[fits], size[fits], lengths[:, fits]
        if not len(i):
            continue
        ends, width = np.stack([at[i], at[j]]), int(size.max())
        prefix = agreement(points, ends, 1, lengths, width)
        suffix = agreement(points, ends + lengths - 1, -1, lengths, width)
        # The edit is where the prefix ends, so only one segment's block counts the pair.
        near = (prefix + suffix >= size - 1) & (prefix >= t["start"][i]) & (prefix < t["stop"][i])
        yield i[near], j[near]


def best_neighbours(rows: pa.Table) -> pa.RecordBatch:
    """Per word of some whole tiles: how many near words it has there, and the most frequent one."""
    t = {c: rows[c].to_numpy() for c in rows.column_names if c != "word"}
    words = rows["word"].combine_chunks()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.int32)
    order = pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank, best, near = np.argsort(order), np.full(len(order), len(order)), np.zeros(len(order), np.int64)
    for i, j in near_pairs(t, points):
        for a, b in ((i, j), (j, i)):
            np.minimum.at(best, a, rank[b])
            near += np.bincount(a, minlength=len(near))
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near[found]), pa.array(t["n"][form]),
                                       words.take(pa.array(form))], ["word", "n_near", "form_n", "form"])


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``best_neighbours`` to rows sorted by tile; a tile that a batch cuts waits for the next one."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        ends = np.stack([rows[c].to_numpy() for c in ("block", "low", "high")])
        last = np.flatnonzero((ends != ends[:, -1:]).any(0))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield best_neighbours(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield best_neighbours(held)


def follow(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to; ``forms`` has columns word and form.

    Each round doubles the steps taken. Forms grow in frequency, so there are no circles and few rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if further.where("moved").isEmpty():
            return reached
        reached = further.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, tile: int = TILE) -> DataFrame:
    """Group the words of all texts with the more frequent words they are a single edit away from.

    Words are runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z lower-cased, of at least
    ``shortest`` characters and ``least`` occurrences. Two are near if one inserted, deleted or replaced
    character makes them equal. A word's form is its near word with the most occurrences (the
    least of equal ones), if that has at least twice as many as the word.

    Columns: word, form (or null), root (the last word that forms lead to, or the word itself), n,
    n_near (near words), form_n. Null texts have no words, repeated rows count again, other columns
    are ignored, and an empty table gives no rows.
    """
    words = stored(count_words(docs, shortest, least), "word-counts")
    near = (tiles(words, tile).mapInArrow(compare_tiles, "word string, n_near bigint, form_n bigint, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")))
    known = stored(words.join(near, "word", "left")
                   .withColumn("form_n", F.when(-F.col("best.order") >= 2 * F.col("n"), -F.col("best.order")))
                   .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"), "near-words")
    return known.join(follow(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

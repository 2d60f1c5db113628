"""Phrases that belong together, mined from a weighted de Bruijn graph of word windows.

Nodes are runs of three words, an edge is a run of four and joins the node it begins with to the
one it ends with; its weight says how often the run occurs. Only edges are counted in the texts,
together with the shorter runs at the end of a piece, from which no edge leaves. How often a
shorter run occurs follows from the flow through the graph: what leaves a node plus what ends there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.word_runs import cut_words, joined_bytes, over_chunks

#: Words of an edge; phrases are at most as long.
LONGEST = 4
#: Places of a filter for common runs of words, as a power of two.
FILTER_BITS = 26
#: The bits of a hash that are counted. Fewer take less room in the shuffle; where hashes meet, a run seems more common.
COUNTED = np.uint64(2**64 - 2**24)
MIX = np.uint64(0x9E3779B97F4A7C15)

#: The kind of each byte: 0 in words, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def word_table(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts in order, with the number of their piece and of their text."""
    data = joined_bytes(texts)
    kind = KIND[data]
    words, starts = cut_words(data, kind == 0)
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    return (words.dictionary_encode(), np.searchsorted(np.flatnonzero(kind == 2), starts),
            np.searchsorted(text_ends, starts, "right"))


def hashes_of(words: pa.DictionaryArray, lang: pa.DictionaryArray, text: np.ndarray) -> list[np.ndarray]:
    """Hashes of every word, and of every run of two and of three words, in its language."""
    spelled = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    langs = pd.util.hash_array(lang.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    single = spelled[words.indices.to_numpy()] ^ langs[lang.indices.to_numpy()[text]]
    pair = single[:-1] * MIX + single[1:]
    return [single, pair, pair[:-1] * MIX + single[2:]]


def passes(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes a filter lets through."""
    bit = (hashes >> np.uint64(64 - FILTER_BITS) & np.uint64(7)).astype(np.uint8)
    return common[hashes >> np.uint64(67 - FILTER_BITS)] >> bit & 1 == 1


def count_hashes(texts: list[str], langs: list[str], common: np.ndarray | None = None) -> pa.RecordBatch:
    """How often each word and each pair of neighbours in a piece occurs, by hash: key, n.

    With a filter of ``common`` pairs, it is the runs of three words made of such pairs that are counted.
    """
    words, piece, text = word_table(texts)
    single, pair, triple = hashes_of(words, pa.array(langs, pa.string()).dictionary_encode(), text)
    linked = piece[1:] == piece[:-1]
    if common is None:
        hashes = np.concatenate([single, pair[linked]])
    else:
        linked &= passes(common, pair)
        hashes = triple[linked[:-1] & linked[1:]]
    keys, n = np.unique(hashes & COUNTED, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def count_windows(texts: list[str], langs: list[str], pairs: np.ndarray, triples: np.ndarray) -> pa.RecordBatch:
    """Every word with up to three that follow it in its piece, and how often each such window occurs.

    A window ends before it would hold two or three words in a row that the filters of common ``pairs`` and
    ``triples`` stop. Words that aren't common themselves give empty windows.
    Columns: lang, node (the first three words), next (the fourth or null), n.
    """
    words, piece, text = word_table(texts)
    lang = pa.array(langs, pa.string()).dictionary_encode()
    single, pair, triple = hashes_of(words, lang, text)
    count, beyond = len(words), np.zeros(LONGEST, bool)
    linked = passes(pairs, pair) & (piece[1:] == piece[:-1])
    runs = np.concatenate([linked[:-1] & linked[1:] & passes(triples, triple), beyond])
    linked = np.concatenate([linked, beyond])
    code = np.append(words.indices.to_numpy(), np.zeros(LONGEST, np.int32))
    columns, within = {"lang": lang.indices.take(pa.array(text))}, passes(pairs, single)
    for k in range(LONGEST):
        if k:
            within = within & (linked[:count] if k == 1 else runs[k - 2:k - 2 + count])
        columns[f"w{k}"] = pa.array(code[k:k + count], mask=~within)
    counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    spelled = [words.dictionary.take(counted[f"w{k}"].combine_chunks()).cast(pa.string()) for k in range(LONGEST)]
    spelled[0] = spelled[0].fill_null("")
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(counted["lang"].combine_chunks()),
         pc.binary_join_element_wise(*spelled[:-1], " ", null_handling="skip"), spelled[-1],
         counted["count_all"].combine_chunks()], ["lang", "node", "next", "n"])


def common_runs(docs: DataFrame, least: int, pairs: Broadcast | None = None) -> Broadcast:
    """A filter of 2^FILTER_BITS places that passes every word and pair that occurs ``least`` times.

    With the filter of ``pairs`` it is one for runs of three words. Rarer runs may pass too, where hashes
    meet. That costs time but changes no result, so a filter keeps its size however large the corpus is.
    """
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    count = lambda texts, langs: count_hashes(texts, langs, pairs and pairs.value)
    found = (over_chunks(docs, ["text", "lang"], count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least)
             .groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def windows(docs: DataFrame, least: int) -> DataFrame:
    """The windows of all whole texts, added up by chunk: lang, node, next, n.

    A run that occurs ``least`` times holds only pairs and triples that do, so its windows reach over all of it.
    """
    pairs = common_runs(docs, least)
    triples = common_runs(docs, least, pairs)
    return over_chunks(docs, ["text", "lang"], lambda texts, langs: count_windows(texts, langs, pairs.value, triples.value),
                       "lang string, node string, next string, n bigint")


def shorten(flows: DataFrame, k: int, least: int) -> DataFrame:
    """From flows through runs of up to ``k + 1`` words, the flows through runs of up to ``k``.

    Rows with ``open`` false are counts that are complete. They come along, and runs of
    ``k + 1`` words with at least ``least`` occurrences join them.
    """
    complete = (F.col("a") >= least) & (F.size(F.split("phrase", " ")) == k + 1)
    kept = F.struct("phrase", F.lit(False).alias("open"))
    shorter = F.struct(F.substring_index("phrase", " ", k).alias("phrase"), F.lit(True).alias("open"))
    return (flows.select("lang", "a", F.inline(F.when(~F.col("open"), F.array(kept)).when(complete, F.array(kept, shorter))
                                               .otherwise(F.array(shorter))))
            .groupBy("lang", "phrase", "open").agg(F.sum("a").alias("a")))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size (words), a (occurrences) of all runs of one to four words with a >= ``least``.

    Size 0 holds the number of all words of a language. Most windows are common runs, so tasks add
    them up before the shuffle. Each shorter length sums the flows of the length above it, in which
    runs that end a piece came along unextended.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    edges = windows(docs, least).groupBy("lang", "node", "next").agg(F.sum("n").alias("a"))
    flow = F.lit(None).cast("string")
    heavy = F.col("next").isNotNull() & (F.col("a") >= least)
    nodes = (edges.select("lang", "node", "a", F.explode(F.when(heavy, F.array(flow, "next")).otherwise(F.array(flow))).alias("next"))
             .groupBy("lang", "node", "next").agg(F.sum("a").alias("a")))
    flows = nodes.select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), F.col("next").isNull().alias("open"), "a")
    for k in range(LONGEST - 2, -1, -1):
        flows = shorten(flows, k, least)
    return flows.select("lang", "phrase", F.when(F.col("open"), 0).otherwise(F.size(F.split("phrase", " "))).alias("size"), "a")


def wide(count: str | Column) -> Column:
    """A count as a decimal, as products of counts may pass 64 bits."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def compact(counts: DataFrame, share: int) -> DataFrame:
    """Phrases of two words or more, without those that are mere links of a path through the graph.

    A phrase is one if a single edge, into it or out of it, carries at least ``share`` percent of
    its flow: a longer phrase then says the same. A longer run never occurs more often than the runs
    within it, so looking one word further finds every such phrase.
    """
    longer = counts.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    strongest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("edge"))
    return (counts.where("size > 1").join(strongest, ["lang", "phrase"], "left")
            .where(F.col("edge").isNull() | (wide("edge") * 100 < wide("a") * share)).drop("edge"))


def mine_phrases(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts lose the case of A-Z and are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at spaces and tabs. A phrase is a run of two to four words of one piece that occurs
    a >= ``least`` times. Cut in two, its parts occur l and r times, which scores
    ``2000000 * a / (l + r)`` rounded down; the cut with the lowest score counts, the earliest of
    equal ones. Phrases that lie within a longer one at least ``share`` percent of the time give
    way to it.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score. Ties in score go
    to the larger a, then to the lesser phrase. A null text counts as empty and a null lang as
    ``und``; repeated rows count again, other columns are ignored, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    parts = counts.where(f"size BETWEEN 1 AND {LONGEST - 1}").select("lang", F.col("phrase").alias("part"), "a")
    cuts = (compact(counts, share).select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(parts.select("lang", F.col("part").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("part").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
            .withColumn("score", F.call_function("div", wide("a") * 2_000_000, wide("l") + wide("r"))))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return (scored.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

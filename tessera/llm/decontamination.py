"""Finds benchmark items that leaked into documents, also where words were changed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Thai to Burmese, Khmer, Japanese and Chinese letters: scripts that put no spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A word, or one letter of a script without spaces.
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
#: Embedded positions that one hash samples. Two words tell windows apart well enough.
SAMPLED = 2
#: Items searched for in one pass over the documents; this bounds what each task is sent.
BLOCK_ITEMS = 10_000


def embed(windows: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Walk through each window of word numbers, which turns edit distance into Hamming distance.

    Every step writes the current word and moves on by a coin that depends on the step and the
    word alone: the top bit of their product. After an edit two walks soon read the same word
    again and then stay together.
    """
    rows, at = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    padded = np.pad(windows, ((0, 0), (0, 1)))
    out = np.zeros((len(windows), 2 * windows.shape[1]), np.int32)
    for step in range(out.shape[1]):
        out[:, step] = word = padded[rows, at]
        coin = (word.astype(np.uint64) + np.uint64(1)) * coins[step] >> np.uint64(63)
        at = np.minimum(at + coin.astype(np.int64), windows.shape[1])
    return out


def edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into any part of ``text``, and where that part ends.

    A column of the distance matrix is held as two bit sets: rows where it grows and shrinks.
    """
    marks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        marks[word] |= 1 << i
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    grows, shrinks, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        same = marks.get(word, 0)
        level = (((same & grows) + grows) ^ grows) | same
        up, down = shrinks | (full & ~(level | grows)), grows & level
        distance += bool(up & last) - bool(down & last)
        up, down, stay = up << 1 & full, down << 1 & full, same | shrinks
        grows, shrinks = down | (full & ~(stay | up)), up & stay
        best = min(best, (distance, end))
    return best


class Search:
    """Hash tables over one block of items.

    Items of one length form a class, which looks at windows of that length. ``recall`` sets the
    number of repetitions: a trial with items edited up to the limit shows how often a sample
    agrees, and tables are added until an item is missed with a chance below ``1 - recall``.
    """

    def __init__(self, items: list[tuple[int, str]], edit_share: float, recall: float, seed: int = 11):
        if not recall < 1:
            raise ValueError("hash tables can't promise a recall of 1")
        random = np.random.default_rng(seed)
        self.numbers: dict[str, int] = {}
        self.classes: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())],
                             np.int64)
            self.classes[len(words)].append((item_id, words))
        self.edit_share = edit_share
        self.coins: list[np.ndarray] = []
        self.tables = {}
        for length, members in self.classes.items():
            words = np.stack([w for _, w in members])
            repeats = self.repetitions(words, recall, random)
            tables = []
            for r in range(repeats):
                places = random.choice(2 * length, min(SAMPLED, 2 * length), replace=False)
                table = defaultdict(list)
                for i, sample in enumerate(embed(words, self.coins[r])[:, places]):
                    table[sample.tobytes()].append(i)
                tables.append((places, dict(table)))
            self.tables[length] = tables

    def limit(self, length: int) -> int:
        """Word edits that an item of this many words may have undergone."""
        return int(self.edit_share * length)

    def repetitions(self, words: np.ndarray, recall: float, random: np.random.Generator) -> int:
        """Tables needed for the recall, from a trial with edited items (64 at most)."""
        length = words.shape[1]
        trial = words[random.integers(0, len(words), 64)]
        edited = []
        for row in trial:
            row = row.tolist()
            for _ in range(self.limit(length)):
                at, kind = int(random.integers(len(row))), random.integers(3)
                row[at:at + (kind != 0)] = [] if kind == 1 else [0]
            edited.append((row + [0] * length)[:length])
        edited, missed = np.array(edited), np.ones(len(trial))
        repeats = 0
        while missed.mean() > 1 - recall:
            if repeats == len(self.coins):
                steps = 2 * max(self.classes)
                self.coins.append(random.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1))
            coins = self.coins[repeats]
            missed *= 1 - (embed(trial, coins) == embed(edited, coins)).mean(1) ** SAMPLED
            repeats += 1
        return repeats

    def anchors(self, counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Per word, the items' lengths and places where it stands as one of an item's rarest words.

        An item has one more anchor than it may have edits, so each match keeps at least one.
        """
        found = defaultdict(set)
        for length, members in self.classes.items():
            for _, words in members:
                for place in np.argsort(counts[words], kind="stable")[:self.limit(length) + 1].tolist():
                    found[int(words[place])].add((length, place))
        return {word: sorted(places) for word, places in found.items()}

    def windows(self, text: np.ndarray, anchors: dict, is_anchor: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """By item length, where windows begin that can hold a match: near an anchor, with enough words of items."""
        near = defaultdict(list)
        for at in np.flatnonzero(is_anchor[text]).tolist():
            for length, place in anchors[int(text[at])]:
                near[length].append(at - place)
        known = np.concatenate([[0], np.cumsum(text > 0)])
        for length, begins in near.items():
            limit = self.limit(length)
            starts = np.unique(np.array(begins)[:, None] + np.arange(-limit, limit + 1))
            starts = starts[(starts >= 0) & (starts < len(text))]
            held = known[np.minimum(starts + length, len(text))] - known[starts]
            yield length, starts[held >= length - limit]

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(index of the text, item_id, first word, words, edits) of the closest match of every item found."""
        get, size = self.numbers.get, len(self.numbers) + 1
        numbered = [np.fromiter((get(w, 0) for w in WORD.findall(t.lower())), np.int64) for t in texts]
        counts = np.zeros(size, np.int64)
        for text in numbered:
            counts += np.bincount(text, minlength=size)
        anchors = self.anchors(counts)
        is_anchor = np.zeros(size, bool)
        is_anchor[list(anchors)] = True
        by_length = defaultdict(list)
        for index, text in enumerate(numbered):
            for length, starts in self.windows(text, anchors, is_anchor):
                whole = np.pad(text, (0, length))
                by_length[length] += [(index, start, whole[start:start + length]) for start in starts.tolist()]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for length, found in by_length.items():
            limit = self.limit(length)
            for index, start, i in sorted(self.candidates(length, found)):
                item_id, words = self.classes[length][i]
                low = max(0, start - limit)
                distance, end = edits(words.tolist(), numbered[index][low:start + length + limit].tolist())
                if distance <= limit:
                    match = (distance, low + end, length)
                    best[index, item_id] = min(best.get((index, item_id), match), match)
        for (index, item_id), (distance, end, length) in best.items():
            yield index, item_id, max(0, end - length), length, distance

    def candidates(self, length: int, found: list[tuple[int, int, np.ndarray]]) -> set[tuple[int, int, int]]:
        """(index of the text, start, index of the item) of windows that share a sample with an item."""
        shared = set()
        for at in range(0, len(found), 10_000):
            part = found[at:at + 10_000]
            windows = np.stack([w for _, _, w in part])
            for coins, (places, table) in zip(self.coins, self.tables[length]):
                for (index, start, _), sample in zip(part, embed(windows, coins)[:, places]):
                    shared.update((index, start, i) for i in table.get(sample.tobytes(), ()))
        return shared


def blocks(benchmark: DataFrame, least_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size."""
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null")
    block: list[tuple[int, str]] = []
    for row in rows.distinct().toLocalIterator():
        if len(WORD.findall(row["text"].lower())) >= least_words:
            block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            yield block
            block = []
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, recall: float = 0.98,
               least_words: int = 1) -> DataFrame:
    """Documents whose text holds a benchmark item, one row per document and item.

    An item counts as held when at most ``edit_share`` of its words were inserted, deleted or
    replaced, so items of fewer than five words must be there as they are. Words are compared in lower
    case and without punctuation; in scripts without spaces every letter counts as a word. Columns: doc_id, item_id,
    first_word (roughly, where the match begins), n_words (of the item), edits. Whole texts are
    searched; null texts hold nothing. Repeated items count once. Null items, those without a word and those with fewer
    than ``least_words`` words are not searched for. Rows that repeat a
    doc_id are reported each; an empty table of either kind gives no rows.

    Windows of each item's size are embedded by random walks and hashed on sampled positions,
    ``recall`` being the share of items at the edit limit that the hashes bring up. Each such
    candidate is then checked by its exact edit distance. Exact copies always come up.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, edits bigint"

    def searched(search) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[i], *rest) for i, *rest in search.value.find(batch.column("text").to_pylist())]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "first_word", "n_words", "edits"])

        return rows.mapInArrow(find, schema)

    send = docs.sparkSession.sparkContext.broadcast
    found = [searched(send(Search(block, edit_share, recall))) for block in blocks(benchmark, least_words)]
    return reduce(DataFrame.union, found) if found else rows.limit(0).selectExpr(
        "doc_id", *(f"cast(null as bigint) as {c}" for c in ("item_id", "first_word", "n_words", "edits")))

"""Token ids of a corpus as binary files with random access to every token."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import addressable_codes as dac
from tessera.session import ship_package

#: A block of codes takes whole documents until it holds this many ids.
BLOCK_IDS = 1 << 18
#: Distinct words whose ids a worker remembers before it starts anew.
MAX_WORDS = 300_000
#: Parts of words that it remembers; their ids are Python objects and take more memory than those of words.
MAX_PARTS = 50_000
#: Texts whose words are numbered together.
TEXTS = 500
FILE_COLUMNS = "shard int, block int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
#: Control characters at which Python splits but tokenizers don't.
ODD_SPACES = re.compile("[\x1c-\x1f]")
#: Letters up to U+00FF, in lower case, and ASCII punctuation; most words are the one, then perhaps the other.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: One match a line: the letters and punctuation of such a word, two empty groups for any other.
PLAIN_WORDS = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)\n|.*\n")


class PartIds(dict):
    """Ids of the parts into which a tokenizer splits words; each part is encoded once."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, part: str) -> tuple[int, ...]:
        self[part] = ids = tuple([t.id for t in self.model.tokenize(part)])
        return ids


class WordIds(dict):
    """Numbers the distinct words of the texts it has seen; each is encoded once.

    Holds for tokenizers that drop white space, since their ids for a text are then those of
    its words one after the other; others encode whole texts.
    """

    def __init__(self, settings: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(settings)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        of_text = lambda text: self.of_text(text).tolist()
        self.by_word = bool(self.whole.normalizer and self.whole.pre_tokenizer and not self.whole.post_processor
                            and of_text(" a\n b ") == of_text("a") + of_text("b"))
        self.plain = self.by_word and self.splits_plainly()
        self.restart()

    def restart(self) -> None:
        """Forget all words, so that memory stays bounded."""
        self.clear()
        self.new, self.parts = [], PartIds(self.whole.model)
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def of_text(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def splits_plainly(self) -> bool:
        """Whether the tokenizer only lower-cases plain words and parts them before punctuation.

        It then needn't be asked about each. Also finds the signs by which it spells the letters.
        """
        lower, upper = self.split_words(list(LETTERS)), self.split_words([c.upper() for c in LETTERS if c not in "ßÿ"])
        signs = ["".join(parts) for parts in lower]
        self.signs = str.maketrans(dict(zip(LETTERS, signs)))
        samples = [f"{c}b{mark}" for c, mark in zip(LETTERS, PUNCTUATION + "".join(PUNCTUATION[::-1]))] + ["it,!!", "s'--"]
        expected = [[w.rstrip(PUNCTUATION).translate(self.signs), w.lstrip(LETTERS)] for w in samples]
        return (len(lower) == len(LETTERS) and upper == [[s] for c, s in zip(LETTERS, signs) if c not in "ßÿ"]
                and all(c == s for c, s in zip(LETTERS[:26], signs)) and self.split_words(samples) == expected)

    def split_words(self, words: list[str]) -> list[list[str]]:
        """The tokenizer's own parts of each word; a gap between two parts is the space between words."""
        text = self.whole.normalizer.normalize_str(" ".join(words))
        split, end = [], -1
        for part, (start, stop) in self.whole.pre_tokenizer.pre_tokenize_str(text):
            if start != end:
                split.append([])
            split[-1].append(part)
            end = stop
        return split

    def encode_new(self) -> None:
        """Find the ids of the words that were numbered since the last call."""
        if len(self.parts) > MAX_PARTS:
            self.parts.clear()
        parts, ids, ends = self.parts, [], []
        plain = PLAIN_WORDS.findall("\n".join(self.new).lower() + "\n") if self.plain else [("", "")] * len(self.new)
        rest = [w for w, (letters, _) in zip(self.new, plain) if not letters and not any(s in w for s in self.special)]
        split = self.split_words(rest)
        # Lengths differ if the normalizer empties or breaks up a word; then each is encoded whole.
        by_word = dict(zip(rest, split)) if len(split) == len(rest) else {}
        for word, (letters, marks) in zip(self.new, plain):
            if letters:
                ids += parts[letters if letters.isascii() else letters.translate(self.signs)]
                if marks:
                    ids += parts[marks]
            elif word in by_word:
                ids += chain.from_iterable(parts[part] for part in by_word[word])
            else:
                ids += self.of_text(word).tolist()
            ends.append(len(ids))
        starts = np.array([0, *ends])
        self.starts = np.concatenate([self.starts, len(self.ids) + starts[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(starts)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.new = []

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; few texts at once are turned into Python strings."""
        for at in range(0, len(texts), TEXTS):
            if len(self) > MAX_WORDS:
                self.restart()
            some = texts.slice(at, TEXTS).to_pylist()
            numbers = [np.fromiter(map(self.__getitem__, text.split()), np.int64)
                       if self.by_word and not ODD_SPACES.search(text) else None for text in some]
            if self.new:
                self.encode_new()
            for text, words in zip(some, numbers):
                if words is None:
                    yield self.of_text(text)
                else:
                    sizes = self.sizes[words]
                    shift = self.starts[words] - np.cumsum(sizes) + sizes
                    yield self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=1)
def word_ids(settings: str) -> WordIds:
    """One table of words per Python worker, which the tasks it runs one after the other share."""
    return WordIds(settings)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending doc_id order.

    The order of ids in the corpus is: shard, block, place in the block. A shard is one task's
    range of doc_ids, a block (one row of the files) holds whole documents and their ids as
    directly addressable codes. Files are Parquet with a binary column, so that Spark commits
    them as a whole on any storage and readers find a block by the statistics of its shard.
    A null text counts as empty and leaves ``end_id`` alone. Documents without an id come
    first; rows that repeat an id follow each other by text. ``path`` must not exist.
    """
    ship_package(docs.sparkSession)
    settings = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, words = TaskContext.get().partitionId(), word_ids(settings)
        block, first, doc_ids, parts, held = 0, 0, [], [], 0
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])

        def row() -> pa.RecordBatch:
            codes = dac.encode(np.concatenate(parts))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first": first, "n_ids": held, "doc_ids": doc_ids,
                "lengths": [len(p) for p in parts], "codes": codes}], schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield row()
                    block, first, doc_ids, parts, held = block + 1, first + held, [], [], 0
        if parts:
            yield row()

    (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_COLUMNS).write.parquet(path))


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of token files with ``start``, the number of ids in the corpus before each."""
    blocks = spark.read.schema(FILE_COLUMNS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # a row for each task that wrote
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of token files: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids before the document in the corpus, ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = dac.Codes(block["codes"]).all().astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()),
                     pa.array(block["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (token_blocks(spark, path).select("start", "doc_ids", "lengths", "codes")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_at(spark: SparkSession, path: str, position: int) -> int | None:
    """The id at one position of the corpus, decoding nothing else; None beyond the end."""
    block = (token_blocks(spark, path)
             .where((F.col("start") <= position) & (F.col("start") + F.col("n_ids") > position))
             .select("start", "codes").first())
    return dac.Codes(bytes(block["codes"]))[position - block["start"]] if block else None

"""Token counts per document without producing token ids for every document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Pre-tokens that a worker remembers before it starts its table anew.
MAX_PRETOKENS = 1_000_000


class PretokenTable(dict):
    """Numbers the distinct pre-tokens of the texts it has seen; each is handed to the tokenizer once."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self[""] = 0  # a single space at the end of a text is a piece of its own
        self.pieces, self.new = np.ones(1, np.int64), []

    def __missing__(self, pretoken: str) -> int:
        self.new.append(pretoken)
        self[pretoken] = number = len(self)
        return number

    def count_new(self) -> None:
        if self.new:
            found = [len(ids) for ids in self.tokenizer.encode(self.new, num_threads=1)]
            self.pieces, self.new = np.concatenate([self.pieces, found]), []


@lru_cache(maxsize=1)
def pretoken_table(model: bytes) -> PretokenTable:
    """One table per Python worker, which the tasks it runs one after the other share."""
    return PretokenTable(model)


def pretokens(text: str) -> list[str]:
    """Split at spaces, between which no piece of the vocabulary reaches.

    The tokenizer puts one space before whatever it is given, so each part loses one; the
    rest of a longer run of spaces stays with the word after it.
    """
    text = text.replace("▁", " ")  # the vocabulary's own sign for a space
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ") if text else []


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of each whole text under a SentencePiece BPE model, without begin and end tokens.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens). A
    null text counts as empty and has 0 tokens; every input row gives one row, repeated or
    missing ids included, and other columns are ignored.

    Each document becomes frequencies of pre-tokens. A task counts the pieces of every distinct
    pre-token once, joins these counts to the frequencies and adds up. Nothing is shuffled: the
    (document, pre-token) pairs of a corpus take more room than its texts.
    """
    ship_package(docs.sparkSession)
    model = Path(model_file).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pretoken_table(model)
        for batch in batches:
            if len(table) > MAX_PRETOKENS:
                table.restart()
            frequencies = [np.unique(np.fromiter(map(table.__getitem__, pretokens(text.as_py())), np.int64),
                                     return_counts=True) for text in batch.column("text")]
            table.count_new()
            totals = [int(table.pieces[distinct] @ frequency) for distinct, frequency in frequencies]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Cutting many texts into words at once, for operators that count words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Bytes of text that a task cuts at once.
CHUNK = 4_000_000
#: What each byte is after lower-casing A-Z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def joined_bytes(texts: list[str]) -> np.ndarray:
    """The texts in UTF-8 with A-Z lower-cased, a line end after each."""
    return LOWER[np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)]


def cut_words(data: np.ndarray, inside: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The runs of bytes that are ``inside`` words, and where each begins."""
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])), starts


def parts_of(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have about CHUNK bytes; a longer text is a part of its own."""
    sizes, first = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
        yield batch.slice(first, last - first)
        first = last


def over_chunks(docs: DataFrame, columns: list[str], count: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``count`` to lists of the text columns, for documents of about CHUNK bytes at a time.

    The first column holds the texts, which are handed on whole.
    """
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, columns[0]):
                yield count(*(part.column(c).to_pylist() for c in columns))

    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns]).mapInArrow(counts, schema)

"""A supervised text classifier on learned embeddings of words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import sample_by_id
from tessera.session import ship_package

#: Rows of the embedding table, to which words, word pairs and character n-grams are hashed.
BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAMS = (3, 4)
#: Labelled documents that the fit takes at most: about this many, chosen by a hash of their ids.
TRAINING_DOCS = 2500
EPOCHS = 5
#: Bytes hashed at once; longer texts are hashed in pieces cut at white space.
PIECE = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers by place in a word or n-gram.
PLACES = (np.arange(1, 65, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


class Model(NamedTuple):
    """Embeddings of all buckets, and the weights and biases of the softmax output."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * MIX
    return ((mixed ^ (mixed >> np.uint64(32))) * MIX >> np.uint64(46)).astype(np.int64)


def features(data: bytes) -> np.ndarray:
    """Buckets of all words, neighbouring word pairs and character n-grams of a piece of text.

    A pair's hash is the exclusive or of its words' hashes, so that a repeated word gives the
    same feature whatever the word is. N-grams stay within a word and its surrounding spaces.
    """
    b = np.frombuffer(b" " + data + b" ", np.uint8)
    space = b <= 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.int64)
    letters = np.flatnonzero(~space)
    sizes = np.flatnonzero(~space[:-1] & space[1:]) + 1 - starts
    first = np.cumsum(sizes) - sizes
    place = np.minimum(np.arange(len(letters)) - np.repeat(first, sizes), len(PLACES) - 1)
    words = np.add.reduceat((b[letters].astype(np.uint64) + np.uint64(1)) * PLACES[place], first)
    found = [bucket(words, 1), bucket(words[1:] ^ words[:-1], 2)]
    codes = np.where(space, 32, b).astype(np.uint64)
    for n in NGRAMS:
        if len(b) >= n:
            count = len(b) - n + 1
            grams = sum(codes[i:i + count] * PLACES[i] for i in range(n))
            inner = np.zeros(count, bool)
            for i in range(1, n - 1):
                inner |= space[i:i + count]
            found.append(bucket(grams[~inner], 2 + n))
    return np.concatenate(found)


def pieces(text: str) -> Iterator[bytes]:
    """The text in UTF-8, cut at white space into pieces of bounded size."""
    data, at = text.encode(), 0
    while len(data) - at > PIECE:
        cut = data.rfind(b" ", at + 1, at + PIECE)
        cut = cut if cut > 0 else at + PIECE
        yield data[at:cut]
        at = cut
    yield data[at:]


def train(texts: list[str], labels: list[int], seed: int = 7, epochs: int = EPOCHS, rate: float = 0.5) -> Model:
    """Fit embeddings and output by stochastic gradient descent, one document a step."""
    random = np.random.default_rng(seed)
    rows = [np.unique(np.concatenate([features(p) for p in pieces(t)]), return_counts=True) for t in texts]
    embeddings = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, biases = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, total = 0, max(1, epochs * len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, counts = rows[i]
            step = rate * (1 - steps / total)
            steps += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            vector = share @ embeddings[buckets]
            error = softmax(vector @ weights + biases)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(vector, error)
            biases -= step * 0.1 * error
            # Shares of a long text are tiny, so rows move by the share relative to the largest.
            embeddings[buckets] -= step * np.outer(share / max(share.max(initial=0), 1e-9), back)
    return Model(embeddings, weights, biases)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def scorer(model: Model):
    """The probability of label 1 for a text.

    The output is linear in the mean embedding, so each bucket's share of the difference between
    both labels' scores is worked out once.
    """
    margins = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0]).astype(np.float64)
    bias = float(model.biases[1] - model.biases[0])

    def score(text: str) -> float:
        total, count = 0.0, 0
        for piece in pieces(text):
            found = features(piece)
            total, count = total + float(margins[found].sum()), count + len(found)
        return 1 / (1 + np.exp(-(total / max(1, count) + bias)))

    return score


def held_out(doc_id) -> F.Column:
    """The fold that no label is learned from: a fifth of all documents by the CRC-32 of their ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Learn ``labels.quality`` from the whole texts of about ``training_docs`` documents.

    Held-out documents and null labels are never used. Takes all labelled rows if there are
    fewer; the bound keeps the sample small enough for one process at any corpus size.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = sample_by_id(usable, training_docs)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality").distinct()), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").toPandas()
            .sort_values(["doc_id", "text", "quality"]))
    return train(rows["text"].tolist(), rows["quality"].tolist())


def apply_model(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (probability of label 1), predicted (1 from ``threshold`` on).

    ``doc_id`` is only handed on, so any key of the rows can stand for it.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(sent.value)
        for batch in batches:
            found = [score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scores, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_of(text: Column, model: Model) -> Column:
    """The probability of label 1 as a column, for filters that keep whole rows; null texts count as empty."""
    spark = SparkSession.active()
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = scorer(sent.value)
        for part in parts:
            yield pa.array([score(t.as_py()) for t in part], pa.float64())

    return scores(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (probability of label 1), predicted.

    ``predicted`` is 1 from ``threshold`` on. A null text counts as empty; an empty text has
    the score of the bias alone, and without any labels every score is 0.5. Every input row
    gives one row, repeated or missing ids included; only texts are scored, and other columns
    are ignored.
    """
    scores = apply_model(docs, fit_quality(docs, labels, training_docs), threshold)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

"""Secrets in texts: known forms by pattern, others by a linear-chain conditional random field.

The field tags every token of a text as the beginning of a secret, its inside or outside. It sees
the token's shape, the words and marks around it and what kind of file the text is. It learns from
the secrets that patterns find, so that values in other surroundings or other forms are tagged too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_runs import LOWER, cut_words, parts_of
from tessera.session import ship_package

#: Kinds of spans in the order in which they are listed; the field finds the last.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Every match of ASSIGN holds one of these in lower case.
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")

#: Tags: outside, beginning, inside.
TAGS = 3
#: Tokens on each side of a training token that go into a sequence with it.
REACH = 8
#: Documents that the fit takes at most from those with a known secret and from all, and their size.
TRAINING_DOCS, TRAINING_BYTES = 1000, 100_000
#: Tokens spread over all training texts, around which sequences are cut as well as around secrets.
SPREAD = 1500
STEPS, RATE, DECAY = 50, 0.3, 1e-4

WORDS = 1 << 12
SHAPES = 9 * 8 * 4 * 3
GAPS = 64
FILES = 16
#: Features of a token and how many values each has.
FEATURES = {"shape": SHAPES, "word": WORDS, "before": WORDS, "second before": WORDS, "after": WORDS,
            "shape before": SHAPES, "gap": GAPS, "gap after": GAPS, "file": FILES}
#: Where the weights of each feature begin.
FIRST_ROWS = np.cumsum([0, *FEATURES.values()])[:-1]

BYTES = np.arange(256)
LOWER_CASE, UPPER_CASE, DIGIT = ((BYTES >= ord(a)) & (BYTES <= ord(b)) for a, b in ("az", "AZ", "09"))
INSIDE = LOWER_CASE | UPPER_CASE | DIGIT | (BYTES >= 128) | np.isin(BYTES, list(b"_+/-"))
#: What stands between tokens: line ends, other white space, equals signs, colons, quotes, anything else.
GAP = np.full(256, 32, np.uint8)
for _place, _marks in enumerate((b"\n\r", b" \t", b"=", b":", b"\"'`")):
    GAP[list(_marks)] = 1 << _place
GAP[INSIDE] = 0


class Tokens(NamedTuple):
    """All tokens of some texts: where they start and end in ``data``, their text's number and features."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    features: np.ndarray


class Field(NamedTuple):
    """Weights per feature value and tag, all features below each other, and per pair of neighbouring tags."""

    weights: np.ndarray
    transitions: np.ndarray


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, Tokens]:
    """Where each text begins when all are joined, and all tokens with their features."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words, starts = cut_words(data, INSIDE[data])
    coded = words.dictionary_encode()
    code, ends = coded.indices.to_numpy(), starts + np.diff(np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1])
    text = np.searchsorted(firsts, starts, "right") - 1
    if not len(starts):
        return firsts, Tokens(starts, ends, text, np.zeros((len(FEATURES), 0), np.int32))

    # Shapes and words are worked out once per distinct token.
    spelled = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)
    offsets = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[:len(coded.dictionary) + 1]
    at, size = offsets[:-1], np.diff(offsets)
    total = lambda marks: np.add.reduceat(marks, at, dtype=np.int64)
    small, capital, digits = (total(kind[spelled]) for kind in (LOWER_CASE, UPPER_CASE, DIGIT))
    kind = (LOWER_CASE + 2 * UPPER_CASE + 3 * DIGIT)[spelled]
    changes = total(np.append(kind[1:] != kind[:-1], False))
    length = np.searchsorted([4, 8, 12, 16, 20, 24, 32, 40], size, "right")
    shape = (((length * 8 + (small > 0) + 2 * (capital > 0) + 4 * (digits > 0)) * 4 + np.minimum(3, 4 * digits // size)) * 3
             + np.searchsorted([3, 7], changes, "right"))
    place = np.arange(len(spelled)) - np.repeat(at, size)
    mixed = total((LOWER[spelled].astype(np.int64) + 1) * (place * 7919 % 65521 + 31) ** 2 % 1_000_003)
    word = np.where(size <= 16, mixed % (WORDS - 2) + 2, 1)

    # Bytes of tokens have no mark, so each sum holds what stands between a token and the next one.
    gap = np.bitwise_or.reduceat(GAP[data], ends)
    after = np.where(np.append(text[1:] == text[:-1], False), gap, 1).astype(np.int64)
    shape, word = shape[code], word[code]
    same = lambda k: text[k:] == text[:-k]
    before, second, following = np.zeros_like(word), np.zeros_like(word), np.zeros_like(word)
    before[1:], second[2:], following[:-1] = word[:-1] * same(1), word[:-2] * same(2), word[1:] * same(1)
    shape_before = np.zeros_like(shape)
    shape_before[1:] = shape[:-1] * same(1)
    counts = np.maximum(1, np.bincount(text, minlength=len(texts)))
    with_digits = np.bincount(text, digits[code] > 0, len(texts)) / counts
    with_equals = np.bincount(text, after & 4 > 0, len(texts)) / counts
    file = np.searchsorted([0.01, 0.05, 0.2], with_digits) * 4 + np.searchsorted([0.01, 0.05, 0.2], with_equals)
    columns = shape, word, before, second, following, shape_before, np.append(1, after[:-1]), after, file[text]
    features = np.stack([(column + place).astype(np.int32) for column, place in zip(columns, FIRST_ROWS)])
    return firsts, Tokens(starts, ends, text, features)


def known_spans(text: str, data: bytes, long_token: bool = True) -> list[tuple[int, int, int, int]]:
    """Secrets of known form as (start, place in KINDS, end, start of the value), in code points.

    ``long_token`` tells whether the text has a token long enough for a hexadecimal secret.
    """
    found, lowered = [], data.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    if long_token:
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def scores(field: Field, features: np.ndarray) -> np.ndarray:
    """Per token, the score of each tag before its neighbours' tags are known."""
    total = np.zeros((features.shape[1], TAGS), np.float32)
    for row in features:
        total += field.weights[row]
    return total


def train(features: np.ndarray, tags: np.ndarray) -> Field:
    """Fit a field to sequences of equal length by gradient ascent on the likelihood of their tags.

    ``features`` is (features, sequences, places); its largest value stands for places outside a
    text and has no weight. ``tags`` is (sequences, places).
    """
    size = sum(FEATURES.values())
    weights, transitions = np.zeros((size + 1, TAGS)), np.zeros((TAGS, TAGS))
    moved = [np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)]
    total = lambda x, axis: (top := x.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis))
    flat, (count, places) = features.reshape(len(features), -1), tags.shape
    wanted = np.eye(TAGS)[tags]
    seen_pairs = np.einsum("spa,spb->ab", wanted[:, :-1], wanted[:, 1:])
    for _ in range(STEPS):
        own = scores(Field(weights, transitions), flat).reshape(count, places, TAGS).astype(float)
        ahead, back = own.copy(), np.zeros_like(own)
        for p in range(1, places):
            ahead[:, p] += total(ahead[:, p - 1, :, None] + transitions, 1)
            q = places - 1 - p
            back[:, q] = total(transitions + (own[:, q + 1] + back[:, q + 1])[:, None, :], 2)
        whole = total(ahead[:, -1], 1)[:, None, None]
        miss = (wanted - np.exp(ahead + back - whole)).reshape(-1, TAGS)
        pairs = np.exp(ahead[:, :-1, :, None] + transitions + (own + back)[:, 1:, None, :] - whole[..., None])
        slopes = [np.stack([sum(np.bincount(row, miss[:, t], size + 1) for row in flat) for t in range(TAGS)], 1),
                  seen_pairs - pairs.sum((0, 1))]
        slopes[0][size] = 0
        for value, slope, sum_of_squares in zip((weights, transitions), slopes, moved):
            slope -= DECAY * count * value
            sum_of_squares += slope ** 2
            value += RATE * slope / np.sqrt(sum_of_squares)
    return Field(weights.astype(np.float32), transitions)


def fit(texts: list[str]) -> Field:
    """Learn from texts in which known secrets are the only ones."""
    data = [t.encode() for t in texts]
    firsts, tokens = tokens_of(data)
    tags = np.zeros(len(tokens.starts), np.int64)
    for k, (text, encoded) in enumerate(zip(texts, data)):
        for _, _, end, value in known_spans(text, encoded):
            low, high = (firsts[k] + len(text[:at].encode()) for at in (value, end))
            a, b = np.searchsorted(tokens.starts, [low, high])
            tags[a:b] = 2
            tags[a:a + 1] = 1
    if not tags.any():  # nothing to learn from: every token is outside
        return Field(np.tile(np.eye(1, TAGS, dtype=np.float32), (sum(FEATURES.values()) + 1, 1)), np.zeros((TAGS, TAGS)))
    # Sequences around all secrets, and around tokens spread over all texts.
    spread = np.arange(0, len(tags), max(1, len(tags) // SPREAD))
    centres = np.unique(np.concatenate([np.flatnonzero(tags == 1), spread]))
    at = centres[:, None] + np.arange(-REACH, REACH + 1)
    inside = (at >= 0) & (at < len(tags))
    at = np.clip(at, 0, len(tags) - 1)
    inside &= tokens.text[at] == tokens.text[centres][:, None]
    return train(np.where(inside, tokens.features[:, at], sum(FEATURES.values())), np.where(inside, tags[at], 0))


def best_tags(field: Field, tokens: Tokens) -> np.ndarray:
    """The most likely tags of every text's tokens, by Viterbi's algorithm.

    Where a token's own score for "outside" leads by more than any neighbours can make up for, that
    tag is certain. Only the runs of tokens between such places need the algorithm.
    """
    own, move = scores(field, tokens.features), field.transitions
    gain = np.maximum(0, (move - move[:, :1]).max(0)) + np.maximum(0, (move - move[:1]).max(1))
    open_ = (own[:, :1] - own[:, 1:] <= gain[1:]).any(1)
    tags = np.zeros(len(own), np.int64)
    at = np.flatnonzero(open_)
    breaks = (np.diff(at) > 1) | (np.diff(tokens.text[at]) > 0)
    for run in np.split(at, np.flatnonzero(breaks) + 1):
        if not len(run):
            continue
        first, last = run[0], run[-1]
        best = own[first] + (move[0] if first and tokens.text[first - 1] == tokens.text[first] else 0)
        steps = []
        for i in run[1:]:
            ways = best[:, None] + move
            steps.append(ways.argmax(0))
            best = ways.max(0) + own[i]
        if last + 1 < len(own) and tokens.text[last + 1] == tokens.text[last]:
            best = best + move[:, 0]
        tags[last] = best.argmax()
        for i, step in zip(run[:0:-1], reversed(steps)):
            tags[i - 1] = step[tags[i]]
    return tags


def describe(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_in(texts: list[str], field: Field) -> list[tuple[int, int, int, str, str]]:
    """Per text: known secrets of each kind, the checksum of their spans, and all spans."""
    data = [t.encode() for t in texts]
    firsts, tokens = tokens_of(data)
    tags = best_tags(field, tokens)
    long_tokens = set(tokens.text[tokens.ends - tokens.starts >= 32].tolist())
    tagged: dict[int, list[tuple[int, int]]] = {}
    starts = np.flatnonzero((tags == 1) | (tags == 2) & (np.append(0, tags[:-1]) == 0))
    ends = np.flatnonzero((tags > 0) & (np.append(tags[1:], 0) != 2))
    for a, b in zip(starts, ends):
        k = int(tokens.text[a])
        tagged.setdefault(k, []).append((int(tokens.starts[a] - firsts[k]), int(tokens.ends[b] - firsts[k])))
    rows = []
    for k, (text, encoded) in enumerate(zip(texts, data)):
        known = [(start, kind, end) for start, kind, end, _ in known_spans(text, encoded, k in long_tokens)]
        more = [(len(encoded[:a].decode()), 3, len(encoded[:b].decode())) for a, b in tagged.get(k, [])]
        more = [(a, kind, b) for a, kind, b in more if all(b <= start or end <= a for start, _, end in known)]
        counts = [sum(kind == n for _, kind, _ in known) for n in range(3)]
        rows.append((*counts, hashlib.sha256(describe(known).encode()).hexdigest(), describe(known + more)))
    return rows


def fit_secrets(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Field:
    """Learn from about ``training_docs`` documents with a known secret and as many of all, chosen by a hash.

    Longer documents than TRAINING_BYTES aren't learned from, so the sample fits one process.
    """
    order = F.xxhash64("doc_id", "text")
    rows = docs.where(F.octet_length("text") <= TRAINING_BYTES).select(order.alias("order"), "text")
    known = F.col("text").rlike(f"(?i:{ASSIGN.pattern.replace('+)', '{8,})')})|{ACCESS.pattern}|{HEX.pattern}")
    # First the hashes that mark the sample, then its texts: tasks never send more than numbers beside it.
    last = lambda part: max((r[0] for r in part.select("order").orderBy("order").limit(training_docs).collect()),
                            default=-2**63)
    chosen = (F.col("order") <= last(rows)) | (F.col("order") <= last(rows.where(known))) & known
    return fit([r["text"] for r in rows.where(chosen).orderBy("order", "text").collect()])


def find_secrets(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Secrets in every whole text.

    Columns: doc_id; n_assign (values assigned to names such as password or token), n_access
    (access key ids), n_hex (hexadecimal keys); base_sha256, a checksum of these spans;
    spans, all of them and those that the field adds, as ``kind:start:end`` in code points. Spans
    are in order of their start. The field adds none that overlaps a known one, and none at all if
    no text has a known secret to learn from.

    A null text counts as empty. Every input row gives one row, repeated or missing ids included;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(fit_secrets(docs, training_docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        for batch in (part for whole in batches for part in parts_of(whole, "text")):
            found = zip(*find_in(batch.column("text").to_pylist(), sent.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(found, kinds))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(find, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"))

"""Mixing documents so that domains reach target shares, with soft domain membership."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Hashed words of the domain classifier: rows of the table that every task receives.
BUCKETS = 1 << 14
#: Gradient steps at most, and the relative error of a domain's total at which they end.
STEPS = 50
TOLERANCE = 1e-4


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_domains(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Naive Bayes over hashed words: per bucket, the log-probability of its words in each domain.

    ``labelled`` has columns text and domain. The result has at most BUCKETS rows.
    """
    counts = (labelled.where(F.col("domain").isin(domains))
              .select("domain", F.explode(words_of(F.col("text"))).alias("word"))
              .groupBy(bucket_of(F.col("word")).alias("bucket"))
              .agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]))
    counts = stored(counts, "domain-words")
    totals = counts.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
    return counts.select("bucket", F.array(*[
        F.log((F.col(f"n{i}") + 1) / F.lit(float((totals[i] or 0) + BUCKETS))) for i in range(len(domains))]).alias("logs"))


def domain_posteriors(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, text_key, n_tokens (words) and the probability of every domain for each document.

    Words that no labelled document has say nothing; without any known word all domains are
    equally likely. ``text_key`` tells rows apart that repeat a doc_id.
    """
    words = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"),
                        F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    # The rows of a document leave a task together, so their sums are complete before the shuffle.
    scored = (words.select("doc_id", "text_key", "row", F.explode_outer("words").alias("word"))
              .withColumn("bucket", bucket_of(F.col("word")))
              .join(F.broadcast(model), "bucket", "left")
              .groupBy("doc_id", "text_key", "row")
              .agg(F.count("word").alias("n_tokens"),
                   *[F.coalesce(F.sum(F.col("logs")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))]))
    top = F.array_max(F.array(*[F.col(f"s{i}") for i in range(len(domains))]))
    weights = F.array(*[F.exp(F.col(f"s{i}") - top) for i in range(len(domains))])
    total = F.aggregate(F.col("weights"), F.lit(0.0), lambda a, b: a + b)
    return (scored.withColumn("weights", weights)
            .select("doc_id", "text_key", "n_tokens", F.transform("weights", lambda w: w / total).alias("posterior")))


def fit_rates(members: DataFrame, parts: list[float], tokens: float | None = None) -> DataFrame:
    """Add ``rate``, how often each document should be read, so that every domain has its part of all tokens.

    Minimises the squared errors of the domains' expected token totals, each relative to what the
    domain has, over rates of at least 0; domains that have less than one token are left out. Without
    ``tokens`` no rate is below 1, and the size grows until no domain has more than its part. Every step of the projected gradient is
    one distributed sum; only a number per domain reaches the driver. In these units the steepest
    curvature is 1, so a step of full length always converges. Warns with the error that remains
    if it is still above the tolerance after the last step.
    """
    share = lambda i: F.col("posterior")[i]
    totals = lambda rows: [float(x or 0) for x in rows.agg(
        *[F.sum(F.col("n_tokens") * share(i) * F.col("rate")) for i in range(len(parts))]).first()]
    least = 1.0 if tokens is None else 0.0
    rated = members.withColumn("rate", F.lit(1.0))
    now = held = totals(rated)
    for step in range(STEPS + 1):
        size = tokens if tokens is not None else max((a / p for a, p in zip(now, parts) if p > 0), default=0.0)
        errors = [(a - size * p) / h if h >= 1 and (p > 0 or tokens is not None) else 0.0 for a, p, h in zip(now, parts, held)]
        if max(map(abs, errors), default=0) <= TOLERANCE:
            break
        if step == STEPS:
            warnings.warn(f"the mixture misses its shares: errors relative to each domain's tokens are {errors}")
            break
        change = sum((share(i) * F.lit(e) for i, e in enumerate(errors)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(least), F.col("rate") - change))
        if step % 8 == 7:
            rated = stored(rated, "document-rates")
        now = totals(rated)
    return rated


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], tokens: float | None = None) -> DataFrame:
    """How often each document should appear for domains to reach their share of all tokens.

    ``labelled`` (text, domain) teaches a classifier which words go with which domain of
    ``weights``; each document then belongs to every domain with some probability. ``tokens``
    is the size of the mixture in words. Left out, it is the least size at which no document
    has to be read less than once, so every document stays and scarce domains repeat.

    Columns: doc_id, text_key, n_tokens, posterior (per domain in the order of ``weights``),
    rate, copies (the rate as a whole number, rounded up for a matching share of documents by a
    hash, so that a rerun decides alike). Null and empty texts have no tokens and equal
    probabilities. Domains without documents can't reach a target; the others still do. Rows that
    repeat an id each get a row, other columns are ignored, and an empty table gives no rows.
    """
    domains, parts = list(weights), [w / sum(weights.values()) for w in weights.values()]
    members = stored(domain_posteriors(docs, fit_domains(labelled, domains), domains), "domain-posteriors")
    rated = fit_rates(members, parts, tokens)
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1_000_000)) / 1_000_000
    # Rates that reach a whole number but for the fit's tolerance count as that number.
    return rated.withColumn("copies", F.floor(F.col("rate") + 10 * TOLERANCE + chance * (1 - 10 * TOLERANCE)).cast("int"))


def apply_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents themselves, each as often as ``mix`` decided, with their columns unchanged."""
    key = "mixing text key"
    rows = docs.withColumn(key, F.xxhash64("text"))
    copies = mixed.where("copies > 0").groupBy("doc_id", "text_key").agg(F.max("copies").alias("mixing copies"))
    matched = rows.join(copies, rows["doc_id"].eqNullSafe(copies["doc_id"]) & (rows[key] == copies["text_key"]))
    return (matched.select(*[rows[f"`{c}`"] for c in docs.columns],
                           F.explode(F.sequence(F.lit(1), F.col("mixing copies"))).alias(key))
            .drop(key))

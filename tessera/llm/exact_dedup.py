"""Exact deduplication of documents that may hold groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, stored

#: A group of copies reaches at most this many tasks' worth of merging before the last step.
SALTS = 32


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
    The largest ``doc_id`` of a group stays. Columns: doc_id, keep_id, group_size, kept,
    text_sha256. Rows without a doc_id count in group_size and are kept only in groups
    where no row has one (keep_id is then null); rows that repeat a doc_id and its text are
    all kept or all dropped. Other columns are ignored, and an empty table gives no rows.

    Copies are merged three times, each time by digest and full text: within a task (the
    map side of the first aggregation), then across tasks under a salt, then across salts.
    So no task ever receives more than one row per task or salt of a group.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    hashed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("check"))
    salted = (hashed
              .groupBy("digest", "check", "text", (F.spark_partition_id() % salts).alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "check", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # Members find their group by digest and check value alone, so that their texts are not
    # shuffled again. Should two texts ever share both, the job stops instead of mixing them.
    distinct_keys = (groups.groupBy("digest", "check")
                     .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
                          F.count("*").alias("texts"))
                     .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                         F.raise_error(F.concat(F.lit("different texts share the digest "), "digest"))))
                     .drop("texts"))
    keepers = stored(distinct_keys, "exact-dedup")
    return (hashed.select("doc_id", "digest", "check")
            .join(keepers, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.col("digest").alias("text_sha256")))

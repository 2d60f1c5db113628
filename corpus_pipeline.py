"""From raw documents to token files: five stages that each work on what the last one kept.

    python -c "import corpus_pipeline; ..." or, from a job: corpus_pipeline.run(spark, tables_dir)

A stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes each result as
Parquet and gives it to the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jobs, mixing, quality_classifier, simhash_dedup, token_files
from tessera.llm.common import stored
from tessera.session import new_work_dir


#: Column that tells the rows of a stage apart, as ids can be missing or repeated.
KEY = "pipeline row key"


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that the quality classifier scores below ``threshold``.

    Each row is judged by its text alone (a null one counts as empty), so missing and repeated ids
    change nothing. Without documents there are none left.
    """
    model = quality_classifier.fit_quality(docs, jobs.load(spark, tables_dir, "labels"))
    return docs.where(quality_classifier.quality_of(F.col("text"), model) >= threshold)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep one document: one with the smallest id, if any has an id.

    Rows are told apart by a key, so one of several rows with the same id and text stays. Null
    texts count as empty and are copies of each other. Without documents there are none left.
    """
    keyed = stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash_dedup.near_duplicates(keyed.select(F.col(KEY).alias("doc_id"), "text"), shingle=3, distance=2)
    groups = stored(groups.select(F.col("doc_id").alias(KEY), "component_id")
                    .join(keyed.select(KEY, F.col("doc_id").alias("id")), KEY), "copy-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", KEY)).alias("first"))
    # The keys to drop are stored, so that Spark knows their size and needn't shuffle texts for a few.
    dropped = stored(groups.join(first, "component_id").where(F.col(KEY) != F.col(f"first.{KEY}")).select(KEY), "dropped-copies")
    return keyed.join(dropped, KEY, "left_anti").drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Texts are judged, not ids: all rows with a leaking text go, and null texts stay. Without
    documents there are none left; without a benchmark all stay.
    Items of fewer than five words, which ordinary sentences contain, drop no document.
    """
    by_text = docs.withColumn(KEY, F.xxhash64("text"))
    leaks = decontamination.find_leaks(by_text.select(F.col(KEY).alias("doc_id"), "text"), jobs.load(spark, tables_dir, "benchmark"),
                                       least_words=5)
    dropped = stored(leaks.select(F.col("doc_id").alias(KEY)).distinct(), "leaking-texts")
    return by_text.join(dropped, KEY, "left_anti").drop(KEY)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until all languages have their share; none is dropped."""
    mixed = mixing.mix(docs, jobs.labelled_languages(spark, tables_dir, docs), jobs.LANGUAGES)
    return mixing.apply_copies(docs, mixed)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files; returns where each document lies in them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, jobs.tokenizer("word_bpe_49k.json"), jobs.END_ID)
    return token_files.read_token_files(spark, path).withColumn("path", F.lit(path))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mixture", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

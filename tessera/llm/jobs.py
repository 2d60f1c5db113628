"""Jobs that apply each text operator to its table; all take (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat_format, decontamination, exact_dedup, html_extraction, mixing, phrases, quality_classifier, secret_tagging,
    simhash_dedup, token_counts, token_files, warc)
from tessera.llm.common import sample_by_id
from tessera.session import new_work_dir, read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
#: Shares of the languages in the mixture.
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: The id that ends each document in token files: free in the vocabulary's use here.
END_ID = 2


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name, SCHEMAS[name])


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's point of view."""
    return chat_format.rotate_perspectives(load(spark, tables_dir, "conversations"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(load(spark, tables_dir, "documents"), path, tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 4096."""
    return token_counts.count_tokens(load(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_dedup.exact_duplicates(load(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, fingerprints within 2 bits."""
    return simhash_dedup.near_duplicates(load(spark, tables_dir, "documents"), shingle=3, distance=2)


def labelled_languages(spark: SparkSession, tables_dir: str, docs: DataFrame, most: int = 2500) -> DataFrame:
    """Texts of about ``most`` documents that the labels table covers, with their language as the domain."""
    labelled = sample_by_id(load(spark, tables_dir, "labels").select("doc_id").distinct(), most)
    return docs.join(F.broadcast(labelled), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document for languages to reach their shares in LANGUAGES."""
    docs = load(spark, tables_dir, "documents")
    return mixing.mix(docs, labelled_languages(spark, tables_dir, docs), LANGUAGES)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records as read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(load(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    page_of = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    full = F.col("record_type") == "response"
    return records.select(
        page_of("record_id").try_cast("bigint").alias("page_id"),
        F.when(full, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, warc.base32(F.sha1("payload"))).otherwise(
            F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page_of("refers_to").try_cast("bigint").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its changed words."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_text(load(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside the held-out fold."""
    return quality_classifier.score_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(load(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in all documents."""
    return secret_tagging.find_secrets(load(spark, tables_dir, "documents"))

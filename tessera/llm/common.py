"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    Texts of single-byte characters take Spark's fast ``lower``, which then does the same.
    """
    single_bytes = F.octet_length(text) == F.char_length(text)
    return F.when(single_bytes, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def sample_by_id(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer, chosen by a hash of their ``doc_id``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.xxhash64("doc_id") <= min(int(share * 2.0**64) - 2**63, 2**63 - 1))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the table read back.

    Cuts the lineage: a lost executor costs the tasks it ran, never a repeat of the work
    before this table.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

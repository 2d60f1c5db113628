"""Small file-system helpers over Hadoop's FileSystem API.

Resumable jobs need to know which steps, rounds or micro-batches an earlier attempt
committed. Each attempt writes into its own folder ``{prefix}{number}_{attempt}`` and
never deletes anything; a Spark write leaves a commit marker only when it finished, and
readers take the first committed attempt of each number. A replayed or retried unit of
work therefore cannot be counted twice, and nothing written by another run is removed.
The helpers use the file system Spark itself uses, so paths work unchanged on HDFS,
object stores and local folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_SUCCESS"
#: Readers of the whole folder pass over names that start so.
SETTINGS = "_settings-"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def require_absent(spark: SparkSession, path: str) -> str:
    """Refuse to reuse an existing location (the library never clears one it did not make)."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass a new location")
    return path


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its commit marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct sub-folders of ``folder`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath) if st.isDirectory())


def attempt_folder(folder: str, prefix: str, number: int) -> str:
    """A new, unique folder for one attempt at unit ``number``."""
    return f"{folder.rstrip('/')}/{prefix}{number:05d}_{uuid.uuid4().hex[:16]}"


def checksum(df: DataFrame) -> str:
    """Number of rows and a checksum of their values, whatever order they come in."""
    # 24 bits of each hash leave room to add up 2^39 rows.
    n, total = df.agg(F.count(F.lit(1)), F.sum(F.shiftrightunsigned(F.xxhash64(*df.columns), 40))).first()
    return f"{n} rows, {total or 0:x}"


def bind_store(spark: SparkSession, folder: str, settings: dict[str, str]) -> None:
    """Tie a folder of stored steps to the run that makes them; raise if it belongs to another."""
    schema = "name string, value string"
    stored = committed_units(spark, folder, SETTINGS)
    if not stored:
        (spark.createDataFrame(sorted(settings.items()), schema).coalesce(1)
         .write.parquet(attempt_folder(folder, SETTINGS, 0)))
        return
    known = {r["name"]: r["value"] for r in spark.read.schema(schema).parquet(stored[0]).collect()}
    differ = sorted(k for k in {*known, *settings} if known.get(k) != settings.get(k))
    if differ:
        raise ValueError(f"{folder} holds steps of a run with other {', '.join(differ)}")


def committed_units(spark: SparkSession, folder: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Unit number -> path of its first committed attempt, for sub-folders ``{prefix}{n}_{id}``.

    Units numbered ``after`` or lower are skipped without probing their commit markers,
    so readers that start from a snapshot touch only the newer folders.
    """
    units: dict[int, str] = {}
    for name in child_names(spark, folder):
        if not name.startswith(prefix):
            continue
        number, _, _ = name[len(prefix):].partition("_")
        if number.isdigit() and int(number) > after and int(number) not in units:
            path = f"{folder.rstrip('/')}/{name}"
            if is_committed(spark, path):
                units[int(number)] = path
    return units

"""Session-level helpers: shared scratch folders and table paths.

Jobs that persist intermediate state (k-means centroids per step, BFS rounds, streaming
progress) write below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage (HDFS, S3, ...), so every executor and a restarted
driver can see what an earlier attempt wrote.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``.

    Raises when it is unset: falling back to a machine-local folder would break as soon
    as an executor or the driver is replaced.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/tessera/{purpose}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the columns are fixed on read, never inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the re-read plan.

    Used between iterations so that plans stay small and a lost executor only costs
    the current round, not a replay of every earlier one.
    """
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Only the driver needs it installed. Operators call this before they run Python functions
    in tasks; Spark hands the archive to each executor once per application.
    """
    _ship(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship(application: str) -> None:
    package = Path(__file__).parent
    archive = shutil.make_archive(tempfile.mkdtemp(prefix="tessera-package-") + "/tessera", "zip",
                                  package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)

"""Exactly-once output for streaming aggregations without deleting anything.

Running aggregates live in Spark's checkpointed state store. Each micro-batch's rows are
written with ``foreachBatch`` to a fresh folder ``{out}/batch=NNNNN_<attempt>``. If a
batch is replayed after a failure, the replay writes another attempt folder; readers use
the first committed attempt of every batch, so a batch counts exactly once and no file
of an earlier attempt has to be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tessera.sources.storage import attempt_folder, committed_units

PREFIX = "batch="


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch attempt to its own new folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_folder(out_dir, PREFIX, batch_id))

    return write


SNAPSHOT = "snapshot="
# Batches written after the newest snapshot before a job folds them into a new one.
COMPACT_AFTER = 20


def committed_batches(spark: SparkSession, out_dir: str, schema: str, after: int = -1) -> DataFrame:
    """Rows of the first committed attempt of every batch numbered above ``after``, with ``batch``."""
    paths = [path for _, path in sorted(committed_units(spark, out_dir, PREFIX, after).items())]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    number = F.regexp_extract(F.col("_metadata.file_path"), rf"/{PREFIX}(\d+)_[^/]*/[^/]*$", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn("batch", number.cast("bigint"))


def _newest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, str] | None:
    snapshots = committed_units(spark, out_dir, SNAPSHOT)
    if not snapshots:
        return None
    newest = max(snapshots)
    return newest, snapshots[newest]


def _versions(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest snapshot (its rows tagged with its batch) plus every later batch."""
    snapshot = _newest_snapshot(spark, out_dir)
    if snapshot is None:
        return committed_batches(spark, out_dir, schema)
    upto, path = snapshot
    base = spark.read.schema(schema).parquet(path).withColumn("batch", F.lit(upto).cast("bigint"))
    return base.unionByName(committed_batches(spark, out_dir, schema, after=upto))


def _fold(versions: DataFrame, keys: Sequence[str], add: bool) -> DataFrame:
    """One row per key: the one of the newest batch, or with ``add`` the sums over all batches."""
    values = [c for c in versions.columns if c not in (*keys, "batch")]
    if add:
        return versions.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key (NULL keys included), the row written by the newest batch."""
    return _fold(_versions(spark, out_dir, schema), keys, add=False)


def added_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key (NULL keys included), the sums of what all batches wrote."""
    return _fold(_versions(spark, out_dir, schema), keys, add=True)


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
            min_batches: int = COMPACT_AFTER, add: bool = False) -> bool:
    """Fold the batches written since the newest snapshot into a new snapshot.

    ``add`` says that the batches hold sums to add up. Only runs when at least ``min_batches``
    batches are waiting. The snapshot is a new
    attempt folder ``snapshot=NNNNN_<attempt>`` named after the last batch it covers; older
    batches and snapshots are left in place (readers simply start from the newest one), so
    nothing is deleted and a crash during compaction loses nothing.
    """
    snapshot = _newest_snapshot(spark, out_dir)
    after = snapshot[0] if snapshot else -1
    waiting = list(committed_units(spark, out_dir, PREFIX, after))
    if len(waiting) < max(1, min_batches):
        return False
    upto = max(waiting)
    versions = _versions(spark, out_dir, schema).where(F.col("batch") <= upto)
    _fold(versions, keys, add).write.mode("errorifexists").parquet(attempt_folder(out_dir, SNAPSHOT, upto))
    return True


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything available now, resuming from the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

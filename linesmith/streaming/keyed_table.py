"""A keyed table maintained by per-batch upserts, merge-on-read.

Each micro-batch writes the rows whose value changed as its own folder
``batch-<id>`` (an attempt of the same batch replaces it, so a replayed batch
leaves the table unchanged). Reading resolves every key to the row of its
latest batch. :func:`compact` folds the batch folders into a snapshot so
reads stay cheap; a snapshot counts only once its write has completed, and rows
are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith import fs


# Batch folders after the latest snapshot that trigger a compaction.
COMPACT_EVERY = 32


def upsert(batch: DataFrame, table_dir: str, batch_id: int, keys: list[str] | None = None,
           compact_every: int = COMPACT_EVERY) -> None:
    """Write one batch's changed rows; with ``keys``, compact every
    ``compact_every`` batches so reads stay bounded."""
    batch.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(
        f"{table_dir}/batch-{int(batch_id):012d}"
    )
    if keys is not None:
        spark = batch.sparkSession
        if len(_parts(spark, table_dir)) > compact_every:
            compact(spark, table_dir, keys)


def _parts(spark: SparkSession, table_dir: str, below: int | None = None) -> list[str]:
    names = fs.list_names(spark, table_dir)
    snaps = sorted(fs.finished_runs(spark, table_dir, "snapshot-"))
    start = int(snaps[-1].split("-")[1]) if snaps else -1
    keep = [f"{table_dir}/{snaps[-1]}"] if snaps else []
    for n in sorted(n for n in names if n.startswith("batch-")):
        b = int(n.split("-")[1])
        if b > start and (below is None or b < below):
            keep.append(f"{table_dir}/{n}")
    return keep


def read(spark: SparkSession, table_dir: str, keys: list[str], *, below: int | None = None) -> DataFrame | None:
    """The table: for each key, its row from the latest batch (``None`` if empty)."""
    parts = _parts(spark, table_dir, below)
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols, "_batch"), "_batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols], F.col("_row._batch").alias("_batch"))


def compact(spark: SparkSession, table_dir: str, keys: list[str]) -> None:
    """Fold everything up to the latest batch into ``snapshot-<batch>``."""
    table = read(spark, table_dir, keys)
    if table is None:
        return
    last = max(int(p.rsplit("-", 1)[1]) for p in _parts(spark, table_dir))
    table.write.mode("overwrite").parquet(f"{table_dir}/snapshot-{last:012d}")

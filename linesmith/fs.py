"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can write (local, HDFS, object stores), so the
jobs that keep positions or rename a single output file run the same way on a
cluster as in tests. Only files a job made itself are renamed or removed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def finished_runs(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names under ``folder`` that start with ``prefix`` and hold a completed write.

    Spark adds ``_SUCCESS`` when a write job has committed, so what a stopped
    run left behind is not taken for data.
    """
    return [n for n in list_names(spark, folder) if n.startswith(prefix) and exists(spark, f"{folder}/{n}/_SUCCESS")]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier version of it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    stream.close()
    return bytes(data).decode("utf-8")


def move_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one data file a single-shard write made in ``folder`` to ``target``.

    ``folder`` must be a folder this run wrote; it is removed afterwards. An
    earlier output file at ``target`` is replaced, like an overwrite.
    """
    fs, p = _fs_and_path(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if str(s.getPath().getName()).startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    dest = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dest) and fs.getFileStatus(dest).isFile():
        fs.delete(dest, False)
    if not fs.rename(parts[0], dest):
        raise RuntimeError(f"could not move the output to {target}")
    fs.delete(p, True)

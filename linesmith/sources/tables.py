"""Readers for the delivered tables, one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.config import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered request files, one row per physical line: file, line_no, line, landed_at."""
    return read_table(spark, tables_dir, "request_lines")


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order files, one row per physical line: file, line_no, line."""
    return read_table(spark, tables_dir, "basket_lines")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all topics, in the column layout of a topic source."""
    return read_table(spark, tables_dir, "topic_records")


def service_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded replies of the enrichment service, one row per query asked."""
    return read_table(spark, tables_dir, "service_replies")


def reply_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply the enrichment service ever gave: reply_id, query, status, body, replied_at, latency_ms."""
    return read_table(spark, tables_dir, "reply_log")


def name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_list")


def word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_list")


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    Stream sources need a folder or a glob; a single file is matched by a
    glob whose last character is written as a one-character class.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"

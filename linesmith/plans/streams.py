"""Streaming jobs run over the recorded tables until they are drained.

Each function runs one streaming job with a fresh checkpoint and sinks under
the work root, reading the recorded topic (or the order deliveries) as a
stream from the earliest record, and returns the job's final output as a
batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith import config
from linesmith.config import table_path
from linesmith.functions import decode_utf8, long_from_bytes
from linesmith.operators import orders as order_ops
from linesmith.plans.enrichment import recorded_service
from linesmith.schemas import BASKET_LINES_SCHEMA
from linesmith.sinks.text import write_lines
from linesmith.sources import tables
from linesmith.sources.tables import stream_path
from linesmith.sources.topics import TopicStore, read_topic, table_topics
from linesmith.streaming import jobs, keyed_table
from linesmith.times import utc_hour_text


def _run(spark: SparkSession, label: str) -> tuple[str, TopicStore]:
    base = config.run_dir(spark, label)
    return base, TopicStore(path=f"{base}/topics")


def enriched_values(spark: SparkSession, sink: TopicStore, topic: str = "request_feed_enriched") -> DataFrame:
    return read_topic(spark, sink, topic).select(decode_utf8("value").alias("value"))


def enrich_topic(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    """Topic ``request_feed`` enriched record by record into ``name,results`` values."""
    base, sink = _run(spark, "enrich-topic")
    jobs.enrich_topic(spark, table_topics(tables_dir), sink, recorded_service(spark, tables_dir),
                      f"{base}/checkpoint", mode=mode, quarantine_dir=f"{base}/quarantine")
    return enriched_values(spark, sink)


def copy_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of ``request_feed`` copied with key and value bytes unchanged."""
    base, sink = _run(spark, "copy-topic")
    jobs.copy_topic(spark, table_topics(tables_dir), sink, f"{base}/checkpoint")
    return read_topic(spark, sink, "request_feed_copy").select("key", "value")


def split_topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``key, token`` record per token of ``request_feed``, case kept."""
    base, sink = _run(spark, "split-topic")
    jobs.split_topic_lines(spark, table_topics(tables_dir), sink, f"{base}/checkpoint")
    return read_topic(spark, sink, "request_feed_tokens").select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("token")
    )


def changelog(spark: SparkSession, sink: TopicStore, topic: str = "word_counts") -> DataFrame:
    """The last record per word of a word-count changelog: word, value, count.

    Totals only grow, so the last record of a word is its largest total.
    """
    recs = read_topic(spark, sink, topic).select(
        decode_utf8("key").alias("word"), "value", long_from_bytes("value").alias("count")
    )
    return recs.groupBy("word").agg(F.max_by(F.struct("value", "count"), "count").alias("last")).select(
        "word", "last.value", "last.count"
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals of lower-cased tokens of ``request_feed``."""
    base, sink = _run(spark, "word-count")
    jobs.word_count(spark, table_topics(tables_dir), sink, f"{base}/checkpoint")
    return changelog(spark, sink).select("word", "count")


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count changelog topic, last record per word."""
    base, sink = _run(spark, "word-count-changelog")
    jobs.word_count(spark, table_topics(tables_dir), sink, f"{base}/checkpoint")
    return changelog(spark, sink)


def word_count_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed word-count table the running count upserts after every batch."""
    base, sink = _run(spark, "word-count-table")
    jobs.word_count(spark, table_topics(tables_dir), sink, f"{base}/checkpoint", table_dir=f"{base}/table")
    return keyed_table.read(spark, f"{base}/table", ["word"]).select("word", "count")


def stream_dedup_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null value of ``request_feed`` with its first record."""
    base, sink = _run(spark, "stream-dedup")
    jobs.dedup_values(spark, table_topics(tables_dir), f"{base}/table", f"{base}/checkpoint", sink=sink)
    return keyed_table.read(spark, f"{base}/table", ["value"]).select("value", "partition", "offset")


def stream_incremental_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate order files deduplicated as a stream against the baseline and
    every row accepted before."""
    base, _ = _run(spark, "stream-order-dedup")
    lines = tables.basket_lines(spark, tables_dir)
    baseline = lines.where(order_ops.role_of("file") == "baseline")
    stream = (
        spark.readStream.schema(BASKET_LINES_SCHEMA)
        .parquet(stream_path(table_path(tables_dir, "basket_lines")))
        .where(order_ops.role_of("file") == "candidate")
    )
    jobs.stream_incremental_dedup(spark, baseline, stream, f"{base}/accepted", f"{base}/checkpoint")
    return keyed_table.read(spark, f"{base}/accepted", ["order_key"]).select("file", "order_key", "line")


def append_topic_to_files(spark: SparkSession, tables_dir: str, topic: str = "request_feed") -> DataFrame:
    """Every value of a topic appended to text files as it arrives, with the record's position."""
    base, _ = _run(spark, "append-topic")
    jobs.append_values_to_files(spark, table_topics(tables_dir), f"{base}/lines", f"{base}/records", f"{base}/checkpoint", in_topic=topic)
    return spark.read.schema("partition int, offset long, value string").option("recursiveFileLookup", "true").parquet(f"{base}/records")


def aggregate_topic_to_file(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per UTC hour, the requests published, their requesters and their queries.

    The topic is counted as a stream; the table is then written to one file
    (``output``, by default in a run folder) under a header.
    """
    base, _ = _run(spark, "hourly-requests")
    jobs.count_requests_by_hour(spark, table_topics(tables_dir), f"{base}/counts", f"{base}/checkpoint", mode="drop")
    hours = config.stored(jobs.hourly_requests(spark, f"{base}/counts"), "hourly-requests")
    line = F.concat_ws(",", utc_hour_text("hour"), "requests", "requesters", "queries")
    write_lines(hours.select(line.alias("line")), output or f"{base}/hourly_requests.csv", ",".join(hours.columns), single_file=True)
    return hours

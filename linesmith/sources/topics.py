"""Topics as batch or streaming DataFrames.

A :class:`TopicStore` names where topic records live. With ``format="kafka"``
the records come from a broker (``options`` carry ``kafka.bootstrap.servers``
and the like). With a file format (``parquet`` by default) the records are
files with the topic-source columns under ``path``; that is how recorded
topics and tests are served, and it keeps the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.schemas import TOPIC_SCHEMA
from linesmith.sources.offsets import broker_positions, source_options


@dataclass(frozen=True)
class TopicStore:
    """Where topic records live.

    ``layout="folders"`` keeps one folder per topic under ``path`` (what
    :func:`linesmith.sinks.topics.publish` writes); ``layout="table"`` reads
    one dataset holding all topics, told apart by the ``topic`` column.
    """

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    layout: str = "folders"

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def topic_path(self, topic: str) -> str:
        """Folder that holds one topic's records in a file-backed store."""
        if self.layout == "table":
            return self.path
        return f"{self.path.rstrip('/')}/{topic}"

    def _file_options(self) -> dict:
        opts = dict(self.options)
        if self.layout == "folders":
            opts.setdefault("recursiveFileLookup", "true")
        return opts


def read_topic(
    spark: SparkSession, store: TopicStore, topic: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None
) -> DataFrame:
    """The committed records of ``topic`` as a batch DataFrame.

    ``start`` and ``end`` bound the read per partition, ``end`` itself not
    included. Partitions that one of them lacks are not bounded on that side;
    those that both lack are left out, unless neither is given.
    """
    if store.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**store.options)
            .options(**source_options(topic, start, end))
            .option("kafka.isolation.level", "read_committed")
            .load()
            .select(*TOPIC_SCHEMA.fieldNames())
        )
    df = (
        spark.read.schema(TOPIC_SCHEMA)
        .format(store.format)
        .options(**store._file_options())
        .load(store.topic_path(topic))
    )
    return between_positions(df.where(F.col("topic") == topic), start, end)


def between_positions(records: DataFrame, start: dict[int, int] | None, end: dict[int, int] | None) -> DataFrame:
    """The records from ``start`` up to before ``end``, as plain comparisons that reach the scan; see :func:`read_topic`."""
    if start is None and end is None:
        return records
    start, end = start or {}, end or {}
    wanted = F.lit(False)
    for p in sorted({*start, *end}):
        inside = F.col("partition") == p
        inside = inside & (F.col("offset") >= start[p]) if p in start else inside
        wanted |= inside & (F.col("offset") < end[p]) if p in end else inside
    return records.where(wanted)


def next_offsets(spark: SparkSession, store: TopicStore, topic: str) -> dict[int, int]:
    """Per partition, the offset after the last record. One row per partition reaches the driver."""
    if store.is_kafka:
        return broker_positions(spark, store.options, topic)
    found = read_topic(spark, store, topic).groupBy("partition").agg(F.max("offset").alias("last"))
    return {r["partition"]: r["last"] + 1 for r in found.collect()}


def read_topic_stream(spark: SparkSession, store: TopicStore, topic: str, **source_options) -> DataFrame:
    """``topic`` as an unbounded stream that starts at the earliest offset.

    Read positions live in the streaming query's checkpoint, so a restarted
    query resumes where it stopped and a new checkpoint starts from the
    beginning. Offsets are never auto-committed to the broker.
    """
    if store.is_kafka:
        return (
            spark.readStream.format("kafka")
            .options(**store.options)
            .options(**source_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("kafka.isolation.level", "read_committed")
            .load()
            .select(*TOPIC_SCHEMA.fieldNames())
        )
    df = (
        spark.readStream.schema(TOPIC_SCHEMA)
        .format(store.format)
        .options(**store._file_options())
        .options(**source_options)
        .load(store.topic_path(topic))
    )
    return df.where(F.col("topic") == topic)


def table_topics(tables_dir: str) -> TopicStore:
    """The recorded topics of a tables folder as a file-backed store."""
    from linesmith.sources.tables import stream_path
    from linesmith.config import table_path

    return TopicStore(path=stream_path(table_path(tables_dir, "topic_records")), layout="table")

"""Streaming jobs: topic enrichment, copy, token split, running word count,
stream deduplication, file following and landed-line publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesmith.functions import clean_line, decode_utf8, drop_trailing_cr, field, long_to_bytes, split_fields
from linesmith.operators import orders as order_ops
from linesmith.operators import requests as req
from linesmith.operators.enrich import results_from
from linesmith.operators.tokens import token_array
from linesmith.operators.topics import quarantine_records
from linesmith.schemas import REQUEST_HEADER
from linesmith.sinks.topics import publish
from linesmith.sources.text_files import number_lines
from linesmith.sources.topics import TopicStore, read_topic_stream
from linesmith.streaming import keyed_table
from linesmith.times import utc_hour

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilling to local
    disk, checkpointed with the query). This is a session setting read when a
    query starts; a checkpoint keeps the provider it was created with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _launch(writer, once: bool) -> StreamingQuery:
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, *,
                output_mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return _launch(writer, once)


# --- topic enrichment -------------------------------------------------------

def enrich_topic(
    spark: SparkSession, source: TopicStore, sink: TopicStore, service, checkpoint: str, *,
    in_topic: str = "request_feed", out_topic: str = "request_feed_enriched", mode: str = "fail",
    quarantine_dir: str | None = None, once: bool = True,
) -> StreamingQuery:
    """Enrich ``name,query`` records into ``name,results`` records continuously.

    No header filter and no deduplication. Malformed records (null, or fewer
    than two fields) stop the job in ``fail`` mode; in ``drop`` mode they are
    skipped, and written to ``quarantine_dir`` with their reason when given.
    """
    stream = read_topic_stream(spark, source, in_topic)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if quarantine_dir is not None:
            batch = batch.persist()
        text = decode_utf8("value")
        fields = split_fields(text)
        parsed = batch.select(
            "topic", "partition", "offset", "value",
            field(fields, 1).alias("name"), field(fields, 2).alias("query"),
            F.coalesce(F.size(fields), F.lit(-1)).alias("n_fields"),
        )
        if quarantine_dir is not None:
            quarantine_records(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch-{batch_id:012d}")
        kept = req.enforce_mode(parsed, F.col("n_fields") < 2, mode, "topic record")
        out = service.answer(kept).select(F.concat_ws(",", "name", results_from("status", "body")).alias("value"))
        publish(out, sink, out_topic, producer=checkpoint, batch_id=batch_id)
        if quarantine_dir is not None:
            batch.unpersist()

    return _each_batch(stream, per_batch, checkpoint, once=once)


# --- copy and split ---------------------------------------------------------

def copy_topic(
    spark: SparkSession, source: TopicStore, sink: TopicStore, checkpoint: str, *,
    in_topic: str = "request_feed", out_topic: str = "request_feed_copy", once: bool = True,
) -> StreamingQuery:
    """Copy every record's key and value bytes unchanged, nulls included."""
    stream = read_topic_stream(spark, source, in_topic).select("key", "value")
    return _each_batch(stream, lambda b, i: publish(b, sink, out_topic, producer=checkpoint, batch_id=i), checkpoint, once=once)


def token_records(records: DataFrame) -> DataFrame:
    """One ``key, token`` row per token of each record, case kept."""
    return records.select(
        decode_utf8("key").alias("key"), F.explode(token_array(decode_utf8("value"), lower=False)).alias("token")
    )


def split_topic_lines(
    spark: SparkSession, source: TopicStore, sink: TopicStore, checkpoint: str, *,
    in_topic: str = "request_feed", out_topic: str = "request_feed_tokens", once: bool = True,
) -> StreamingQuery:
    """Publish one record per token, keyed by the input record's key."""
    stream = token_records(read_topic_stream(spark, source, in_topic))
    out = stream.select(F.col("key").alias("key"), F.col("token").alias("value"))
    return _each_batch(out, lambda b, i: publish(b, sink, out_topic, producer=checkpoint, batch_id=i), checkpoint, once=once)


# --- topic values to files ---------------------------------------------------

def append_values_to_files(
    spark: SparkSession, source: TopicStore, output_dir: str, records_dir: str, checkpoint: str, *,
    in_topic: str = "request_feed", once: bool = True,
) -> StreamingQuery:
    """Keep appending every record's value as a line of text files, no header.

    Nothing is filtered; a null value gives an empty line. Each micro-batch
    first records ``partition, offset, value`` under ``records_dir`` and then
    writes those values to its own folder in ``output_dir``, so a replayed batch
    replaces its lines instead of repeating them.
    """
    values = read_topic_stream(spark, source, in_topic).select(
        "partition", "offset", F.coalesce(decode_utf8("value"), F.lit("")).alias("value")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id:012d}"
        batch.write.mode("overwrite").parquet(f"{records_dir}/{folder}")
        written = batch.sparkSession.read.schema(values.schema).parquet(f"{records_dir}/{folder}")
        written.select("value").write.mode("overwrite").option("lineSep", "\n").text(f"{output_dir}/{folder}")

    return _each_batch(values, per_batch, checkpoint, once=once)


def count_requests_by_hour(
    spark: SparkSession, source: TopicStore, counts_dir: str, checkpoint: str, *,
    in_topic: str = "request_feed", mode: str = "fail", once: bool = True,
) -> StreamingQuery:
    """Count each micro-batch's requests per UTC hour, name and query into its own folder.

    :func:`hourly_requests` sums the folders. Late records count in their own
    hour, and a replayed batch replaces its counts.
    """
    fields = split_fields(decode_utf8("value"))
    parsed = read_topic_stream(spark, source, in_topic).select(
        utc_hour("timestamp").alias("hour"), field(fields, 1).alias("name"), field(fields, 2).alias("query"),
        F.coalesce(F.size(fields), F.lit(-1)).alias("n_fields"),
    )
    kept = req.enforce_mode(parsed, F.col("n_fields") < 2, mode, "topic record")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "name", "query").agg(F.count("*").alias("requests"))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/batch-{batch_id:012d}")

    return _each_batch(kept, per_batch, checkpoint, once=once)


def hourly_requests(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Per UTC hour: requests, distinct names and distinct queries counted so far."""
    counts = spark.read.schema("hour timestamp, name string, query string, requests long").option(
        "recursiveFileLookup", "true"
    ).parquet(counts_dir)
    return counts.groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.count_distinct("name").alias("requesters"),
        F.count_distinct("query").alias("queries"),
    )


# --- running word count -----------------------------------------------------

def running_word_counts(records: DataFrame) -> DataFrame:
    """All-time count per lower-cased token, as a streaming aggregation."""
    words = records.select(F.explode(token_array(decode_utf8("value"), lower=True)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def word_count(
    spark: SparkSession, source: TopicStore, sink: TopicStore, checkpoint: str, *,
    in_topic: str = "request_feed", out_topic: str = "word_counts", table_dir: str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep running word totals and publish each changed total.

    Counts live in the RocksDB state store under the checkpoint and never
    expire. Every micro-batch publishes the words whose total changed (key:
    the word, value: the total as an 8-byte big-endian long) and, with
    ``table_dir``, upserts them into a keyed table.
    """
    _use_rocksdb(spark)
    counts = running_word_counts(read_topic_stream(spark, source, in_topic))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        if table_dir is not None:
            changed = changed.persist()
        publish(changed.select(F.col("word").alias("key"), long_to_bytes("count").alias("value")), sink, out_topic,
                producer=checkpoint, batch_id=batch_id)
        if table_dir is not None:
            keyed_table.upsert(changed, table_dir, batch_id, ["word"])
            changed.unpersist()

    return _each_batch(counts, per_batch, checkpoint, output_mode="update", once=once)


# --- stream deduplication ---------------------------------------------------

def dedup_values(
    spark: SparkSession, source: TopicStore, table_dir: str, checkpoint: str, *,
    in_topic: str = "request_feed", sink: TopicStore | None = None, out_topic: str = "request_feed_distinct",
    once: bool = True,
) -> StreamingQuery:
    """Emit each distinct non-null value once and remember its first record.

    The first record is the one with the earliest timestamp, then the
    smaller partition and offset. The state store keeps, per value, the best
    record and the micro-batch time it was first seen; each micro-batch
    upserts the values it changed into ``table_dir`` and, with ``sink``,
    publishes the values first seen in it (null key) - once per value, also
    across restarts.
    """
    _use_rocksdb(spark)
    stream = (
        read_topic_stream(spark, source, in_topic)
        .where(F.col("value").isNotNull())
        .withColumn("seen_at", F.current_timestamp())
    )
    best = stream.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )
    changed = best.select(
        "value", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"), "first_seen_at", "last_seen_at",
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir}/batch-{int(batch_id):012d}"
        keyed_table.upsert(batch, table_dir, batch_id, ["value"])
        if sink is not None:
            written = batch.sparkSession.read.parquet(target)
            new = written.where(F.col("first_seen_at") == F.col("last_seen_at")).select("value")
            publish(new, sink, out_topic, producer=checkpoint, batch_id=batch_id)

    return _each_batch(changed, per_batch, checkpoint, output_mode="update", once=once)


# --- landing folders --------------------------------------------------------

def read_landing(spark: SparkSession, landing_dir: str, **options) -> DataFrame:
    """Text files landing under ``landing_dir`` as a stream of raw lines.

    Lines split at ``\\n`` only; each file is read once, and the checkpoint
    remembers which files were read.
    """
    return (
        spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").options(**options)
        .text(landing_dir)
    )


def enrich_file_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, service, checkpoint: str, *,
    header: bool = False, mode: str = "fail", once: bool = True,
) -> StreamingQuery:
    """Append one ``name,results`` line per incoming request line, no header.

    With ``header`` on, ``name,query`` lines are dropped; off, they are data.
    The text file sink commits each micro-batch once, so output is exactly
    once across restarts.
    """
    lines = read_landing(spark, landing_dir).select(drop_trailing_cr("value").alias("text"))
    if header:
        lines = lines.where(F.col("text") != REQUEST_HEADER)
    fields = split_fields("text")
    parsed = lines.select(field(fields, 1).alias("name"), field(fields, 2).alias("query"),
                          F.size(fields).alias("n_fields"))
    parsed = req.enforce_mode(parsed, F.col("n_fields") < 2, mode, "request line")
    out = service.answer(parsed).select(F.concat_ws(",", "name", results_from("status", "body")).alias("value"))
    writer = out.writeStream.format("text").option("checkpointLocation", checkpoint).option("path", output_dir)
    return _launch(writer, once)


def publish_landed_lines(
    spark: SparkSession, landing_dir: str, sink: TopicStore, log_dir: str, checkpoint: str, *,
    out_topic: str = "landed_feed", once: bool = True,
) -> StreamingQuery:
    """Publish every line of each landed file, headers and repeats included.

    Each micro-batch numbers its lines per file, records ``file, line_no,
    value`` in ``log_dir`` (its own folder per batch), and publishes the
    values with a null key. ``file`` is the path relative to ``landing_dir``.
    """
    root = landing_dir.rstrip("/")
    raw = read_landing(spark, landing_dir).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch).select(
            F.regexp_replace("file", r"^.*?\Q" + root.split(":", 1)[-1] + r"\E/", "").alias("file"),
            "line_no",
            drop_trailing_cr("line").alias("value"),
        )
        target = f"{log_dir}/batch-{batch_id:012d}"
        numbered.write.mode("overwrite").parquet(target)
        publish(batch.sparkSession.read.parquet(target).select("value"), sink, out_topic, producer=checkpoint, batch_id=batch_id)

    return _each_batch(raw, per_batch, checkpoint, once=once)


# --- incremental order deduplication ----------------------------------------

def stream_incremental_dedup(
    spark: SparkSession, baseline_lines: DataFrame, candidate_stream: DataFrame, accepted_dir: str,
    checkpoint: str, *, once: bool = True,
) -> StreamingQuery:
    """Deduplicate candidate order lines as their files land.

    A key is accepted when neither the baseline nor an earlier accepted row
    has it; within a micro-batch the first file by path wins, with its
    smallest row. Accepted rows are kept per batch in ``accepted_dir``; a
    replayed batch reads only the batches before it, so it rewrites the same
    rows.
    """
    held = order_ops.keyed_orders(baseline_lines, "drop").select("order_key").distinct()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = order_ops.keyed_orders(batch, "drop")
        known = held
        earlier = keyed_table.read(batch.sparkSession, accepted_dir, ["order_key"], below=batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("order_key"))
        keyed_table.upsert(order_ops.first_delivery_per_key(known, rows), accepted_dir, batch_id, ["order_key"])

    return _each_batch(candidate_stream, per_batch, checkpoint, once=once)

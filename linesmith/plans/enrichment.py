"""Enrichment jobs: request pairs to ``name,results`` through a lookup service.

Every job takes a ``service``; by default it is the recorded-replies
stand-in built from ``service_replies``, and production passes an
:class:`~linesmith.operators.enrich.HttpService`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith import config, fs
from linesmith.functions import decode_utf8, split_fields, field
from linesmith.operators import enrich as en
from linesmith.operators import requests as req
from linesmith.operators import topics as topic_ops
from linesmith.plans.requests import append_new_keys, kept_requests
from linesmith.schemas import RESULT_HEADER
from linesmith.sinks.text import write_lines
from linesmith.sinks.topics import publish
from linesmith.sources import tables
from linesmith.sources.topics import TopicStore, read_topic

DEFAULT_BASE_URL = "http://lookup.invalid:3000"


def recorded_service(spark: SparkSession, tables_dir: str) -> en.RecordedService:
    return en.RecordedService(tables.service_replies(spark, tables_dir))


def lookup_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded replies as results: cleaned body on 200, the empty string otherwise."""
    replies = tables.service_replies(spark, tables_dir)
    return replies.select(
        "query",
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"),
        en.results_from("status", "body").alias("results"),
    )


def distinct_pairs(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    return kept_requests(spark, tables_dir, mode).select("name", "query").distinct()


def dedup_enrich_file(
    spark: SparkSession, tables_dir: str, mode: str = "drop", output: str | None = None,
    service=None, single_file: bool = False,
) -> DataFrame:
    """Distinct request pairs enriched once each, as ``name, results``.

    The output is not deduplicated again, so two pairs of one name whose
    lookups both fail give equal rows. The lines are written to ``output`` (a run folder by default)
    under the ``name,results`` header, unquoted.
    """
    service = service or recorded_service(spark, tables_dir)
    out = config.stored(en.enrich_pairs(distinct_pairs(spark, tables_dir, mode), service, once_per="pair"), "enriched-pairs")
    output = output or f"{config.run_dir(spark, 'results')}/results"
    write_lines(out.select(F.concat_ws(",", "name", "results").alias("line")), output, RESULT_HEADER,
                single_file=single_file)
    return out


def enrich_distinct_queries(
    spark: SparkSession, tables_dir: str, mode: str = "drop", output: str | None = None,
    service=None, single_file: bool = False,
) -> DataFrame:
    """Like :func:`dedup_enrich_file`, asking the service once per distinct query."""
    service = service or recorded_service(spark, tables_dir)
    out = config.stored(en.enrich_pairs(distinct_pairs(spark, tables_dir, mode), service, once_per="query"), "enriched-pairs")
    output = output or f"{config.run_dir(spark, 'results')}/results"
    write_lines(out.select(F.concat_ws(",", "name", "results").alias("line")), output, RESULT_HEADER,
                single_file=single_file)
    return out


def enrichment_failure_report(spark: SparkSession, tables_dir: str, service=None) -> DataFrame:
    """Per service status: distinct queries, request lines affected, empty results."""
    service = service or recorded_service(spark, tables_dir)
    kept = kept_requests(spark, tables_dir)
    per_query = kept.groupBy("query").agg(F.count("*").alias("lines"))
    answered = en.answer_once(service, per_query).withColumn("results", en.results_from("status", "body"))
    return answered.groupBy("status").agg(
        F.count("*").alias("queries"),
        F.sum("lines").alias("request_lines"),
        F.count(F.when(F.col("results") == "", 1)).alias("empty_results"),
    )


def lookup_urls(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The service URL of every distinct query, form-encoded."""
    queries = kept_requests(spark, tables_dir).select("query").distinct()
    return en.lookup_urls(queries, base)


def lookup_cache_upsert(
    spark: SparkSession, tables_dir: str, cache_dir: str | None = None, service=None
) -> DataFrame:
    """A keyed cache of lookup results, one row per distinct query.

    ``first_file`` is the first delivery (by landing time, then path) that
    held the query. Only queries missing from the cache are sent to the
    service; their rows are appended and existing rows stay as they are.
    """
    service = service or recorded_service(spark, tables_dir)
    kept = kept_requests(spark, tables_dir)
    first = kept.groupBy("query").agg(F.min(F.struct("landed_at", "file")).getField("file").alias("first_file"))
    cache_dir = cache_dir or f"{config.run_dir(spark, 'lookup-cache')}"
    runs = fs.finished_runs(spark, cache_dir, "run-")
    if runs:
        cached = spark.read.parquet(*[f"{cache_dir}/{n}" for n in runs]).select("query")
        first = first.join(cached, "query", "left_anti")
    answered = en.answer_once(service, first).select(
        "query", "status", en.results_from("status", "body").alias("results"), "first_file"
    )
    return append_new_keys(spark, answered, cache_dir, ["query"])


def dedup_file_to_topic(
    spark: SparkSession, tables_dir: str, store: TopicStore | None = None, topic: str = "request_feed"
) -> DataFrame:
    """The distinct non-header lines of the request files, unparsed (``value``).

    They are published to ``topic`` of ``store`` (by default recorded in a run
    folder) as UTF-8 with a null key.
    """
    values = config.stored(req.request_texts(tables.request_lines(spark, tables_dir)).distinct(), "distinct-lines")
    publish(values, store or TopicStore(config.run_dir(spark, "published")), topic)
    return values


def enrich_records(records: DataFrame, service, mode: str = "drop") -> DataFrame:
    """Topic records (binary ``value``) to ``name,results`` text values; see :func:`answered_records`."""
    return answered_records(records, service, mode).select(F.concat_ws(",", "name", "results").alias("value"))


def answered_records(records: DataFrame, service, mode: str = "drop") -> DataFrame:
    """Topic records (binary ``value``) to ``partition, offset, name, results``.

    Values are decoded as UTF-8 (U+FFFD for invalid bytes) and split at
    commas; null values and values of fewer than two fields are malformed.
    """
    decoded = records.select("partition", "offset", decode_utf8("value").alias("text"))
    fields = split_fields("text")
    parsed = decoded.select("partition", "offset", field(fields, 1).alias("name"), field(fields, 2).alias("query"),
                            F.size(fields).alias("n_fields"))
    malformed = F.col("n_fields").isNull() | (F.col("n_fields") < 2)
    parsed = req.enforce_mode(parsed, F.coalesce(malformed, F.lit(True)), mode, "topic record")
    answered = service.answer(parsed)
    return answered.select("partition", "offset", "name", en.results_from("status", "body").alias("results"))


def replay_topic_enrichment(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", since: str = "2026-12-01 00:00:00+00:00",
    start: dict[int, int] | None = None, work_dir: str | None = None, service=None,
) -> DataFrame:
    """Enrich again what was published from ``since`` on, as after an outage of the service.

    Each partition is read from its first record at or after ``since`` to its
    last present one, or from the saved offsets in ``start`` (a partition that
    they lack is new and read whole). The results are published to
    ``<topic>_enriched``, and the offsets to go on from are saved in
    ``<work_dir>/positions.json``, also for partitions that had nothing to read.
    """
    service = service or recorded_service(spark, tables_dir)
    work_dir = work_dir or config.run_dir(spark, "replay")
    records = tables.topic_records(spark, tables_dir).where(F.col("topic") == topic)
    recent, following = topic_ops.positions_since(records, since)
    begin = recent if start is None else {p: start.get(p, 0) for p in following}
    present = topic_ops.from_positions(records, begin)
    out = answered_records(present, service)
    out.write.mode("overwrite").parquet(f"{work_dir}/results")
    stored = spark.read.schema(out.schema).parquet(f"{work_dir}/results")
    publish(stored.select(F.concat_ws(",", "name", "results").alias("value")), TopicStore(f"{work_dir}/topics"), f"{topic}_enriched")
    fs.write_text(spark, f"{work_dir}/positions.json", json.dumps(following))
    return stored


def file_topic_file_enrich(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, service=None
) -> DataFrame:
    """Files -> topic -> enrichment -> topic -> file, each hop materialised.

    Distinct request lines are published to an intermediate topic, enriched
    into a second topic, and the second topic is exported to a headed file.
    Returns the exported lines.
    """
    service = service or recorded_service(spark, tables_dir)
    work_dir = work_dir or config.run_dir(spark, "file-topic-file")
    store = TopicStore(path=f"{work_dir}/topics")
    dedup_file_to_topic(spark, tables_dir, store, "requests")
    enriched = enrich_records(read_topic(spark, store, "requests"), service, mode="drop")
    publish(enriched, store, "results")
    exported = read_topic(spark, store, "results").select(decode_utf8("value").alias("line"))
    write_lines(exported, f"{work_dir}/output", RESULT_HEADER)
    return read_topic(spark, store, "results").select(decode_utf8("value").alias("line"))


def lookup_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the distinct queries of the request files that have no recorded
    reply yet, with a failure model learned from the recorded replies."""
    from linesmith.operators import model

    replies = tables.service_replies(spark, tables_dir)
    fitted = model.train(replies)
    queries = kept_requests(spark, tables_dir).select("query").distinct().join(
        replies.select("query"), "query", "left_anti"
    )
    return model.score(fitted, queries)


LATENCY_PROBABILITIES = (0.5, 0.9, 0.99)


def service_latency_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per reply status (null: no response): replies, and latency quantiles in
    milliseconds, to size the client's timeout and concurrency."""
    replies = tables.service_replies(spark, tables_dir)
    probs = F.array(*[F.lit(p) for p in LATENCY_PROBABILITIES])
    per_status = replies.groupBy("status").agg(
        F.count("*").alias("replies"),
        F.count("latency_ms").alias("timed_replies"),
        F.percentile_approx("latency_ms", probs, accuracy).alias("q"),
        F.max("latency_ms").alias("max_ms"),
    )
    return per_status.select(
        "status", "replies", "timed_replies",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"), "max_ms",
    )


def enrichment_retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries still requested whose recorded reply was a transient failure
    (a 5xx status or no response), with the request lines waiting on them."""
    replies = tables.service_replies(spark, tables_dir).where(
        F.col("status").isNull() | (F.col("status") >= 500)
    ).select("query", "status", "replied_at")
    per_query = kept_requests(spark, tables_dir).groupBy("query").agg(
        F.count("*").alias("request_lines"), F.count_distinct("name").alias("names")
    )
    return per_query.join(replies, "query").select("query", "status", "replied_at", "request_lines", "names")

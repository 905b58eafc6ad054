"""Streaming jobs: restarts, replays and final outputs against plain Python."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linesmith.functions import long_from_bytes
from linesmith.plans import streams
from linesmith.schemas import TOPIC_SCHEMA
from linesmith.sources.topics import TopicStore, read_topic
from linesmith.streaming import jobs, keyed_table
from tests import plain
from tests.conftest import data_dir


def _land(spark, root, name, values):
    rows = [(None, v.encode("utf-8"), "request_feed", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.write.mode("overwrite").parquet(f"{root}/request_feed/{name}")


def test_word_count_restart_publishes_only_changed_totals(spark, tmp_dir):
    source, sink = TopicStore(path=f"{tmp_dir}/src"), TopicStore(path=f"{tmp_dir}/out")
    ck = f"{tmp_dir}/ck"
    _land(spark, source.path, "d1", ["a b a"])
    jobs.word_count(spark, source, sink, ck, table_dir=f"{tmp_dir}/table")
    _land(spark, source.path, "d2", ["a c"])
    jobs.word_count(spark, source, sink, ck, table_dir=f"{tmp_dir}/table")
    recs = read_topic(spark, sink, "word_counts").select(
        F.col("key").cast("string").alias("w"), long_from_bytes("value").alias("n"), "offset"
    ).collect()
    by_batch = sorted((r.offset >> 34, r.w, r.n) for r in recs)
    assert [(w, n) for b, w, n in by_batch if b == by_batch[0][0]] == [("a", 2), ("b", 1)]
    assert sorted((w, n) for b, w, n in by_batch if b != by_batch[0][0]) == [("a", 3), ("c", 1)]
    table = {r.word: r["count"] for r in keyed_table.read(spark, f"{tmp_dir}/table", ["word"]).collect()}
    assert table == {"a": 3, "b": 1, "c": 1}


def test_keyed_table_replayed_batch_is_unchanged(spark, tmp_dir):
    t = f"{tmp_dir}/t"
    keyed_table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long"), t, 0)
    keyed_table.upsert(spark.createDataFrame([("a", 2)], "word string, count long"), t, 1)
    keyed_table.upsert(spark.createDataFrame([("a", 2)], "word string, count long"), t, 1)
    keyed_table.compact(spark, t, ["word"])
    keyed_table.upsert(spark.createDataFrame([("c", 5)], "word string, count long"), t, 2)
    got = {r.word: r["count"] for r in keyed_table.read(spark, t, ["word"]).collect()}
    assert got == {"a": 2, "b": 1, "c": 5}


def _feed(folder):
    return [r for r in pq.read_table(f"{data_dir(folder)}/topic_records.parquet").to_pylist()
            if r["topic"] == "request_feed"]


def test_stream_jobs_match_plain_python(spark):
    d = data_dir("odd")
    feed = _feed("odd")
    replies = {r["query"]: (r["status"], r["body"]) for r in
               pq.read_table(f"{d}/service_replies.parquet").to_pylist()}

    words = Counter(t for r in feed for t in plain.tokens(None if r["value"] is None else plain.decode(r["value"]).lower()))
    assert {r.word: r["count"] for r in streams.word_count(spark, d).collect()} == dict(words)
    table = {r.word: r["count"] for r in streams.word_count_table_upsert(spark, d).collect()}
    assert table == dict(words)

    enriched = Counter()
    for r in feed:
        text = plain.decode(r["value"])
        if text is None:
            continue
        f = plain.java_split(text)
        if len(f) >= 2:
            enriched[f[0] + "," + plain.results(*plain.recorded_answer(replies, f[1]))] += 1
    assert Counter(r.value for r in streams.enrich_topic(spark, d).collect()) == enriched

    copies = Counter((r.key and bytes(r.key), r.value and bytes(r.value)) for r in streams.copy_topic(spark, d).collect())
    assert copies == Counter((r["key"], r["value"]) for r in feed)

    toks = Counter((plain.decode(r["key"]), t) for r in feed for t in plain.tokens(plain.decode(r["value"])))
    assert Counter((r.key, r.token) for r in streams.split_topic_lines(spark, d).collect()) == toks

    first = {}
    for r in feed:
        if r["value"] is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["value"] not in first or k < first[r["value"]]:
            first[r["value"]] = k
    got = {bytes(r.value): (r.partition, r.offset) for r in streams.stream_dedup_topic(spark, d).collect()}
    assert got == {v: (k[1], k[2]) for v, k in first.items()}


def test_stream_dedup_emits_each_value_once_across_restarts(spark, tmp_dir):
    source, sink = TopicStore(path=f"{tmp_dir}/src"), TopicStore(path=f"{tmp_dir}/out")
    ck, table = f"{tmp_dir}/ck", f"{tmp_dir}/table"
    _land(spark, source.path, "d1", ["x", "y", "x"])
    jobs.dedup_values(spark, source, table, ck, sink=sink)
    _land(spark, source.path, "d2", ["y", "z"])
    jobs.dedup_values(spark, source, table, ck, sink=sink)
    emitted = [bytes(r.value).decode() for r in read_topic(spark, sink, "request_feed_distinct").collect()]
    assert sorted(emitted) == ["x", "y", "z"]
    assert sorted(bytes(r.value).decode() for r in keyed_table.read(spark, table, ["value"]).collect()) == ["x", "y", "z"]


def test_stream_quarantine_matches_batch_quarantine(spark, tmp_dir):
    from linesmith.plans import enrichment, topics
    from linesmith.sources.topics import table_topics

    d = data_dir("odd")
    sink = TopicStore(path=f"{tmp_dir}/out")
    jobs.enrich_topic(spark, table_topics(d), sink, enrichment.recorded_service(spark, d), f"{tmp_dir}/ck",
                      mode="drop", quarantine_dir=f"{tmp_dir}/q")
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/q/batch-*").collect())
    batch = sorted(tuple(r) for r in topics.quarantine_malformed_records(spark, d).collect())
    assert streamed == batch and len(batch) > 0


def test_fail_mode_stops_the_stream(spark, tmp_dir):
    import pytest

    from linesmith.plans import enrichment
    from linesmith.sources.topics import table_topics

    d = data_dir("odd")
    with pytest.raises(Exception, match="malformed topic record"):
        jobs.enrich_topic(spark, table_topics(d), TopicStore(path=f"{tmp_dir}/out"),
                          enrichment.recorded_service(spark, d), f"{tmp_dir}/ck", mode="fail")


def test_stream_order_dedup_restart_does_not_reaccept(spark, tmp_dir):
    from linesmith.schemas import BASKET_LINES_SCHEMA, ORDER_HEADER

    # Order lines made up for the test, delivered as two candidate files.
    base = spark.createDataFrame([("o/1.baseline.csv.gz", 1, "b1,1,100,2.50,2.50,ad1,t1")], BASKET_LINES_SCHEMA)
    first = [("o/2.candidate.csv.gz", 1, ORDER_HEADER), ("o/2.candidate.csv.gz", 2, "c2,2,200,3.00,6.00,ad2,t2"),
             ("o/2.candidate.csv.gz", 3, "c1,1,100,2.50,2.50,ad1,t2")]
    second = [("o/3.candidate.csv.gz", 1, "d2,2,200,3.00,6.00,ad2,t9"), ("o/3.candidate.csv.gz", 2, "d3,3,300,1.00,3.00,,t9")]
    land = f"{tmp_dir}/land"
    spark.createDataFrame(first, BASKET_LINES_SCHEMA).write.parquet(f"{land}/d1")
    stream = spark.readStream.schema(BASKET_LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(land)
    jobs.stream_incremental_dedup(spark, base, stream, f"{tmp_dir}/acc", f"{tmp_dir}/ck")
    spark.createDataFrame(second, BASKET_LINES_SCHEMA).write.parquet(f"{land}/d2")
    stream = spark.readStream.schema(BASKET_LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(land)
    jobs.stream_incremental_dedup(spark, base, stream, f"{tmp_dir}/acc", f"{tmp_dir}/ck")
    got = sorted((r.file, r.order_key, r.line) for r in keyed_table.read(spark, f"{tmp_dir}/acc", ["order_key"]).collect())
    assert got == [
        ("o/2.candidate.csv.gz", "2,200,3.00,6.00,ad2", "c2,2,200,3.00,6.00,ad2,t2"),
        ("o/3.candidate.csv.gz", "3,300,1.00,3.00,", "d3,3,300,1.00,3.00,,t9"),
    ]

"""Jobs without reference SQL: brute-force, round-trip and held-out checks."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linesmith.operators import model
from linesmith.plans import enrichment, generate
from linesmith.streaming import keyed_table
from tests import plain
from tests.conftest import data_dir


def _kept(folder):
    out = []
    for r in pq.read_table(f"{data_dir(folder)}/request_lines.parquet").to_pylist():
        text = plain.clean(r["line"], r["line_no"])
        f = plain.java_split(text)
        if text != "name,query" and len(f) >= 2:
            out.append((r, f[0], f[1], text))
    return out


def test_file_topic_file_chain(spark, tmp_dir):
    d = data_dir("odd")
    replies = {r["query"]: (r["status"], r["body"]) for r in pq.read_table(f"{d}/service_replies.parquet").to_pylist()}
    distinct_lines = {text for _, _, _, text in _kept("odd")}
    expected = Counter()
    for text in distinct_lines:
        f = plain.java_split(text)
        expected[f[0] + "," + plain.results(*plain.recorded_answer(replies, f[1]))] += 1
    got = Counter(r.line for r in enrichment.file_topic_file_enrich(spark, d, work_dir=tmp_dir).collect())
    assert got == expected
    written = spark.read.option("lineSep", "\n").text(f"{tmp_dir}/output")
    assert Counter(r.value for r in written.collect()) == expected + Counter({"name,results": 8})


def test_generated_file_round_trip(spark, tmp_dir):
    d = data_dir("sf0.001")
    rows = generate.generate_requests(spark, d, n=500, seed=7, output=f"{tmp_dir}/gen", single_file=False)
    lines = spark.read.option("lineSep", "\n").text(f"{tmp_dir}/gen").collect()
    data = [r.value for r in lines if r.value != "name,query"]
    assert sorted(data) == sorted(f"{r.name},{r.query}" for r in rows.collect())
    again = generate.generate_requests(spark, d, n=500, seed=7)
    assert sorted(again.collect()) == sorted(rows.collect())
    sample = rows.first()
    assert len(sample.name.split(" ")) == 2 and len(sample.query.split(" ")) == 6


def test_latency_profile_quantiles(spark):
    d = data_dir("sf0.01")
    replies = pq.read_table(f"{d}/service_replies.parquet").to_pylist()
    for r in enrichment.service_latency_profile(spark, d).collect():
        lat = sorted(x["latency_ms"] for x in replies if x["status"] == r.status and x["latency_ms"] is not None)
        assert r.replies == sum(1 for x in replies if x["status"] == r.status)
        assert r.timed_replies == len(lat)
        if lat:
            assert r.max_ms == lat[-1]
            for p, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
                rank = sum(1 for x in lat if x <= v) / len(lat)
                assert rank >= p - 0.01 and sum(1 for x in lat if x < v) / len(lat) <= p + 0.01


def test_failure_model_beats_majority_on_held_out_replies(spark):
    d = data_dir("sf0.1")
    replies = spark.read.parquet(f"{d}/service_replies.parquet")
    fold = F.pmod(F.xxhash64("query"), F.lit(5))
    train, held = replies.where(fold != 0), replies.where(fold == 0)
    fitted = model.train(train)
    scored = model.score(fitted, held.select("query")).join(held.select("query", "status"), "query")
    rows = scored.collect()
    truth = np.array([r.status != 200 for r in rows])
    pred = np.array([r.predicted_failure for r in rows])
    majority = max(truth.mean(), 1 - truth.mean())
    assert (pred == truth).mean() >= majority


def test_keyed_table_compaction_keeps_latest(spark, tmp_dir):
    t = f"{tmp_dir}/t"
    for b in range(7):
        rows = spark.createDataFrame([("a", b), (f"k{b}", b)], "word string, count long")
        keyed_table.upsert(rows, t, b, ["word"], compact_every=3)
    got = {r.word: r["count"] for r in keyed_table.read(spark, t, ["word"]).collect()}
    assert got == {"a": 6, **{f"k{b}": b for b in range(7)}}

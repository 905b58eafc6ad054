"""Approximate summaries checked against exact answers computed by Spark."""

import math

from pyspark.sql import functions as F

from linesmith.functions import decode_utf8
from linesmith.operators.sketches import heavy_hitters
from linesmith.operators.tokens import token_array
from linesmith.plans import approx, requests
from tests.conftest import data_dir


def test_heavy_hitters_guarantees(spark):
    # Skewed tokens made up for the test: one item holds a third of all rows.
    df = spark.range(0, 30000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("w")
    )
    phi = 0.01
    n = df.count()
    exact = {r.w: r.c for r in df.groupBy("w").agg(F.count("*").alias("c")).collect()}
    got = {r.w: r["count"] for r in heavy_hitters(df, "w", phi).collect()}
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got
        if c < phi * n / 2:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= phi * n / 2


def test_approx_top_words_against_exact(spark):
    d = data_dir("sf0.01")
    phi = 0.001
    recs = spark.read.parquet(f"{d}/topic_records.parquet").where(F.col("topic") == "request_feed")
    toks = recs.select(F.explode(token_array(decode_utf8("value"), lower=True)).alias("word")).where(F.col("word") != "")
    n = toks.count()
    exact = {r.word: r.c for r in toks.groupBy("word").agg(F.count("*").alias("c")).collect()}
    got = {r.word: r["count"] for r in approx.approx_top_words(spark, d, phi).collect()}
    assert all(w in got for w, c in exact.items() if c >= phi * n)
    assert all(exact[w] >= phi * n / 2 for w in got)
    assert all(abs(got[w] - exact[w]) <= phi * n / 2 for w in got)


def test_distinct_estimates_within_bound(spark):
    d = data_dir("sf0.01")
    kept = requests.parse_requests(spark, d)
    est = approx.approx_distinct_queries(spark, d).first()
    assert math.isclose(est.distinct_queries, kept.select("query").distinct().count(), rel_tol=0.05)
    assert math.isclose(est.distinct_names, kept.select("name").distinct().count(), rel_tol=0.05)
    exact = {r.file: (r.n, r.k) for r in kept.groupBy("file").agg(
        F.count("*").alias("n"), F.count_distinct("name").alias("k")).collect()}
    for r in approx.approx_distinct_names_per_file(spark, d).collect():
        n, k = exact[r.file]
        assert r.data_lines == n
        assert r.distinct_names == k if k < 1000 else math.isclose(r.distinct_names, k, rel_tol=0.05)


def test_length_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    lengths = sorted(len(r.query) for r in requests.parse_requests(spark, d).select("query").collect())
    over = sum(1 for r in requests.parse_requests(spark, d).collect() if len(r.query.encode("utf-8")) > 256)
    rows = approx.approx_query_length_quantiles(spark, d).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99, 0.999]
    n = len(lengths)
    for r in rows:
        share = sum(1 for x in lengths if x <= r.length) / n
        lower = sum(1 for x in lengths if x < r.length) / n
        assert lower - 0.01 <= r.p <= share + 0.01
        assert r.over_256_bytes == over

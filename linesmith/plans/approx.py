"""Approximate summaries over request lines and topics, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions import decode_utf8
from linesmith.operators.sketches import distinct_estimate, heavy_hitters
from linesmith.operators.tokens import token_array
from linesmith.plans.requests import kept_requests
from linesmith.sources import tables

QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct queries and requester names (theta sketches, well within 5%)."""
    kept = kept_requests(spark, tables_dir)
    return kept.agg(distinct_estimate("query").alias("distinct_queries"), distinct_estimate("name").alias("distinct_names"))


def approx_distinct_names_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request file: kept lines (exact) and estimated distinct names."""
    kept = kept_requests(spark, tables_dir)
    return kept.groupBy("file").agg(F.count("*").alias("data_lines"), distinct_estimate("name").alias("distinct_names"))


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001, topic: str = "request_feed") -> DataFrame:
    """Frequent lower-cased tokens of a topic (Misra-Gries), empty token excluded."""
    recs = tables.topic_records(spark, tables_dir).where(F.col("topic") == topic)
    toks = recs.select(F.explode(token_array(decode_utf8("value"), lower=True)).alias("word")).where(
        F.col("word") != ""
    )
    return heavy_hitters(toks, "word", phi)


def approx_query_length_quantiles(
    spark: SparkSession, tables_dir: str, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Quantiles of query length in code points (rank error 1/accuracy) and the
    exact count of queries over 256 UTF-8 bytes."""
    kept = kept_requests(spark, tables_dir)
    probs = [float(p) for p in probabilities]
    summary = kept.agg(
        F.percentile_approx(F.char_length("query"), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
        F.count(F.when(F.octet_length("query") > 256, 1)).alias("over_256_bytes"),
    )
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("length"))).alias("z"),
        "over_256_bytes",
    ).select(F.col("z.p").alias("p"), F.col("z.length").cast("int").alias("length"), "over_256_bytes")

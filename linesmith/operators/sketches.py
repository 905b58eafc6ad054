"""Bounded-memory summaries: heavy hitters and distinct counts.

Heavy hitters use the Misra-Gries summary. Each partition keeps at most
``k`` counters; summaries of Arrow batches are merged with the mergeable-
summary rule (add counters, then subtract the (k+1)-th largest and drop the
non-positive ones). Adding the per-partition summaries per token by a normal
aggregation keeps the error of every estimate within N/(k+1) of the true
count, N being the number of tokens, and never overestimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import run_dir, ship_package


def _merge(counters: pd.Series, k: int) -> pd.Series:
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    kept = counters - cut
    return kept[kept > 0]


def misra_gries(tokens: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``col``: rows ``item, count``.

    Each partition also emits one row with a null ``item`` whose ``count`` is
    the number of items the partition saw, so totals need no second pass.
    """
    ship_package(tokens.sparkSession)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            items = pdf[col].dropna()
            seen += len(items)
            counters = _merge(counters.add(items.value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({
            "item": list(counters.index.astype(object)) + [None],
            "count": list(counters.values.astype("int64")) + [seen],
        })

    return tokens.select(col).mapInPandas(summarise, "item string, count long")


def heavy_hitters(tokens: DataFrame, col: str, phi: float) -> DataFrame:
    """Items whose count may reach ``phi`` of all items, with estimates.

    Every item of count at least ``phi * N`` is reported, none of count below
    ``phi * N / 2``, and each estimate is within ``phi * N / 2`` of the truth.
    The input is read once: the partition summaries (at most ``k + 1`` rows
    per partition) are written to the work folder, and both N and the
    estimates come from them.
    """
    k = math.ceil(2.0 / phi)
    spark = tokens.sparkSession
    path = run_dir(spark, "heavy-hitters")
    misra_gries(tokens, col, k).write.parquet(path)
    summaries = spark.read.parquet(path)
    total = summaries.where(F.col("item").isNull()).agg(F.sum("count")).scalar()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    return merged.where(F.col("count") >= F.lit(phi / 2.0) * total).select(
        F.col("item").alias(col), F.col("count").cast("long").alias("count")
    )


def distinct_estimate(col: str, lg_entries: int = 14):
    """Theta-sketch estimate of distinct non-null values: exact below
    2^lg_entries values, about 1/sqrt(2^lg_entries) relative error above.

    Sketches skip empty strings, so every value is prefixed with one fixed
    character first; the empty string is then counted like any other value.
    """
    tagged = F.concat(F.lit("v"), F.col(col).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(tagged, lg_entries)).cast("long")

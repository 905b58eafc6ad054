"""Order deliveries: parsing, order keys, and incremental deduplication.

An order row is split at commas like every other line; its key is every
field but the first (``basket_id``) and the last, so an empty trailing
``order_timestamp`` shortens the row and moves ``ad_id`` out of the key.
Keys compare as exact text (``2.5`` and ``2.50`` differ). Among rows of one
key the smallest row wins: fields compared left to right by code point, a
missing field first - exactly Spark's ordering of ``array<string>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import field, split_fields
from linesmith.operators.requests import enforce_mode
from linesmith.schemas import BASELINE_SUFFIX, CANDIDATE_SUFFIX, ORDER_COLUMNS, ORDER_HEADER


def role_of(file: Column | str) -> Column:
    f = F.col(file) if isinstance(file, str) else file
    return (
        F.when(f.endswith(BASELINE_SUFFIX), F.lit("baseline"))
        .when(f.endswith(CANDIDATE_SUFFIX), F.lit("candidate"))
    )


def order_key(fields: Column | str) -> Column:
    """Fields 2..k-1 joined by commas; null for rows of fewer than two fields."""
    f = F.col(fields) if isinstance(fields, str) else fields
    n = F.size(f)
    return F.when(n >= 2, F.array_join(F.slice(f, 2, n - 2), ","))


def split_orders(lines: DataFrame, *, header: str = ORDER_HEADER) -> DataFrame:
    """Order lines other than the header with ``role``, ``fields`` and ``n_fields``."""
    return (
        lines.where(F.col("line") != header)
        .withColumn("role", role_of("file"))
        .withColumn("fields", split_fields("line"))
        .withColumn("n_fields", F.size("fields"))
    )


def parse_orders(lines: DataFrame) -> DataFrame:
    """Named order columns (null where a row is shorter), ragged rows kept."""
    df = split_orders(lines)
    return df.select(
        "file", "line_no", "role", "fields",
        *[field("fields", i + 1).alias(c) for i, c in enumerate(ORDER_COLUMNS)],
    )


def keyed_orders(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """Order rows with ``order_key``; rows of fewer than two fields per ``mode``."""
    df = split_orders(lines)
    df = enforce_mode(df, F.col("n_fields") < 2, mode, "order line")
    return df.withColumn("order_key", order_key("fields"))


def smallest_per_key(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest ``fields``. Partial aggregation keeps a hot
    key from reaching the shuffle as more than one row per map task."""
    keys = keys or ["order_key"]
    return rows.groupBy(*keys).agg(F.min("fields").alias("fields"))


def absent_keys(rows: DataFrame, held: DataFrame, value_col: str) -> DataFrame:
    """Rows (one per ``order_key``) whose key ``held`` lacks.

    The join condition also reads the aggregated ``value_col``; without it
    Catalyst pushes the anti join below the per-key aggregation, which would
    shuffle every raw candidate row (hot keys included) into a sort-merge
    join whenever the baseline is too large to broadcast. Kept after the
    aggregation, both sides are one row per key and already hash-partitioned
    by it, so the join adds no exchange and has no skew.
    """
    cond = (rows["order_key"] == held["order_key"]) & rows[value_col].isNotNull()
    return rows.join(held, cond, "left_anti")


def new_orders(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """``order_key, line`` for every candidate key no baseline row has.

    Both sides are reduced to one row per key before they meet (partial
    aggregation first), so the anti join is skew-free.
    """
    best = smallest_per_key(candidate)
    held = baseline.select("order_key").distinct()
    return absent_keys(best, held, "fields").select("order_key", F.array_join("fields", ",").alias("line"))


def merge_into_baseline(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Keyed upsert: existing keys keep their smallest baseline row, new keys
    take their smallest candidate row. One aggregation over both sides."""
    tagged = baseline.select("order_key", F.lit(0).alias("_side"), "fields").unionByName(
        candidate.select("order_key", F.lit(1).alias("_side"), "fields")
    )
    best = tagged.groupBy("order_key").agg(F.min(F.struct("_side", "fields")).alias("_best"))
    return best.select(
        "order_key",
        F.when(F.col("_best._side") == 0, F.lit("baseline")).otherwise(F.lit("candidate")).alias("source"),
        F.array_join("_best.fields", ",").alias("line"),
    )


def first_delivery_per_key(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Candidate deliveries taken in file-path order, each deduplicated against
    the baseline and all earlier accepted rows.

    A key is accepted from the first file (by path) that holds it, with the
    smallest row of that file; ``min(struct(file, fields))`` picks both in one
    aggregation, so the sequential semantics need no loop over files.
    """
    best = candidate.groupBy("order_key").agg(F.min(F.struct("file", "fields")).alias("_best"))
    held = baseline.select("order_key").distinct()
    return absent_keys(best, held, "_best").select(
        F.col("_best.file").alias("file"), "order_key", F.array_join("_best.fields", ",").alias("line")
    )


def cogroup_sizes(rows: DataFrame) -> DataFrame:
    """Per order key: baseline rows, candidate rows, distinct candidate line texts."""
    is_base = F.col("role") == "baseline"
    is_cand = F.col("role") == "candidate"
    return rows.groupBy("order_key").agg(
        F.count(F.when(is_base, 1)).alias("baseline_rows"),
        F.count(F.when(is_cand, 1)).alias("candidate_rows"),
        F.count_distinct(F.when(is_cand, F.col("line"))).alias("distinct_candidate_rows"),
    )


def cogrouped_orders(rows: DataFrame) -> DataFrame:
    """All rows of both sides in order of key: each key's baseline rows, then its candidate rows.

    The order holds across partitions, and a key with very many rows spans
    several of them, so whoever reads the rows or a file of them one after
    another has every group together without anything holding it whole.
    """
    return rows.select("order_key", "role", "file", "line_no", "line").orderBy("order_key", "role", "file", "line_no")


def dropped_orders(distinct_rows: DataFrame) -> DataFrame:
    """Candidate rows that deduplication by key leaves out though no baseline row equals them.

    ``distinct_rows`` has each row once (``order_key, fields, in_baseline``).
    ``held_by`` says which side has the row that stands for the key instead.
    """
    per_key = distinct_rows.groupBy("order_key").agg(F.max("in_baseline").alias("_held"), F.min("fields").alias("_written"))
    left_out = distinct_rows.where(~F.col("in_baseline")).join(per_key, "order_key").where(F.col("_held") | (F.col("fields") != F.col("_written")))
    held_by = F.when(F.col("_held"), F.lit("baseline")).otherwise(F.lit("candidate"))
    return left_out.select(F.array_join("fields", ",").alias("line"), "order_key", held_by.alias("held_by"))

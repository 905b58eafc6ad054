"""Topic analytics: bounded reads, positions, per-partition order checks.

Per-partition ordered logic (running maxima, previous record) is computed
in offset chunks: every chunk is a window partition of bounded size, and
only one summary row per chunk crosses chunk borders. A topic partition that
holds a third of all records is therefore spread over many tasks instead of
one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions import decode_utf8, split_fields
from linesmith.times import utc_date

# Records per chunk when ordered per-partition logic is split into chunks.
DEFAULT_CHUNK = 1 << 20


def _chunk(chunk: int) -> Column:
    return F.floor(F.col("offset") / F.lit(chunk)).cast("long").alias("chunk")


def bounded_prefix(records: DataFrame, n: int, start: dict[int, int] | None = None) -> DataFrame:
    """The first ``n`` records at or after ``start`` (per partition), ordered by
    offset then partition. Planned as a distributed top-n."""
    if start:
        pos = F.create_map(*[x for p, o in sorted(start.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
        records = records.where(F.col("offset") >= F.coalesce(F.element_at(pos, F.col("partition")), F.lit(0)))
    return records.orderBy("offset", "partition").limit(n)


def next_positions(taken: DataFrame, start: dict[int, int] | None = None) -> dict[int, int]:
    """Per partition, the offset a reader resumes from after ``taken``.

    One row per partition reaches the driver, bounded by the topic's partition
    count.
    """
    pos = dict(start or {})
    for row in taken.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect():
        pos[int(row["partition"])] = int(row["next"])
    return pos


def positions_since(records: DataFrame, since: str) -> tuple[dict[int, int], dict[int, int]]:
    """Per partition, the first offset published at or after ``since``, and the offset after its last record.

    A partition without such a record has only the latter. One row per
    partition reaches the driver.
    """
    recent = F.col("timestamp") >= F.lit(since).cast("timestamp")
    found = records.groupBy("partition").agg(
        F.min(F.when(recent, F.col("offset"))).alias("start"), (F.max("offset") + 1).alias("next")
    ).collect()
    return {r["partition"]: r["start"] for r in found if r["start"] is not None}, {r["partition"]: r["next"] for r in found}


def from_positions(records: DataFrame, start: dict[int, int]) -> DataFrame:
    """The records at or after each partition's start; other partitions are not read.

    The condition is plain comparisons, which reach the scan.
    """
    wanted = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in sorted(start.items())]
    return records.where(reduce(Column.__or__, wanted, F.lit(False)))


def daily_positions(records: DataFrame) -> DataFrame:
    """Offsets that one run per UTC day reads: ``day, partition, start, end``.

    A run ends before the first record that is dated on a later day, or after
    the last record, and the next one starts there. A record that comes late
    so belongs to the run that reaches its offset. Runs that read nothing of a
    partition have no row for it.
    """
    per_day = records.groupBy("partition", utc_date("timestamp").alias("day")).agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("next")
    )
    latest_first = Window.partitionBy("partition").orderBy(F.desc("day"))
    runs = per_day.select(
        "day", "partition", F.min("first").over(latest_first).alias("start"), F.max("next").over(Window.partitionBy("partition")).alias("following")
    )
    end = F.coalesce(F.lag("start").over(latest_first), F.col("following"))
    return runs.select("day", "partition", "start", end.alias("end")).where("start < end")


def decode_records(records: DataFrame) -> DataFrame:
    return records.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def partition_summary(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing_offsets"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def late_records(records: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records older than some record of smaller offset in their partition.

    ``lateness_ms`` is the largest earlier timestamp minus the record's, in
    whole milliseconds rounded down.
    """
    part = ["topic", "partition"]
    r = records.select(*part, "offset", "timestamp", _chunk(chunk))
    chunk_max = r.groupBy(*part, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before = Window.partitionBy(*part).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*part, "chunk", F.max("chunk_max").over(before).alias("carried_max"))
    inside = Window.partitionBy(*part, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("inside_max", F.max("timestamp").over(inside)).join(carried, [*part, "chunk"])
    earlier = F.greatest("inside_max", "carried_max")
    lateness = F.floor((F.unix_micros(earlier) - F.unix_micros("timestamp")) / F.lit(1000)).cast("long")
    return r.where(F.col("timestamp") < earlier).select(*part, "offset", lateness.alias("lateness_ms"))


def resent_records(records: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records whose key and value bytes equal those of the previous record
    (next smaller offset present) in their partition; nulls compare equal."""
    part = ["topic", "partition"]
    r = records.select(*part, "offset", "key", "value", _chunk(chunk))
    inside = Window.partitionBy(*part, "chunk").orderBy("offset")
    r = r.select(
        "*",
        F.lag("offset").over(inside).alias("p_offset"),
        F.lag("key").over(inside).alias("p_key"),
        F.lag("value").over(inside).alias("p_value"),
    )
    last = r.groupBy(*part, "chunk").agg(F.max_by(F.struct("offset", "key", "value"), "offset").alias("last"))
    chunks = Window.partitionBy(*part).orderBy("chunk")
    carried = last.select(*part, "chunk", F.lag("last").over(chunks).alias("carried"))
    r = r.join(carried, [*part, "chunk"])
    first_in_chunk = F.col("p_offset").isNull()
    prev_offset = F.when(first_in_chunk, F.col("carried.offset")).otherwise(F.col("p_offset"))
    prev_key = F.when(first_in_chunk, F.col("carried.key")).otherwise(F.col("p_key"))
    prev_value = F.when(first_in_chunk, F.col("carried.value")).otherwise(F.col("p_value"))
    return r.select(
        *part, "offset", prev_offset.alias("previous_offset"),
        (F.col("key").eqNullSafe(prev_key) & F.col("value").eqNullSafe(prev_value)).alias("_same"),
    ).where(F.col("previous_offset").isNotNull() & F.col("_same")).drop("_same")


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records the enrichment cannot parse: null value or fewer than two fields."""
    text = decode_utf8("value")
    n = F.size(split_fields(text))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(text == "", F.lit("empty"))
        .when(n < 2, F.lit("one_field"))
    )
    return records.select("topic", "partition", "offset", text.alias("value"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )

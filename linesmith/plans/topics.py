"""Batch jobs over recorded topics (``topic_records``)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith import config, fs
from linesmith.functions import decode_utf8, is_valid_utf8
from linesmith.operators import topics as ops
from linesmith.schemas import RESULT_HEADER
from linesmith.sinks.text import write_file_per, write_lines
from linesmith.sources import tables
from linesmith.sources.offsets import planned_ends
from linesmith.sources.topics import TopicStore, next_offsets, read_topic


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return tables.topic_records(spark, tables_dir).where(F.col("topic") == topic)


def topic_bounded_read(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", n: int = 10000,
    start: dict[int, int] | None = None,
) -> DataFrame:
    """The first ``n`` records of ``topic`` at or after ``start``, ordered by offset then partition."""
    taken = ops.bounded_prefix(_topic(spark, tables_dir, topic), n, start)
    return taken.select(
        "partition", "offset", "timestamp", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def export_values(taken: DataFrame) -> DataFrame:
    """Values of exported records as text; a null value exports as the empty string."""
    return taken.select("partition", "offset", F.coalesce(decode_utf8("value"), F.lit("")).alias("value"))


def export_topic(
    spark: SparkSession, records: DataFrame, n: int, output: str, *, header: str = RESULT_HEADER,
    start: dict[int, int] | None = None,
) -> tuple[DataFrame, dict[int, int]]:
    """Write up to ``n`` records' values under ``header`` to one file.

    Returns the exported rows (read back from a parquet copy next to the
    file, so the top-n is computed once) and the next offset per partition.
    """
    taken = export_values(ops.bounded_prefix(records, n, start))
    taken.write.mode("overwrite").parquet(output + ".records")
    saved = spark.read.parquet(output + ".records")
    write_lines(saved.orderBy("offset", "partition"), output, header, line_col="value", single_file=True)
    return saved, ops.next_positions(saved, start)


def export_topic_to_file(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", n: int = 10000,
    header: str = RESULT_HEADER, output: str | None = None,
) -> DataFrame:
    """Export the first ``n`` records of a topic to one headed file."""
    output = output or f"{config.run_dir(spark, 'export')}/export.csv"
    rows, positions = export_topic(spark, _topic(spark, tables_dir, topic), n, output, header=header)
    fs.write_text(spark, output + ".positions.json", json.dumps(positions))
    return rows


def export_topic_resume(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", n: int = 10000,
    header: str = RESULT_HEADER, work_dir: str | None = None,
) -> DataFrame:
    """Two runs of the bounded export sharing saved positions, like a consumer group.

    Run 1 exports the first ``n`` records and saves its per-partition
    positions; run 2 starts from them and exports the next ``n``.
    """
    work_dir = work_dir or config.run_dir(spark, "export-resume")
    positions_file = f"{work_dir}/positions.json"
    records = _topic(spark, tables_dir, topic)
    runs = []
    for run in (1, 2):
        saved = fs.read_text(spark, positions_file)
        start = {int(k): v for k, v in json.loads(saved).items()} if saved else None
        rows, positions = export_topic(spark, records, n, f"{work_dir}/run-{run}.csv", header=header, start=start)
        fs.write_text(spark, positions_file, json.dumps(positions))
        runs.append(rows.select(F.lit(run).alias("run"), "partition", "offset", "value"))
    return runs[0].unionByName(runs[1])


def read_first(spark: SparkSession, store: TopicStore, topic: str, n: int, start: dict[int, int] | None = None) -> DataFrame:
    """The first ``n`` records from ``start`` on, in order of offset, then partition.

    Only offsets that a plan made from positions names are read. Where gaps
    leave too few records in them, a longer range is planned.
    """
    following, wanted = next_offsets(spark, store, topic), n
    while True:
        end = planned_ends(start or {}, following, wanted)
        records = read_topic(spark, store, topic, start or {}, end)
        if all(end[p] >= following[p] for p in following) or records.count() >= n:
            return ops.bounded_prefix(records, n)
        wanted *= 2


def export_topic_daily(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", header: str = RESULT_HEADER, output: str | None = None
) -> DataFrame:
    """A whole topic in one headed file per UTC day, as daily runs with saved offsets export it.

    Returns every record once, with the day of its run. ``<output>/days`` holds
    a folder with one file per day (a very large day continues in further
    files), ``<output>/positions`` where each run started and ended in every
    partition, so that a day can be exported again.
    """
    output = output or config.run_dir(spark, "daily-export")
    records = _topic(spark, tables_dir, topic)
    positions = config.stored(ops.daily_positions(records), "positions", f"{output}/positions")
    run = F.broadcast(positions.withColumnRenamed("partition", "_partition"))  # a row per day and partition
    inside = (F.col("partition") == F.col("_partition")) & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))
    value = F.coalesce(decode_utf8("value"), F.lit("")).alias("value")
    rows = config.stored(records.join(run, inside).select("day", "partition", "offset", value), "records", f"{output}/records")
    write_file_per(rows, f"{output}/days", "day", header, ["offset", "partition"], line_col="value")
    return rows


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offsets, gaps, resume position, nulls, times."""
    return ops.partition_summary(tables.topic_records(spark, tables_dir))


def topic_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created earlier than a record before them in their partition."""
    return ops.late_records(tables.topic_records(spark, tables_dir))


def topic_resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer resends: the same key and value as the previous record."""
    return ops.resent_records(tables.topic_records(spark, tables_dir))


def decode_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values as text, with a flag for null or invalid UTF-8 values."""
    recs = tables.topic_records(spark, tables_dir)
    return recs.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
        is_valid_utf8("value").alias("valid"),
    )


def quarantine_malformed_records(
    spark: SparkSession, tables_dir: str, topic: str = "request_feed", output: str | None = None
) -> DataFrame:
    """Records of ``topic`` the enrichment cannot parse, with the reason.

    They are set aside in ``output`` (a run folder by default) and read back.
    """
    output = output or config.run_dir(spark, "quarantined-records")
    found = ops.quarantine_records(_topic(spark, tables_dir, topic))
    found.write.mode("overwrite").parquet(output)
    return spark.read.schema(found.schema).parquet(output)

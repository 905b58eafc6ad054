"""Jobs over the log of all service replies (``reply_log``): what is known now, and what was known then.

Replies of one query are ordered by ``replied_at``, then ``reply_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith import config
from linesmith.operators.enrich import results_from
from linesmith.plans.requests import kept_requests
from linesmith.schemas import RESULT_HEADER
from linesmith.sources import tables
from linesmith.times import utc_date


def refresh_lookup_cache(
    spark: SparkSession, tables_dir: str, as_of: str = "2027-01-01 00:00:00+00:00", max_age_days: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """The newest good answer of every requested query, and whether to ask again.

    A query is due when it has no answer or one older than ``max_age_days`` at
    ``as_of``; failed replies never remove an answer. The cache is written to
    ``<output_dir>/cache``, and the due queries to ``<output_dir>/due`` as the
    input of the next lookup run.
    """
    now = F.lit(as_of).cast("timestamp")
    queries = kept_requests(spark, tables_dir).select("query").distinct()
    log = tables.reply_log(spark, tables_dir).where(F.col("replied_at") <= now).withColumn("at", F.struct("replied_at", "reply_id"))
    answers = log.where(F.col("status") == 200).groupBy("query").agg(F.max("at").alias("answer_at"), F.max_by("body", "at").alias("body"))
    later = log.join(answers.select("query", "answer_at"), "query", "left").where(
        F.col("answer_at").isNull() | (F.col("at") > F.col("answer_at"))
    )
    failures = later.groupBy("query").agg(F.count("*").alias("failures"))
    age = F.unix_micros(now) - F.unix_micros("answered_at")
    cache = (
        queries.join(answers, "query", "left").join(failures, "query", "left")
        .withColumn("answered_at", F.col("answer_at.replied_at"))
        .select(
            "query", results_from(F.lit(200), "body").alias("results"), "answered_at",
            F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
            (F.col("answered_at").isNull() | (age > max_age_days * 86_400_000_000)).alias("due"),
        )
    )
    output_dir = output_dir or config.run_dir(spark, "refreshed-cache")
    cache.write.mode("overwrite").parquet(f"{output_dir}/cache")
    stored = spark.read.schema(cache.schema).parquet(f"{output_dir}/cache")
    stored.where("due").select("query").write.mode("overwrite").parquet(f"{output_dir}/due")
    return stored


def replies_in_force(moments: DataFrame, log: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """For each distinct ``query, landed_at`` of ``moments``, the last ``reply`` at or before it (null if none).

    Of a query's replies on one day, only the last before each landing can be in
    force, so no task has to put all replies of a much asked query in order.
    ``landings`` has every ``landed_at`` of ``moments``, where a smaller table does.
    """
    times = (moments if landings is None else landings).groupBy(utc_date("landed_at").alias("day")).agg(
        F.collect_set("landed_at").alias("landings")
    )
    next_landing = F.array_min(F.filter("landings", lambda landed_at: landed_at >= F.col("replied_at")))
    reply = F.struct("replied_at", "reply_id", "status", "body")
    replies = (
        log.withColumn("day", utc_date("replied_at")).join(F.broadcast(times), "day", "left")
        .groupBy("query", "day", next_landing.alias("landing")).agg(F.max(reply).alias("reply"))
        .select("query", F.col("reply.replied_at").alias("at"), "reply")
    )
    events = moments.select("query", F.col("landed_at").alias("at")).distinct().unionByName(replies, allowMissingColumns=True)
    so_far = Window.partitionBy("query").orderBy("at", "is_moment")
    return (
        events.withColumn("is_moment", F.col("reply").isNull())
        .withColumn("reply", F.last("reply", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .where("is_moment").select("query", F.col("at").alias("landed_at"), "reply")
    )


def rebuild_past_results(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The results of every past request file as they stood when it landed.

    Each distinct pair of a file gets the reply in force at the file's landing;
    ``results`` is null where there was none yet. Each file's lines are written
    under ``output_dir`` to one text file, ``name,results`` first.
    """
    landed = tables.request_lines(spark, tables_dir).groupBy("file").agg(F.min("landed_at").alias("landed_at"))
    kept = kept_requests(spark, tables_dir).where("query is not null")
    pairs = kept.select("file", "name", "query").distinct().join(landed.where("landed_at is not null"), "file")
    known = replies_in_force(pairs, tables.reply_log(spark, tables_dir), landed).where("reply is not null")
    results = pairs.join(known, ["query", "landed_at"], "left").select(
        "file", "name", "query",
        F.when(F.col("reply").isNotNull(), results_from("reply.status", "reply.body")).alias("results"),
        F.col("reply.replied_at").alias("replied_at"),
    )
    output_dir = output_dir or config.run_dir(spark, "past-results")
    results.write.mode("overwrite").parquet(f"{output_dir}/rows")
    stored = spark.read.schema(results.schema).parquet(f"{output_dir}/rows")
    line = F.concat("name", F.lit(","), F.coalesce("results", F.lit("")))
    heads = landed.select("file", F.lit(0).alias("place"), F.lit(RESULT_HEADER).alias("line"))
    texts = heads.unionByName(stored.select("file", F.lit(1).alias("place"), line.alias("line")))
    (
        texts.repartition("file").sortWithinPartitions("file", "place").select("file", "line")
        .write.mode("overwrite").partitionBy("file").option("lineSep", "\n").text(f"{output_dir}/files")
    )
    return stored

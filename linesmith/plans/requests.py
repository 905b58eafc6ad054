"""Jobs over delivered request files (``request_lines``)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linesmith import config, fs
from linesmith.config import ship_package
from linesmith.functions import decode_utf8, drop_trailing_cr, split_fields
from linesmith.operators import requests as req
from linesmith.operators.tokens import token_array
from linesmith.schemas import REQUEST_HEADER
from linesmith.sources import tables
from linesmith.times import utc_date


def kept_requests(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    """Parsed request lines: file, line_no, line, landed_at, name, query, extra_fields."""
    return req.parse_requests(tables.request_lines(spark, tables_dir), mode)


def parse_requests(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    """Request files read with the fixed ``name,query`` schema, one row per kept line."""
    return kept_requests(spark, tables_dir, mode).select("file", "line_no", "name", "query", "extra_fields")


def quarantine_malformed_requests(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Malformed request lines with their reason.

    The job routes every line in one pass (to a run folder by default): well-formed
    lines go on, parsed, to ``<output_dir>/kind=parsed`` and malformed ones to
    ``<output_dir>/kind=quarantined`` with their reason; headers go nowhere.
    """
    lines = tables.request_lines(spark, tables_dir)
    routed = req.route_requests(lines)
    output_dir = output_dir or config.run_dir(spark, "routed-requests")
    routed.write.mode("overwrite").partitionBy("kind").parquet(output_dir)
    found = spark.read.schema(routed.schema).parquet(output_dir).where("kind = 'quarantined'")
    return found.select(req.quarantine_requests(lines).columns)


def split_request_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request line split into its comma-separated fields, headers included."""
    lines = tables.request_lines(spark, tables_dir)
    fields = split_fields(drop_trailing_cr("line"))
    return lines.select("file", "line_no", fields.alias("fields")).withColumn("n_fields", F.size("fields"))


def delivery_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: headers, malformed, data, repeated and extra-field lines, distinct pairs."""
    df = req.with_fields(tables.request_lines(spark, tables_dir))
    is_head = F.col("text") == REQUEST_HEADER
    is_bad = ~is_head & (F.col("n_fields") < 2)
    is_data = ~is_head & (F.col("n_fields") >= 2)
    pair = F.when(is_data, F.struct(F.get("fields", 0).alias("n"), F.get("fields", 1).alias("q")))
    return df.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count(F.when(is_head, 1)).alias("header_lines"),
        F.count(F.when(is_bad, 1)).alias("malformed_lines"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        (F.count(F.when(is_data, 1)) - F.count_distinct(F.when(is_data, F.col("text")))).alias("repeated_lines"),
        F.count_distinct(pair).alias("distinct_pairs"),
        F.count(F.when(is_data & (F.col("n_fields") > 2), 1)).alias("extra_field_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, is_head)), F.lit(False)).alias("header_first"),
        F.min("landed_at").alias("landed_at"),
    )


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct (name, query) pairs with the lines and files carrying each."""
    kept = kept_requests(spark, tables_dir)
    return kept.groupBy("name", "query").agg(
        F.count("*").alias("lines"), F.count_distinct("file").alias("files")
    )


@F.pandas_udf(T.StringType())
def normalize_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, lower case (no locale), outer white space removed, inner
    runs of white space as one space."""
    return s.str.normalize("NFC").str.lower().str.split().str.join(" ")


def normalized_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs after normalising case, white space and Unicode form.

    Each distinct raw pair is normalised once (the Python step runs on the
    distinct pairs, not on every line), then raw pairs fold into normalised ones.
    """
    ship_package(spark)
    raw = kept_requests(spark, tables_dir).groupBy("name", "query").agg(F.count("*").alias("lines"))
    norm = raw.select(
        normalize_text("name").alias("name"), normalize_text("query").alias("query"), "lines"
    )
    return norm.groupBy("name", "query").agg(F.sum("lines").alias("lines"), F.count("*").alias("variants"))


def requests_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requester name: lines, distinct queries, files, first and last landing."""
    kept = kept_requests(spark, tables_dir)
    return kept.groupBy("name").agg(
        F.count("*").alias("lines"),
        F.count_distinct("query").alias("distinct_queries"),
        F.count_distinct("file").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def _lines_per_name(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, object]:
    kept = kept_requests(spark, tables_dir)
    per_name = kept.groupBy("name").agg(F.count("*").alias("lines"))
    total = kept.agg(F.count("*")).scalar()
    return per_name, total


def top_requesters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the most lines (ties by name), with their share of all lines."""
    per_name, total = _lines_per_name(spark, tables_dir)
    top = per_name.orderBy(F.desc("lines"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("name")))
    return top.select(
        rank.cast("int").alias("rank"), "name", "lines", (F.col("lines") / total).alias("share")
    )


def hot_requesters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all kept request lines."""
    per_name, total = _lines_per_name(spark, tables_dir)
    share = F.col("lines") / total
    return per_name.select("name", "lines", share.alias("share")).where(F.col("share") >= min_share)


def query_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased query tokens: occurrences and the lines whose query holds each."""
    kept = kept_requests(spark, tables_dir)
    return per_line_counts(kept.select(token_array("query", lower=True).alias("items")), "word").withColumnRenamed(
        "occurrences", "count"
    ).withColumnRenamed("lines", "queries")


def per_line_counts(df: DataFrame, item_col: str) -> DataFrame:
    """``item, occurrences, lines`` from one array of items per line.

    Each line contributes one row per distinct item with its multiplicity
    in the line, so both counts come from a single partially aggregated
    shuffle. The multiplicity scan is quadratic only in the items of one line.
    """
    per_line = df.select(F.explode(F.array_distinct("items")).alias(item_col), "items").select(
        item_col, F.size(F.filter("items", lambda x: x == F.col(item_col))).alias("n")
    )
    return per_line.groupBy(item_col).agg(F.sum("n").alias("occurrences"), F.count("*").alias("lines"))


def top_query_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty query tokens, ranked (ties by word)."""
    kept = kept_requests(spark, tables_dir)
    counts = (
        kept.select(F.explode(token_array("query", lower=True)).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("count"))
    )
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def unknown_query_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query words (split at runs of spaces) missing from the word vocabulary."""
    kept = kept_requests(spark, tables_dir)
    trimmed = F.regexp_replace("query", r"^\s+|\s+$", "")
    words = F.filter(F.split(trimmed, " +"), lambda w: w != "")
    per_word = per_line_counts(kept.select(words.alias("items")), "word")
    vocab = tables.word_list(spark, tables_dir).select("word").distinct()
    return per_word.join(vocab, "word", "left_anti")


def path_date(file: str) -> Column:
    """The date folder of a delivered file's path; null where there is none."""
    return F.regexp_extract(file, r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def daily_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day (UTC): files, data lines, distinct pairs and late files.

    A file is late when it lands two or more days after the date folder in
    its path.
    """
    lines = tables.request_lines(spark, tables_dir)
    files = lines.groupBy("file").agg(F.min("landed_at").alias("landed_at")).select(
        utc_date("landed_at").alias("day"), path_date("file").alias("path_day")
    )
    per_day_files = files.groupBy("day").agg(
        F.count("*").alias("files"),
        F.count(F.when(F.datediff("day", "path_day") >= 2, 1)).alias("late_files"),
    )
    kept = req.parse_requests(lines, "drop").withColumn("day", utc_date("landed_at"))
    per_day_data = kept.groupBy("day").agg(
        F.count("*").alias("data_lines"), F.count_distinct("name", "query").alias("distinct_pairs")
    )
    return per_day_files.join(per_day_data, "day", "left").select(
        "day",
        "files",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("distinct_pairs", F.lit(0)).alias("distinct_pairs"),
        "late_files",
    )


def name_vocab_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generator first name: kept lines whose requester name has it as a word."""
    kept = kept_requests(spark, tables_dir)
    words = kept.select(F.explode(F.array_distinct(F.split("name", " "))).alias("name"))
    used = words.groupBy("name").agg(F.count("*").alias("lines"))
    vocab = tables.name_list(spark, tables_dir).select("pos", "name")
    return vocab.join(used, "name", "left").select(
        "pos", "name", F.coalesce("lines", F.lit(0)).alias("lines")
    )


def resent_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose full ordered content repeats an earlier-landed file.

    Each file gets an order-sensitive content signature (line count and two
    independent sums of per-line hashes of ``(line_no, text)``), computed
    with partial aggregation so no file is gathered in one place. Files with
    the same signature point at the earliest of them; each such pair is then
    verified line by line, so the answer is exact.
    """
    lines = tables.request_lines(spark, tables_dir).select(
        "file", "line_no", drop_trailing_cr("line").alias("text"), "landed_at"
    )
    h1 = F.xxhash64("line_no", "text").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), "text", "line_no").cast("decimal(20,0)")
    sig = lines.groupBy("file").agg(
        F.count("*").alias("lines"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2"), F.min("landed_at").alias("landed_at")
    )
    firsts = sig.groupBy("lines", "s1", "s2").agg(
        F.min(F.struct("landed_at", "file")).getField("file").alias("original"), F.count("*").alias("copies")
    ).where(F.col("copies") > 1)
    pairs = sig.join(firsts, ["lines", "s1", "s2"]).where(F.col("file") != F.col("original")).select(
        "file", "original", "lines"
    )
    theirs = lines.select(F.col("file").alias("original"), "line_no", F.col("text").alias("original_text"))
    checked = (
        lines.select("file", "line_no", "text")
        .join(pairs, "file")
        .join(theirs, ["original", "line_no"], "left")
        .groupBy("file", "original", "lines")
        .agg(F.count(F.when(~F.col("text").eqNullSafe(F.col("original_text")), 1)).alias("differences"))
    )
    return checked.where(F.col("differences") == 0).select("file", "original", "lines")


def incremental_new_requests(spark: SparkSession, tables_dir: str, seen_dir: str | None = None) -> DataFrame:
    """Each distinct pair with the first file (by landing time, then path) that delivered it.

    The seen pairs persist in ``seen_dir`` (a run folder by default): pairs already
    seen are kept as they are, new ones are appended as one run folder, and a
    rerun over the same files adds nothing.
    """
    kept = kept_requests(spark, tables_dir)
    first = kept.groupBy("name", "query").agg(F.min(F.struct("landed_at", "file")).alias("_first")).select(
        "name", "query", F.col("_first.file").alias("file"), F.col("_first.landed_at").alias("landed_at")
    )
    return append_new_keys(spark, first, seen_dir or config.run_dir(spark, "seen-requests"), ["name", "query"])


def append_new_keys(spark: SparkSession, rows: DataFrame, store_dir: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the keyed store lacks; return the whole store.

    The store is a folder of run folders (``run-<n>``), each written once by
    one job and never changed, so existing keys are never rewritten.
    """
    runs = fs.finished_runs(spark, store_dir, "run-")
    if runs:
        held = spark.read.parquet(*[f"{store_dir}/{n}" for n in runs])
        new = rows.join(held.select(*keys), keys, "left_anti")
    else:
        held = None
        new = rows
    next_run = 1 + max([int(n.split("-", 1)[1]) for n in runs] or [0])
    target = f"{store_dir}/run-{next_run:08d}"
    new.write.mode("overwrite").parquet(target)
    return spark.read.parquet(*[f"{store_dir}/{n}" for n in runs], target)


def sample_requests(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of kept request lines.

    Each line is kept when a 53-bit hash of ``(seed, file, line_no)``, read as
    a number in [0, 1), falls below ``fraction`` - independent of partitioning.
    """
    kept = kept_requests(spark, tables_dir)
    u = F.xxhash64(F.lit(seed), "file", "line_no").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return kept.where(u < fraction).select("file", "line_no", "name", "query")


def requests_topic_reconcile(spark: SparkSession, tables_dir: str, topic: str = "request_feed") -> DataFrame:
    """Distinct lines present only in the request files or only in the topic."""
    files = req.request_texts(tables.request_lines(spark, tables_dir)).groupBy("value").agg(
        F.count("*").alias("in_files")
    )
    recs = tables.topic_records(spark, tables_dir).where((F.col("topic") == topic) & F.col("value").isNotNull())
    topic_side = recs.select(decode_utf8("value").alias("value")).groupBy("value").agg(F.count("*").alias("in_topic"))
    both = files.join(topic_side, "value", "full")
    return both.where(F.col("in_files").isNull() | F.col("in_topic").isNull()).select(
        F.col("value").alias("line"),
        F.when(F.col("in_topic").isNull(), F.lit("files")).otherwise(F.lit("topic")).alias("side"),
        F.coalesce("in_files", "in_topic").alias("occurrences"),
    )


def late_delivery_impact(spark: SparkSession, tables_dir: str, min_days_late: int = 2) -> DataFrame:
    """Per request file landing ``min_days_late`` or more days after its path
    date: how late it was, its kept lines, and the pairs it delivered first
    (no file earlier in landing order held them)."""
    kept = kept_requests(spark, tables_dir)
    files = kept.groupBy("file").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("data_lines"))
    late = files.withColumn("days_late", F.datediff(utc_date("landed_at"), path_date("file"))).where(
        F.col("days_late") >= min_days_late
    )
    first = kept.groupBy("name", "query").agg(F.min(F.struct("landed_at", "file")).getField("file").alias("file"))
    firsts = first.groupBy("file").agg(F.count("*").alias("first_pairs"))
    return late.join(firsts, "file", "left").select(
        "file", "landed_at", F.col("days_late").cast("int").alias("days_late"), "data_lines",
        F.coalesce("first_pairs", F.lit(0)).alias("first_pairs"),
    )


def beginnings_asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each query the lengths of the other queries that begin it (``starts``).

    The queries come in order of their words, so those that begin with the same
    words follow one another. What came before the first query is not known:
    all its beginnings are given, for it and for the queries that share them.
    """
    last, lengths = None, []
    for batch in batches:
        starts = []
        for query in batch["query"]:
            if last is None:
                lengths = [i for i, char in enumerate(query) if char == " "]
            while last and lengths and not query.startswith(last[: lengths[-1]] + " "):
                lengths.pop()
            starts.append(lengths.copy())
            lengths.append(len(query))
            last = query
        yield batch.assign(starts=starts)


def query_completions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each query, the ``k`` most requested longer queries that begin with it and a space.

    Queries are compared in lower case without outer spaces. They are put in
    order once, so that each one meets only the queries that begin it; most
    beginnings are no query and are never shuffled. A popular beginning is cut
    to ``k`` rows per task before the shuffle.
    """
    ship_package(spark)
    asked = kept_requests(spark, tables_dir).select(F.trim(F.lower("query")).alias("query")).where(F.col("query") != "")
    words = F.split("query", " ")
    ordered = (
        asked.groupBy("query").agg(F.count("*").alias("requests"))
        .repartitionByRange(words).withColumn("words", words).sortWithinPartitions("words").drop("words")
    )
    queries = config.stored(ordered.mapInPandas(beginnings_asked, "query string, requests long, starts array<int>"), "asked-queries")
    starts = queries.select("query", "requests", F.explode("starts").alias("n")).select(
        F.substring("query", F.lit(1), F.col("n")).alias("start"), "query", "requests"
    )
    totals = starts.groupBy("start").agg(F.count("*").alias("completions"))
    order = Window.partitionBy("start").orderBy(F.desc("requests"), "query")
    best = starts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ranked = best.groupBy("start").agg(F.sort_array(F.collect_list(F.struct("rank", "query"))).alias("best"))
    found = totals.join(ranked, "start").withColumnRenamed("start", "query")
    return queries.select("query").join(found, "query", "left").select(
        "query",
        F.coalesce(F.array_join("best.query", " ; "), F.lit("")).alias("results"),
        F.coalesce("completions", F.lit(0)).cast("long").alias("completions"),
    )

"""Jobs over delivered order files (``basket_lines``)."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import reduce
from typing import Union

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linesmith import config, fs
from linesmith.functions import field, split_fields
from linesmith.operators import order_table as typed
from linesmith.operators import orders as ops
from linesmith.schemas import ORDER_HEADER
from linesmith.sinks.text import write_lines
from linesmith.sources import tables
from linesmith.sources.text_files import read_lines
from linesmith.times import utc_date

log = logging.getLogger(__name__)


def keyed_rows(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    return ops.keyed_orders(tables.basket_lines(spark, tables_dir), mode)


def parse_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the seven named columns, ragged rows kept as split."""
    return ops.parse_orders(tables.basket_lines(spark, tables_dir))


def order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplication key of every order row with at least two fields."""
    return keyed_rows(spark, tables_dir).select(
        "file", "line_no", "order_key", F.col("n_fields").cast("int").alias("n_fields")
    )


def cogroup_baseline_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order key, the number of baseline and candidate rows."""
    return ops.cogroup_sizes(keyed_rows(spark, tables_dir))


def _sides(spark: SparkSession, tables_dir: str, mode: str):
    rows = keyed_rows(spark, tables_dir, mode)
    return rows.where(F.col("role") == "baseline"), rows.where(F.col("role") == "candidate")


def incremental_dedup(
    spark: SparkSession, tables_dir: str, mode: str = "drop", output: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """One candidate row per order key missing from the baseline.

    The rows are written to ``output`` (by default in a run folder) as gzip CSV under the order header
    (one file by default, a folder of shards with ``single_file=False``). The numbers of candidate rows
    read and rows written are logged and saved beside it as ``<output>.counts.json``.
    """
    folder = config.run_dir(spark, "new-orders")
    output = output or f"{folder}/new_orders.csv.gz"
    counts = run_incremental_dedup(
        spark, _loader(tables_dir, "baseline"), _loader(tables_dir, "candidate"), output,
        mode=mode, single_file=single_file, rows_dir=f"{folder}/rows",
    )
    log.info("order deduplication: %s", counts)
    fs.write_text(spark, f"{output}.counts.json", json.dumps(counts))
    return spark.read.parquet(f"{folder}/rows")


OrderInput = Union[str, list, Callable[[SparkSession], DataFrame]]


def _order_lines(session: SparkSession, source: OrderInput) -> DataFrame:
    if callable(source):
        return source(session)
    return read_lines(session, source)


def _loader(tables_dir: str, role: str) -> Callable[[SparkSession], DataFrame]:
    return lambda session: tables.basket_lines(session, tables_dir).where(ops.role_of("file") == role)


def run_incremental_dedup(
    spark: SparkSession, baseline: OrderInput, candidate: OrderInput, output: str,
    *, mode: str = "fail", single_file: bool = True, rows_dir: str | None = None,
) -> dict:
    """The order deduplication job: write the new rows and report the counts.

    ``baseline`` and ``candidate`` are order files (a path, glob or list, gzip
    by their ``.gz`` name) or a function that loads the lines (``file``,
    ``line``) in a given session. Both counts are observed on the run that
    writes the file: candidate rows read (after headers and, in ``drop``
    mode, short rows) and rows written. The rows are stored as a table in
    ``rows_dir`` (by default a run folder) and written to ``output`` from there.

    The run uses its own session on the same application: observed metrics
    register an observation manager on a session, and a session holding one
    can no longer be serialized into some later plans (Spark ML functions
    among them), so the caller's session is kept free of it.
    """
    run_session = spark.newSession()
    base = ops.keyed_orders(_order_lines(run_session, baseline), mode)
    cand_obs, out_obs = Observation("candidates"), Observation("written")
    cand = ops.keyed_orders(_order_lines(run_session, candidate), mode).observe(
        cand_obs, F.count(F.lit(1)).alias("rows")
    )
    out = ops.new_orders(base, cand).observe(out_obs, F.count(F.lit(1)).alias("rows"))
    write_lines(config.stored(out, "new-order-rows", rows_dir), output, ORDER_HEADER, single_file=single_file, compression="gzip")
    return {"candidate_rows": cand_obs.get["rows"], "output_rows": out_obs.get["rows"]}


def incremental_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate rows read and rows written by one deduplication run."""

    out_dir = config.run_dir(spark, "incremental-dedup")
    counts = run_incremental_dedup(
        spark, _loader(tables_dir, "baseline"), _loader(tables_dir, "candidate"), f"{out_dir}/new_orders.csv.gz", mode="drop"
    )
    return spark.createDataFrame(
        [(int(counts["candidate_rows"]), int(counts["output_rows"]))], "candidate_rows bigint, output_rows bigint"
    )


def baseline_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The baseline after upserting the candidate delivery, one row per key.

    The merged table is written to ``output`` (a run folder by default,
    replacing an earlier attempt), ready to serve as the next baseline.
    """
    baseline, candidate = _sides(spark, tables_dir, "drop")
    merged = ops.merge_into_baseline(baseline, candidate)
    output = output or config.run_dir(spark, "baseline")
    merged.write.mode("overwrite").parquet(output)
    return spark.read.schema(merged.schema).parquet(output)


def incremental_dedup_series(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Candidate deliveries deduplicated one after another, in file-path order.

    Each delivery's rows go to one file of their own under a folder per run in
    ``output_dir`` (a run folder by default). A rerun skips the deliveries of
    completed runs and treats their output as part of the baseline; what a
    stopped run left is ignored and done again.
    """
    baseline, candidate = _sides(spark, tables_dir, "drop")
    output_dir = output_dir or config.run_dir(spark, "order-series")
    done = fs.finished_runs(spark, output_dir, "run-")
    if done:
        earlier = spark.read.parquet(*[f"{output_dir}/{n}" for n in done])
        finished = earlier.select("file").distinct()
        baseline = baseline.select("order_key").unionByName(earlier.select("order_key"))
        candidate = candidate.join(finished, "file", "left_anti")
    out = ops.first_delivery_per_key(baseline, candidate)
    begun = [int(n.split("-")[1]) for n in fs.list_names(spark, output_dir) if n.startswith("run-")]
    run = f"run-{max(begun, default=0) + 1:08d}"
    named = out.withColumn("delivery", F.regexp_replace("file", "[^A-Za-z0-9._-]", "_"))
    named.repartition("delivery").write.partitionBy("delivery").parquet(f"{output_dir}/{run}")
    runs = [spark.read.schema(named.schema).parquet(f"{output_dir}/{n}") for n in [*done, run]]
    return reduce(DataFrame.unionByName, runs).select("file", "order_key", "line")


def basket_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order file: headers, short and long rows, repeats and distinct keys."""
    lines = tables.basket_lines(spark, tables_dir)
    df = lines.withColumn("role", ops.role_of("file")).withColumn("fields", split_fields("line")).withColumn(
        "n", F.size("fields")
    )
    is_head = F.col("line") == ORDER_HEADER
    is_row = ~is_head & (F.col("n") >= 2)
    return df.groupBy("file").agg(
        F.first("role").alias("role"),
        F.count("*").alias("lines"),
        F.count(F.when(is_head, 1)).alias("header_lines"),
        F.count(F.when(~is_head & (F.col("n") < 7), 1)).alias("short_rows"),
        F.count(F.when(~is_head & (F.col("n") > 7), 1)).alias("long_rows"),
        F.count(F.when(is_row, 1)).alias("rows"),
        (F.count(F.when(is_row, 1)) - F.count_distinct(F.when(is_row, F.col("line")))).alias("repeated_rows"),
        F.count_distinct(F.when(is_row, ops.order_key("fields"))).alias("distinct_keys"),
    )


def order_timestamp_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose timestamp (field 7) is missing or not ``YYYY-MM-DD hh:mm:ss``."""
    rows = keyed_rows(spark, tables_dir)
    ts = field("fields", 7)
    issue = F.when(F.col("n_fields") < 7, F.lit("missing")).when(
        ~ts.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.lit("format")
    )
    return rows.select(
        "file", "line_no", F.col("n_fields").cast("int").alias("n_fields"), ts.alias("timestamp"), issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def _plain_amount(price: Column) -> Column:
    """A decimal text without needless zeros, so equal amounts of any length are equal texts."""
    whole = F.regexp_replace(F.substring_index(price, ".", 1), "^0+", "")
    part = F.when(F.contains(price, F.lit(".")), F.regexp_replace(F.substring_index(price, ".", -1), "0+$", "")).otherwise("")
    return F.concat(F.when(whole == "", "0").otherwise(whole), F.when(part == "", "").otherwise(F.concat(F.lit("."), part)))


def price_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose regular price amount is written in two or more text forms."""
    rows = keyed_rows(spark, tables_dir).where(F.col("n_fields").isin(6, 7))
    price = field("fields", 4)
    plain = price.rlike(r"^(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\z")
    priced = rows.where(plain).select(
        field("fields", 3).alias("tpnb"), price.alias("text"), _plain_amount(price).alias("plain")
    )
    return (
        priced.groupBy("tpnb", "plain")
        .agg(F.sort_array(F.collect_set("text")).alias("texts"), F.count("*").alias("rows"))
        .where(F.size("texts") >= 2)
        .select("tpnb", F.col("plain").try_cast("decimal(38,10)").alias("amount"), "texts", "rows")
    )


def new_orders_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the new order keys the deduplication accepts and their units."""
    new = ops.new_orders(*_sides(spark, tables_dir, "drop"))
    fields = F.split("line", ",", -1)
    qty = F.trim(field(fields, 2)).try_cast("bigint")
    return new.select(field(fields, 3).alias("tpnb"), qty.alias("qty")).groupBy("tpnb").agg(
        F.count("*").alias("new_keys"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("new_units")
    )


def hot_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products (``tpnb``, field 3) holding at least ``min_share`` of all order
    rows, with their distinct order keys: the key skew an order job must plan for."""
    rows = keyed_rows(spark, tables_dir)
    total = rows.agg(F.count("*")).scalar()
    per = rows.groupBy(field("fields", 3).alias("tpnb")).agg(
        F.count("*").alias("rows"), F.count_distinct("order_key").alias("distinct_keys")
    )
    return per.select("tpnb", "rows", "distinct_keys", (F.col("rows") / total).alias("share")).where(
        F.col("share") >= min_share
    )


def order_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order file: how far its order times lie behind the date in its name.

    Times are field 7 in either usual form (``YYYY-MM-DD hh:mm:ss`` or ISO
    ``YYYY-MM-DDThh:mm:ssZ``, both UTC); others count as unparsed.
    ``max_lag_days`` is the file date minus the date of its earliest order.
    """
    rows = keyed_rows(spark, tables_dir)
    at = typed.order_time(field("fields", 7))
    file_date = F.regexp_extract("file", r"(\d{4}-\d{2}-\d{2})-\d+\.[a-z]+\.csv\.gz$", 1).try_cast("date")
    per_file = rows.groupBy("file", "role").agg(
        F.count("*").alias("rows"),
        F.count(at).alias("timed_rows"),
        F.min(at).alias("first_order_at"),
        F.max(at).alias("last_order_at"),
    )
    return per_file.select(
        "file", "role", file_date.alias("file_date"), "rows", "timed_rows", "first_order_at", "last_order_at",
        F.datediff(file_date, utc_date("first_order_at")).alias("max_lag_days"),
    )


def load_order_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The typed order table: each readable order row of all deliveries once.

    It is written to ``<output_dir>/orders`` and read back; unreadable rows go
    to ``<output_dir>/rejected`` with their file, line number and reason.
    """
    output_dir = output_dir or config.run_dir(spark, "order-table")
    lines = tables.basket_lines(spark, tables_dir)
    typed.read_orders(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "reason").write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/rejected")
    orders = typed.order_table(lines)
    orders.write.mode("overwrite").parquet(f"{output_dir}/orders")
    return spark.read.schema(orders.schema).parquet(f"{output_dir}/orders")


def ad_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sponsored ad (in lower case) and UTC day: baskets, units, sales and discount.

    Resent order rows count once. Orders without an ad, or without a time, form
    groups of their own.
    """
    orders = typed.order_table(tables.basket_lines(spark, tables_dir))
    full_price = F.col("quantity") * F.col("regular_product_price")
    sales = F.sum("total_price_with_discount")
    return orders.groupBy(F.lower("ad_id").alias("ad_id"), utc_date("order_timestamp").alias("day")).agg(
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("quantity").alias("units"),
        sales.cast("decimal(38,4)").alias("sales"),
        (F.sum(full_price) - sales).cast("decimal(38,4)").alias("discount"),
    )


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order file and basket size: baskets of that many lines, and how many of them other files hold too.

    Many small baskets that are split over files point to a truncated delivery.
    """
    rows = keyed_rows(spark, tables_dir).select("file", field("fields", 1).alias("basket_id")).where(F.col("basket_id") != "")
    sizes = rows.groupBy("basket_id", "file").agg(F.count("*").alias("basket_lines"))
    split = sizes.groupBy("basket_id").agg(F.count("*").alias("files")).where(F.col("files") > 1)
    return sizes.join(split, "basket_id", "left").groupBy("file", "basket_lines").agg(
        F.count("*").alias("baskets"), F.count("files").alias("split_baskets")
    )


def recover_dropped_orders(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Purchases that :func:`incremental_dedup` drops because another basket or time has the same order key.

    They are written to ``output`` (by default in a run folder) as gzip CSV under the order header.
    """
    rows = keyed_rows(spark, tables_dir)
    is_base = F.col("role") == "baseline"
    distinct_rows = rows.where(F.col("role").isNotNull()).groupBy("order_key", "fields").agg(F.max(is_base).alias("in_baseline"))
    found = config.stored(ops.dropped_orders(config.stored(distinct_rows, "distinct-orders")), "dropped-orders")
    write_lines(found, output or f"{config.run_dir(spark, 'recovered')}/orders.csv.gz", ORDER_HEADER, single_file=True, compression="gzip")
    return found


def ad_attribution_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with an ad that follow lines of the same basket without one, which may have lost theirs.

    Only readable lines of one file and one ``basket_id`` are compared, in the order of the file.
    """
    lines = typed.read_orders(tables.basket_lines(spark, tables_dir)).where(F.col("reason").isNull())
    before = Window.partitionBy("file", "basket_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.when(F.col("ad_id").isNull(), F.col("line_no"))
    counted = lines.select(
        "file", "line_no", "basket_id", "ad_id", F.count(missing).over(before).alias("missing_before"), F.max(missing).over(before).alias("last_missing")
    )
    return counted.where("ad_id IS NOT NULL AND missing_before > 0")

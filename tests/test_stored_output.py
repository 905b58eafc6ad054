"""What jobs store survives stopped runs, repeated publishes and replays."""

import os

from pyspark.sql import functions as F

from linesmith import fs
from linesmith.plans import enrichment, generate, orders, requests, topics
from linesmith.streaming import jobs, keyed_table
from tests.conftest import data_dir, write_tables


def test_unfinished_snapshot_loses_no_row(spark, tmp_dir):
    table = f"{tmp_dir}/table"
    for batch in range(3):
        keyed_table.upsert(spark.createDataFrame([(f"k{batch}", batch)], "k string, v int"), table, batch)
    keyed_table.compact(spark, table, ["k"])
    os.rename(f"{table}/snapshot-{2:012d}/_SUCCESS", f"{tmp_dir}/moved")  # as if the write had been stopped
    assert keyed_table.read(spark, table, ["k"]).count() == 3


def test_stopped_first_run_can_be_repeated(spark, tmp_dir):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    os.makedirs(f"{tmp_dir}/store/run-00000001/_temporary")
    assert requests.append_new_keys(spark, rows, f"{tmp_dir}/store", ["k"]).count() == 1
    assert requests.append_new_keys(spark, rows, f"{tmp_dir}/store", ["k"]).count() == 1


def test_half_written_delivery_is_done_again(spark, tmp_dir):
    tables, out = data_dir("sf0.001"), f"{tmp_dir}/series"
    wanted = sorted(orders.incremental_dedup_series(spark, tables, output_dir=out).collect())
    os.rename(f"{out}/run-00000001/_SUCCESS", f"{tmp_dir}/moved")
    assert sorted(orders.incremental_dedup_series(spark, tables, output_dir=out).collect()) == wanted
    for delivery in fs.list_names(spark, f"{out}/run-00000002"):
        if delivery.startswith("delivery="):
            assert len([n for n in os.listdir(f"{out}/run-00000002/{delivery}") if n.endswith(".parquet")]) == 1


def test_jobs_write_their_output_by_default(spark, tmp_dir, monkeypatch):
    made = iter(range(99))
    for module in (enrichment, orders, requests, topics):
        monkeypatch.setattr(module.config, "run_dir", lambda _spark, label: f"{tmp_dir}/{next(made)}-{label}")
    monkeypatch.setattr(generate, "run_dir", lambda _spark, label: f"{tmp_dir}/{next(made)}-{label}")
    tables = data_dir("sf0.001")
    for job in (
        generate.generate_requests, enrichment.dedup_enrich_file, enrichment.enrich_distinct_queries, enrichment.dedup_file_to_topic,
        orders.incremental_dedup, orders.baseline_merge, requests.incremental_new_requests, requests.quarantine_malformed_requests,
        topics.quarantine_malformed_records,
    ):
        before = set(os.listdir(tmp_dir))
        job(spark, tables)
        assert set(os.listdir(tmp_dir)) - before, job.__name__


def test_days_are_utc_and_paths_may_lack_a_date(spark, tmp_dir):
    lines = spark.sql("select 'landing/requests/x.csv' file, 1L line_no, 'a b,q' line, timestamp '2024-11-01 02:00:00+00:00' landed_at")
    write_tables(spark, tmp_dir, request_lines=lines)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        (day,) = requests.daily_request_volume(spark, tmp_dir).collect()
        assert (str(day.day), day.files, day.data_lines, day.late_files) == ("2024-11-01", 1, 1, 0)
        assert requests.late_delivery_impact(spark, tmp_dir).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_price_variants_of_any_length(spark, tmp_dir):
    prices = ["2.5", "2.50", "02.5", "1234567890123456", "0.00001", "0.00002", "1234567890123456.0", ".5", "0.5", "7"]
    lines = [("landing/orders/2024-11-01-1.baseline.csv.gz", i, f"{i},1,10000000,{p},1,ad1,2024-11-01 10:00:00") for i, p in enumerate(prices)]
    write_tables(spark, tmp_dir, basket_lines=spark.createDataFrame(lines, "file string, line_no long, line string"))
    got = {(float(r.amount), tuple(r.texts), r.rows) for r in orders.price_text_variants(spark, tmp_dir).withColumn("amount", F.col("amount")).collect()}
    assert got == {(2.5, ("02.5", "2.5", "2.50"), 3), (1234567890123456.0, ("1234567890123456", "1234567890123456.0"), 2), (0.5, (".5", "0.5"), 2)}

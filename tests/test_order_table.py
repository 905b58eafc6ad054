"""The typed order table and its reports, on hand-written order lines made up for the test."""

from datetime import date
from decimal import Decimal

from linesmith import fs
from linesmith.operators import orders as ops
from linesmith.plans import orders
from linesmith.schemas import ORDER_HEADER
from tests.conftest import data_dir, write_tables


def _tables(spark, folder, **files):
    rows = [(f"{name}.csv.gz", i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return write_tables(spark, folder, basket_lines=spark.createDataFrame(rows, "file string, line_no long, line string"))


def test_order_rows_are_typed_once_and_unreadable_ones_set_aside(spark, tmp_dir):
    good = "b1,2,77,2.5,4.00,AD1,2026-11-01 23:30:00"
    lines = [
        ORDER_HEADER, good, " b1 ,02,77,2.50000,4,AD1,2026-11-01T23:30:00Z,more", "b2,-1,77,2.5,-2.5",
        "b3,1,77,2.00001,2,,", "b3,3000000000,77,2,2,,", "b3,1,,2,2,,", "b3,1,77,2,2,,2026-02-30 10:00:00",
        "b3,1,77,123456789012345,2,,", "", "b3,1.0,77,2,2,,", "b3,1,77,.5,2,,", "b3,1,77," + "0" * 60 + "7.5" + "0" * 60 + ",2,,",
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        folder = _tables(spark, tmp_dir, a=lines, b=[good])
        got = orders.load_order_table(spark, folder, output_dir=f"{tmp_dir}/out").selectExpr(
            "basket_id", "quantity", "regular_product_price", "total_price_with_discount", "ad_id", "unix_seconds(order_timestamp)"
        ).collect()
        report = orders.ad_sales_report(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in got) == [
        ("b1", 2, Decimal("2.5"), Decimal(4), "AD1", 1793575800), ("b2", -1, Decimal("2.5"), Decimal("-2.5"), None, None),
        ("b3", 1, Decimal("7.5"), Decimal(2), None, None),
    ]
    rejected = {r.line_no: r.reason for r in spark.read.parquet(f"{tmp_dir}/out/rejected").collect()}
    assert rejected == {
        5: "unreadable regular_product_price", 6: "unreadable quantity", 7: "missing tpnb", 8: "unreadable order_timestamp",
        9: "unreadable regular_product_price", 10: "missing basket_id", 11: "unreadable quantity", 12: "unreadable regular_product_price",
    }
    assert {tuple(r) for r in report} == {
        ("ad1", date(2026, 11, 1), 1, 2, Decimal(4), Decimal(1)), (None, None, 2, 0, Decimal("-0.5"), Decimal("5.5")),
    }


def test_ad_sales_add_up_to_the_order_table(spark):
    tables = data_dir("odd")
    total = orders.ad_sales_report(spark, tables).selectExpr("sum(units)", "sum(sales)").first()
    assert total == orders.load_order_table(spark, tables).selectExpr("sum(quantity)", "sum(total_price_with_discount)").first()


def test_basket_sizes_per_file(spark, tmp_dir):
    folder = _tables(spark, tmp_dir, a=[ORDER_HEADER, "x,1", "y,1", "x,1", "z,1", ",1", "w", "v,,"], b=["x,2", "v,1"])
    got = {tuple(r) for r in orders.basket_size_profile(spark, folder).collect()}
    assert got == {("a.csv.gz", 2, 1, 1), ("a.csv.gz", 1, 2, 0), ("b.csv.gz", 1, 2, 1)}
    assert fs.exists(spark, folder)


def test_ads_after_lines_without_one(spark, tmp_dir):
    line = lambda basket, ad: f"{basket},1,77,2,2,{ad},2026-11-01 10:00:00"
    a = [line("x", ""), line("y", "ad1"), line("x", "AD2"), line("x", ""), "x,broken", line("x", "ad3"), line("y", "")]
    folder = _tables(spark, tmp_dir, a=a, b=[line("y", "ad4")])
    got = {tuple(r) for r in orders.ad_attribution_gaps(spark, folder).collect()}
    assert got == {("a.csv.gz", 3, "x", "AD2", 1, 1), ("a.csv.gz", 6, "x", "ad3", 2, 4)}


def test_rows_of_both_sides_come_in_order_of_key(spark):
    rows = orders.keyed_rows(spark, data_dir("sf0.001"))
    got = [(r.order_key, r.role, r.file, r.line_no) for r in ops.cogrouped_orders(rows).toLocalIterator()]
    assert got == sorted((r.order_key, r.role, r.file, r.line_no) for r in rows.collect())

import gzip
import os

import pytest

from linesmith.operators import orders as ops
from linesmith.plans import orders
from linesmith.schemas import ORDER_HEADER
from tests.conftest import write_tables

BASE = "landing/orders/2026-11-01-1.baseline.csv.gz"
CAND = "landing/orders/2026-12-01-1.candidate.csv.gz"
CAND2 = "landing/orders/2026-12-02-1.candidate.csv.gz"
# Order lines made up for the test.
BASELINE = [ORDER_HEADER, "b1,1,100,2.50,2.50,ad1,t1", "b2,9,900,1.00,9.00,ad9,t1"]
CANDIDATE = [
    ORDER_HEADER,
    "c1,1,100,2.50,2.50,ad1,t2",
    "c3,2,200,3.00,6.00,ad2,t3",
    "c2,2,200,3.00,6.00,ad2,t2",
    "c4,1,100,2.5,2.50,ad1,t2",
    "c5,1,100,2.50,2.50,ad1,",
]


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


@pytest.fixture
def tables_dir(spark, tmp_dir):
    return write_tables(spark, tmp_dir, basket_lines=_lines(spark, [(BASE, BASELINE), (CAND, CANDIDATE)]))


def test_incremental_dedup_fixture(spark, tables_dir):
    got = {r.order_key: r.line for r in orders.incremental_dedup(spark, tables_dir).collect()}
    assert got == {
        "2,200,3.00,6.00,ad2": "c2,2,200,3.00,6.00,ad2,t2",
        "1,100,2.5,2.50,ad1": "c4,1,100,2.5,2.50,ad1,t2",
        "1,100,2.50,2.50": "c5,1,100,2.50,2.50,ad1",
    }


def _side(folder, role):
    return lambda s: s.read.parquet(f"{folder}/basket_lines.parquet").where(ops.role_of("file") == role)


def test_counts_are_observed_on_the_writing_run(spark, tables_dir, tmp_dir):
    out = os.path.join(tmp_dir, "new.csv.gz")
    counts = orders.run_incremental_dedup(spark, _side(tables_dir, "baseline"), _side(tables_dir, "candidate"), out)
    assert counts == {"candidate_rows": 5, "output_rows": 3}
    with gzip.open(out, "rt", encoding="utf-8") as f:
        written = f.read().split("\n")
    assert written[0] == ORDER_HEADER and len(written) == 5 and written[-1] == ""


def test_empty_baseline_and_empty_candidate(spark, tmp_dir):
    a = write_tables(spark, f"{tmp_dir}/a", basket_lines=_lines(spark, [(BASE, [ORDER_HEADER]), (CAND, CANDIDATE)]))
    out = os.path.join(tmp_dir, "a.csv.gz")
    got = orders.run_incremental_dedup(spark, _side(a, "baseline"), _side(a, "candidate"), out)
    assert got == {"candidate_rows": 5, "output_rows": 4}
    b = write_tables(spark, f"{tmp_dir}/b", basket_lines=_lines(spark, [(BASE, BASELINE), (CAND, [ORDER_HEADER])]))
    out = os.path.join(tmp_dir, "b.csv.gz")
    got = orders.run_incremental_dedup(spark, _side(b, "baseline"), _side(b, "candidate"), out)
    assert got == {"candidate_rows": 0, "output_rows": 0}
    with gzip.open(out, "rt", encoding="utf-8") as f:
        assert f.read() == ORDER_HEADER + "\n"


def test_short_rows_fail_by_default(spark, tmp_dir):
    lines = _lines(spark, [(BASE, BASELINE), (CAND, ["c9"])])
    with pytest.raises(Exception, match="malformed order line"):
        ops.keyed_orders(lines).collect()


def test_merge_law_rerun_against_merged_baseline_is_empty(spark, tables_dir, tmp_dir):
    merged = orders.baseline_merge(spark, tables_dir, output=f"{tmp_dir}/merged")
    assert {r.source for r in merged.collect()} == {"baseline", "candidate"}
    as_lines = merged.selectExpr(f"'{BASE}' AS file", "1L AS line_no", "line")
    cand = spark.read.parquet(f"{tables_dir}/basket_lines.parquet").where(ops.role_of("file") == "candidate")
    base_rows = ops.keyed_orders(as_lines, "drop")
    assert ops.new_orders(base_rows, ops.keyed_orders(cand, "drop")).count() == 0


def test_series_takes_first_file_and_resumes(spark, tmp_dir):
    later = ["d1,2,200,3.00,6.00,ad2,t9", "d2,7,700,1.00,7.00,ad7,t9"]
    d = write_tables(spark, tmp_dir, basket_lines=_lines(spark, [(BASE, BASELINE), (CAND, CANDIDATE), (CAND2, later)]))
    got = {r.order_key: r.file for r in orders.incremental_dedup_series(spark, d).collect()}
    assert got["2,200,3.00,6.00,ad2"] == CAND and got["7,700,1.00,7.00,ad7"] == CAND2
    out = f"{tmp_dir}/series"
    first = sorted(orders.incremental_dedup_series(spark, d, output_dir=out).collect())
    again = sorted(orders.incremental_dedup_series(spark, d, output_dir=out).collect())
    assert first == again == sorted(orders.incremental_dedup_series(spark, d).collect())


def test_baseline_merge_rerun_leaves_the_same_table(spark, tables_dir, tmp_dir):
    out = f"{tmp_dir}/merged"
    orders.baseline_merge(spark, tables_dir, output=out)
    first = sorted(spark.read.parquet(out).collect())
    orders.baseline_merge(spark, tables_dir, output=out)
    assert sorted(spark.read.parquet(out).collect()) == first


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_output_added_to_baseline_makes_a_rerun_empty(spark, folder):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir

    d = data_dir(folder)
    lines = spark.read.parquet(f"{d}/basket_lines.parquet")
    role = ops.role_of("file")
    rows = ops.keyed_orders(lines, "drop")
    out = orders.incremental_dedup(spark, d)
    keys = [r.order_key for r in out.collect()]
    assert len(keys) == len(set(keys))
    held = {r.order_key for r in rows.where(role == "baseline").select("order_key").collect()}
    assert not held & set(keys)
    extended = lines.where(role == "baseline").select("file", "line").unionByName(
        out.select(F.lit(BASE).alias("file"), "line")
    )
    again = ops.new_orders(ops.keyed_orders(extended, "drop"), rows.where(role == "candidate"))
    assert again.count() == 0
